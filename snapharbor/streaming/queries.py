"""Entry points that replay input tables through the streaming jobs and return the final result.

Checkpoints and results are stored in ``folder``, which defaults to a new shared folder.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftright

from snapharbor.domain import CHARACTERS
from snapharbor.operators.keyed import split_skew_join
from snapharbor.operators.running import with_position
from snapharbor.operators.targets import move_key_columns_first
from snapharbor.session import materialize, run_concurrently
from snapharbor.sources.api import RecordedBacklogApi, with_queue_file
from snapharbor.sources.inputs import read_endpoints, read_table, read_tables
from snapharbor.sources.queues import MESSAGES_PER_BATCH, plan_queue_replay
from snapharbor.sources.replay import replay_table
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming import (
    call_health,
    dedup,
    lag,
    sessions,
    snapshots,
    transitions,
)


def stream_stage_landed_objects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage snapshots as they land instead of polling the ledger, and return each object's outcome."""
    warehouse = Warehouse(spark, folder)
    snapshots.stage_objects(
        warehouse, _replay_as_stream(warehouse, data_dir, "landed_objects")
    )
    return warehouse.table(snapshots.OBJECT_LOG).read()


def stream_promote_characters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the staged characters into the target as they stream in, and return the final target."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, "target_characters", folder=folder
    )
    snapshots.upsert_staged_rows(
        warehouse,
        CHARACTERS,
        _replay_as_stream(warehouse, data_dir, "staged_characters"),
    )
    return move_key_columns_first(warehouse.target(CHARACTERS).read(), CHARACTERS)


def stream_ledger_transitions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply only legal transitions from the status change stream, and return each load's final state."""
    warehouse = Warehouse.starting_from(spark, data_dir, "load_ledger", folder=folder)
    transitions.track_transitions(
        warehouse, _replay_as_stream(warehouse, data_dir, "status_changes")
    )
    return transitions.get_current_states(warehouse)


def stream_dedup_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return queued requests without same-day duplicates from overlapping runs or resent messages."""
    warehouse = Warehouse(spark, folder)
    dedup.deduplicate_requests(
        warehouse, _replay_as_stream(warehouse, data_dir, "request_queue")
    )
    return (
        warehouse.table(dedup.UNIQUE_REQUESTS).read().select(*dedup.DAILY_REQUEST_KEY)
    )


def stream_consumer_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each queue partition using the consumer's ten-second idle timeout."""
    warehouse = Warehouse(spark, folder)
    sessions.track_activity(
        warehouse,
        _replay_as_stream(warehouse, data_dir, "request_queue", without=["msg_value"]),
    )
    return sessions.get_current_sessions(warehouse)


def stream_call_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return calls, failures, throttling and mean latency per endpoint in one-hour windows sliding by 15 minutes."""
    warehouse = Warehouse(spark, folder)
    call_health.track_call_health(
        warehouse, _replay_as_stream(warehouse, data_dir, "detail_replies")
    )
    return call_health.get_current_call_health(warehouse)


def stream_match_requests_to_replies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each message's lag to its first reply, flagging messages with no reply within ten minutes."""
    warehouse = Warehouse(spark, folder)
    replays = (
        partial(_replay_as_stream, warehouse, data_dir, name, ["body"])
        for name in ("request_queue", "detail_replies")
    )
    lag.track_lag(warehouse, *run_concurrently(spark, replays))
    return lag.get_message_lags(warehouse)


def _replay_as_stream(
    warehouse: Warehouse, data_dir: str, name: str, without: Sequence[str] = ()
) -> DataFrame:
    return replay_table(
        warehouse.spark, data_dir, name, warehouse.path("spool"), without=without
    )


def _split_at_middle_offset(queue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each partition at its middle offset. The first half is smaller if the row count is odd."""
    offsets = queue.select("partition_id", "msg_offset")
    ranked_offsets = with_position(
        offsets, "position", group=["partition_id"], order=["msg_offset"]
    )
    midpoints = offsets.groupBy("partition_id").agg(
        shiftright(count("*"), 1).alias("position")
    )
    split_offsets = ranked_offsets.join(midpoints, ["partition_id", "position"]).select(
        "partition_id", col("msg_offset").alias("cut")
    )
    joined_df = split_skew_join(queue, materialize(split_offsets), ["partition_id"])
    is_first_half = col("msg_offset") < col("cut")
    return joined_df.filter(is_first_half).drop("cut"), joined_df.filter(
        ~is_first_half
    ).drop("cut")
