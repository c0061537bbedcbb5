"""Sessionize each queue partition, using the consumer's idle timeout as the session gap.

Messages are pre-aggregated by partition into time slots as long as the idle timeout. All messages in a slot belong to
the same session regardless of late data, so sessions can be derived from the slots alone, and a late message that
bridges two sessions needs no special handling. Spark's session window would process a hot partition in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros

from snapharbor.functions.dates import MICROS_PER_SECOND
from snapharbor.operators.timelines import (
    interval_aggregates,
    merge_intervals_in_blocks,
)
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

IDLE_SECONDS = 10

_SLOT_MICROS = IDLE_SECONDS * MICROS_PER_SECOND
_SLOTS_PER_BLOCK = 2_048
_AGGREGATIONS = {"messages": F.sum, "commit_offset": F.max}


def _merge_slots(slots: DataFrame) -> DataFrame:
    slot = col("start") - pmod("start", lit(_SLOT_MICROS))
    return (
        slots.groupBy("partition_id", slot.alias("slot"))
        .agg(*interval_aggregates(_AGGREGATIONS))
        .drop("slot")
    )


ACTIVITY_SLOTS = TableSpec(
    "activity_slots",
    "partition_id bigint, start bigint, end bigint, messages bigint, commit_offset bigint",
)


def track_activity(warehouse: Warehouse, messages: DataFrame) -> None:
    """Aggregate a stream of messages, including invalid ones, into ``ACTIVITY_SLOTS``."""
    event_micros = unix_micros("published_at")
    activity = messages.select(
        "partition_id", event_micros, event_micros, lit(1), col("msg_offset") + 1
    )
    slots_table = warehouse.table(ACTIVITY_SLOTS)
    activity = activity.toDF(*slots_table.schema.names)
    drain(
        warehouse,
        "sessions",
        activity,
        lambda batch, label: slots_table.append(_merge_slots(batch), label),
    )


def get_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions so far, including each partition's open session."""
    slots = _merge_slots(warehouse.table(ACTIVITY_SLOTS).read())
    sessions = merge_intervals_in_blocks(
        slots,
        ["partition_id"],
        max_gap=_SLOT_MICROS - 1,
        totals=_AGGREGATIONS,
        block_width=_SLOTS_PER_BLOCK * _SLOT_MICROS,
    )
    started_at = timestamp_micros("start").alias("started_at")
    ended_at = timestamp_micros("end").alias("ended_at")
    return sessions.select("partition_id", started_at, ended_at, *_AGGREGATIONS)
