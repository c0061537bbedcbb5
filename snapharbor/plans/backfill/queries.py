"""Entry points for backfills. Those that persist data write to ``folder``, or to a new shared folder by default."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.domain import MESSAGE_KEY
from snapharbor.functions.calls import build_request_url
from snapharbor.plans.backfill import planning
from snapharbor.plans.backfill.fetching import ROUNDS_PER_BATCH, fetch_in_rounds
from snapharbor.plans.backfill.retries import (
    MAX_ATTEMPTS,
    call_with_retries,
    requeue_failures,
)
from snapharbor.session import materialize
from snapharbor.sources.api import REPLY_SCHEMA, REQUEST_SCHEMA, RecordedAttemptsApi
from snapharbor.sources.database import (
    PARTITION_COLUMN,
    Database,
    with_partition_column,
)
from snapharbor.sources.inputs import read_endpoints, read_table, read_tables
from snapharbor.sources.queues import FileQueue, replay_queue
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse

# A placeholder URL and a fixed date keep runs with default arguments reproducible.
DEFAULT_BASE_URL = "https://api.game.invalid/v1/"
DEFAULT_TODAY = date(2024, 3, 1)

_POSITION = "partition_id bigint, msg_offset bigint"
ACCEPTED_MESSAGES = TableSpec(
    "accepted_messages",
    f"{_POSITION}, published_at timestamp, run_id string, ocid string, request_date date, data_nm string",
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    f"{_POSITION}, published_at timestamp, msg_key binary, msg_value binary, reason string",
)
LIVE_REPLIES = TableSpec(
    "live_replies",
    f"{_POSITION}, call_no int, {REQUEST_SCHEMA}, url string, {REPLY_SCHEMA}",
)


def plan_consumer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each queue partition into batches of five messages, scheduled for a rate limit of five calls per second."""
    return planning.consumer_batches(read_table(spark, data_dir, "request_queue"))


def plan_missing_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental backfill: return the distinct queued calls that have no valid response yet."""
    return planning.missing_calls(
        *read_tables(spark, data_dir, "request_queue", "detail_replies")
    )


def backfill_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published run's progress as counts of done, failing and untried requests."""
    return planning.run_progress(
        *read_tables(spark, data_dir, "request_queue", "detail_replies")
    )


def plan_character_refresh(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Report data freshness and completeness per character and endpoint, to plan the next backfill."""
    characters, responses = read_tables(
        spark, data_dir, "target_characters", "detail_replies"
    )
    return planning.refresh_plan(
        characters, responses, read_endpoints(spark, data_dir), today
    )


def retry_calls_until_settled(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the queued requests with up to five attempts each, replaying the recorded responses in order."""
    queue, responses = read_tables(spark, data_dir, "request_queue", "detail_replies")
    api = RecordedAttemptsApi(responses, MAX_ATTEMPTS)
    return call_with_retries(
        Warehouse(spark, folder), planning.distinct_requests(queue), api
    )


def _specs_and_characters(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "backfill_specs", "target_characters")
