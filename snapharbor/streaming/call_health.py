"""Track failures, throttling and latency per endpoint over a one-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, window

from snapharbor.functions.calls import HTTP_THROTTLED, is_valid_response
from snapharbor.operators.keyed import latest_per_key
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

CALL_HEALTH = TableSpec(
    "call_health",
    "data_nm string, period_start timestamp, calls bigint, failed bigint, throttled bigint, mean_elapsed_ms double",
)


def track_call_health(warehouse: Warehouse, replies: DataFrame) -> None:
    """Update ``CALL_HEALTH`` from a stream of replies.

    The state holds four small rows per endpoint and hour, regardless of call volume. Each micro-batch writes only the
    windows it updated, and writing them again does not affect the result.
    """
    calls = replies.select(
        "data_nm",
        "called_at",
        "http_status",
        "elapsed_ms",
        is_valid_response().alias("is_good"),
    )
    window_metrics = calls.groupBy(
        "data_nm", window("called_at", "60 minutes", "15 minutes")
    ).agg(
        count("*").alias("calls"),
        count_if(~col("is_good")).alias("failed"),
        count_if(col("http_status") == HTTP_THROTTLED).alias("throttled"),
        avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    updates = window_metrics.withColumn("period_start", col("window.start"))
    health_table = warehouse.table(CALL_HEALTH)
    # Omit the batch label so retries are not skipped: a retried batch must run in full to rebuild Spark's state.
    drain(
        warehouse,
        "call_health",
        updates,
        lambda batch, _: health_table.append(batch),
        output_mode="update",
    )


def get_current_call_health(warehouse: Warehouse) -> DataFrame:
    """Return the latest metrics per endpoint and window. Counts only increase, so the latest row has the most calls."""
    return latest_per_key(
        warehouse.table(CALL_HEALTH).read(), ["data_nm", "period_start"], ["calls"]
    )
