"""Ledger reports on pending loads, missing data and failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    grouping,
    lead,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)

from snapharbor.domain import (
    DATASETS,
    DONE,
    FAIL,
    OPEN_STATUSES,
    READY,
    STAGING,
    SUPERSEDED,
)
from snapharbor.functions.calls import (
    HTTP_THROTTLED,
    is_transient_error,
    parse_error_status,
)
from snapharbor.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    days_inclusive,
    parse_compact_date,
)
from snapharbor.functions.naming import path_bucket

OVERDUE_AFTER_HOURS = 24
KEEP_OBJECTS_HOURS = 7 * 24

_MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def _is_failed() -> Column:
    return col("status") == FAIL


def _micros_since(timestamp_col: str, ledger: DataFrame) -> Column:
    """Return elapsed microseconds as of the latest ledger update, so reports do not depend on when they run."""
    return unix_micros(ledger.agg(F.max("update_date")).scalar()) - unix_micros(
        timestamp_col
    )


def backlog(ledger: DataFrame) -> DataFrame:
    """Count loads per endpoint and status. READY and STAGING are always included so an empty backlog shows as zero."""
    age_micros = _micros_since("update_date", ledger)
    is_overdue = col("status").isin(*OPEN_STATUSES) & (
        age_micros > OVERDUE_AFTER_HOURS * _MICROS_PER_HOUR
    )
    status_counts = (
        ledger.withColumn("is_overdue", is_overdue)
        .groupBy("data_name", "status")
        .agg(
            count("*").alias("loads"),
            count_distinct("source_path").alias("paths"),
            F.min("update_date").alias("oldest_update"),
            count_if("is_overdue").alias("overdue"),
        )
    )
    required_rows = (
        ledger.select("data_name")
        .distinct()
        .withColumn("status", explode(lit([READY, STAGING])))
    )
    return status_counts.join(required_rows, ["data_name", "status"], "full").fillna(0)


def snapshot_gaps(ledger: DataFrame) -> DataFrame:
    """Return date ranges where a collector has no loads or only failed loads, up to the ledger's last day."""
    collector_keys = ("bucket_name", "data_name")
    loads = ledger.filter(
        col("data_name").isin([dataset.endpoint for dataset in DATASETS.values()])
    )
    loads = loads.withColumns(
        {
            "bucket_name": path_bucket("source_path"),
            "day": parse_compact_date("date_info"),
        }
    )
    last_day = loads.agg(F.max("day")).scalar()
    daily_loads = loads.groupBy(*collector_keys, "day").agg(
        bool_or(~_is_failed()).alias("is_usable"), count("*").alias("loads")
    )

    # Gaps and islands: group each usable day with the failed days after it. A gap spans the days between usable days.
    window = Window.partitionBy(*collector_keys).orderBy("day")
    last_usable_day = F.max(when(col("is_usable"), col("day"))).over(window)
    intervals = daily_loads.withColumns(
        {
            "gap_start": coalesce(
                date_add(last_usable_day, 1), F.min("day").over(window)
            ),
            "until": date_sub(lead("day").over(window), 1),
        }
    ).withColumn("until", coalesce("until", last_day))
    gaps = intervals.groupBy(*collector_keys, "gap_start").agg(
        F.max("until").alias("gap_end"),
        days_inclusive("gap_start", F.max("until")).alias("days"),
        F.sum(when(col("is_usable"), 0).otherwise(col("loads"))).alias(
            "failed_attempts"
        ),
    )
    return gaps.filter(col("days") > 0)


def reconcile_ledger(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile the ledger with the object store by path and classify any discrepancies."""
    path_stats = ledger.groupBy("source_path").agg(
        count("*").alias("loads"),
        count_if(col("status") == READY).alias("ready_loads"),
        bool_and(_is_failed()).alias("all_failed"),
    )
    sizes = objects.select(
        "source_path", octet_length("body").cast("bigint").alias("object_bytes")
    )
    is_landed = col("object_bytes").isNotNull()
    all_failed = col("all_failed")
    finding = (
        when(col("loads") == 0, "orphan_object")
        .when(all_failed & is_landed, "failed_but_landed")
        .when(all_failed, "never_landed")
        .when(~is_landed & (col("ready_loads") > 0), "missing_object")
        .when(~is_landed, "purged")
        .when(col("ready_loads") > 1, "ready_twice")
        .otherwise("ok")
    )
    joined = path_stats.join(sizes, "source_path", "full").fillna(
        {"loads": 0, "ready_loads": 0}
    )
    return joined.withColumn("finding", finding).drop("all_failed")


def purge_plan(
    ledger: DataFrame, objects: DataFrame, retention_hours: int = KEEP_OBJECTS_HOURS
) -> DataFrame:
    """Assign each landed object a ``verdict``: 'purge', or the first matching reason to retain it.

    An object can be purged if it was promoted at least ``retention_hours`` ago, has not been modified since, and is
    not in use by any load. Unknown statuses are treated as in use.
    """
    status = col("status")
    promoted_at = col("promoted_at")
    path_stats = ledger.groupBy("source_path").agg(
        bool_or(~status.isin(DONE, FAIL, SUPERSEDED)).alias("is_in_use"),
        F.max(when(status == DONE, col("update_date"))).alias("promoted_at"),
    )
    verdict = (
        when(col("is_in_use"), "in_use")
        .when(promoted_at.isNull(), "never_promoted")
        .when(col("modified_at") > promoted_at, "changed_since")
        .when(
            _micros_since("promoted_at", ledger) < retention_hours * _MICROS_PER_HOUR,
            "recent",
        )
        .otherwise("purge")
    )
    sizes = objects.select(
        "source_path",
        "modified_at",
        octet_length("body").cast("bigint").alias("object_bytes"),
    )
    joined = sizes.join(path_stats, "source_path", "left")
    return joined.select(
        "source_path", "object_bytes", promoted_at, verdict.alias("verdict")
    )


def failed_collections(ledger: DataFrame) -> DataFrame:
    """Return paths where every attempt failed, with the latest error's HTTP status and whether it is retryable."""
    attempt = struct(
        "update_date",
        "uuid",
        "data_name",
        "date_info",
        parse_error_status("msg").alias("status"),
    )
    path_stats = ledger.groupBy("source_path").agg(
        bool_and(_is_failed()).alias("all_failed"),
        count("*").alias("attempts"),
        F.max(when(_is_failed(), attempt)).alias("last"),
    )
    return path_stats.filter("all_failed").select(
        "source_path",
        "last.uuid",
        "last.data_name",
        "last.date_info",
        "attempts",
        col("last.update_date").alias("last_failed_at"),
        col("last.status").alias("http_status"),
        is_transient_error(col("last.status")).alias("retryable"),
    )


def failure_rates(ledger: DataFrame) -> DataFrame:
    """Roll up attempts and failures by endpoint and day, with endpoint subtotals and a grand total."""
    failing_bucket = when(_is_failed(), path_bucket("source_path")).alias(
        "failing_bucket"
    )
    # Pre-aggregate by bucket so the rollup triples only the aggregated rows instead of the whole ledger.
    bucket_counts = ledger.groupBy("data_name", "date_info", failing_bucket).agg(
        count("*").alias("attempts"),
        count_if(_is_failed()).alias("failures"),
        count_if(_is_failed() & (parse_error_status("msg") == HTTP_THROTTLED)).alias(
            "throttled"
        ),
    )
    totals = bucket_counts.rollup("data_name", "date_info").agg(
        when(grouping("data_name") == 1, "total")
        .when(grouping("date_info") == 1, "endpoint")
        .otherwise("day")
        .alias("level"),
        *(F.sum(name).alias(name) for name in ("attempts", "failures", "throttled")),
        count_distinct("failing_bucket").alias("failing_buckets"),
    )
    return (
        totals.filter(col("attempts") > 0)
        .fillna("all")
        .select(
            "level",
            "data_name",
            "date_info",
            "attempts",
            "failures",
            "throttled",
            "failing_buckets",
        )
        .withColumn("failure_rate", col("failures") / col("attempts"))
    )
