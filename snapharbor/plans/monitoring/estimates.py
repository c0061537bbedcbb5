"""Estimates and samples of the call log, computed from small, mergeable per-task summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from snapharbor.functions.dates import seoul_date
from snapharbor.operators.keyed import broadcast_if_small, skew_join
from snapharbor.session import materialize

# 2^14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14

# With 3,000 counters the count error is under 0.1 percent of all calls. A threshold of 0.9 percent therefore reports
# every character with at least 1 percent and none under 0.8 percent.
_FREQUENT_ITEMS_CAPACITY = 3_000
HOT_SHARE = 0.009
_MERGE_FAN_IN = 512

SAMPLE_SIZE = 20


def distinct_characters(responses: DataFrame) -> DataFrame:
    """Estimate distinct characters per endpoint and day. The 7-day count merges daily sketches to avoid a rescan."""
    # Hash the ids because the HLL sketch would skip an empty string.
    ocid_hash = when(col("ocid").isNotNull(), xxhash64("ocid"))
    daily_sketches = responses.groupBy(
        "data_nm", seoul_date("called_at").alias("call_day")
    ).agg(
        count("*").alias("calls"),
        hll_sketch_agg(ocid_hash, _HLL_REGISTER_BITS).alias("sketch"),
    )
    window_7d = (
        Window.partitionBy("data_nm")
        .orderBy(unix_date("call_day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily_sketches.select(
        "data_nm",
        "call_day",
        "calls",
        hll_sketch_estimate("sketch").alias("characters"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias(
            "characters_7d"
        ),
    )


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Compute each endpoint's p50, p95 and p99 latency and p99 response size from histograms.

    Milliseconds and bytes are integers in a limited range, so a histogram stays small regardless of call volume.
    It is exact and aggregates in parallel, whereas an endpoint's sketches would have to be merged in a single task.
    """
    metrics = create_map(lit("ms"), "elapsed_ms", lit("bytes"), octet_length("body"))
    values = responses.select("data_nm", explode(metrics).alias("unit", "value"))
    histogram = values.groupBy("data_nm", "unit", "value").agg(
        count("value").alias("calls")
    )
    window = Window.partitionBy("data_nm", "unit")
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("calls").over(window.orderBy("value")),
            "total": F.sum("calls").over(window),
        }
    )

    def percentile(percent: int, unit: str) -> Column:
        reaches_percentile = (col("unit") == unit) & (
            col("up_to_here") * 100 >= col("total") * percent
        )
        return (
            F.min(when(reaches_percentile, col("value")))
            .cast("bigint")
            .alias(f"p{percent}_{unit}")
        )

    return cumulative.groupBy("data_nm").agg(
        F.sum(when(col("unit") == "ms", col("calls"))).alias("timed_calls"),
        *(percentile(percent, "ms") for percent in (50, 95, 99)),
        percentile(99, "bytes"),
    )


def hot_characters(responses: DataFrame) -> DataFrame:
    """Return the characters whose estimated share of all calls is at least ``HOT_SHARE``.

    Each task builds one frequent-items sketch. They are merged in two stages to bound the fan-in of the final task.
    """
    calls = responses.filter(col("ocid").isNotNull()).withColumn(
        "branch", spark_partition_id() % _MERGE_FAN_IN
    )
    partial_sketches = calls.groupBy("branch").agg(
        count("*").alias("calls"),
        expr(f"approx_top_k_accumulate(ocid, {_FREQUENT_ITEMS_CAPACITY})").alias(
            "sketch"
        ),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_FREQUENT_ITEMS_CAPACITY}), {int(2 / HOT_SHARE)})"
    )
    # Spark raises an error when merging zero sketches. With a grouping key, an empty log returns no rows instead.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("calls").alias("total_calls"), top_k.alias("top")
    )
    characters = merged.select(
        inline("top").alias("ocid", "estimated_calls"), "total_calls"
    )
    return characters.filter(col("estimated_calls") >= col("total_calls") * HOT_SHARE)


def stratified_sample(responses: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample up to ``size`` responses per endpoint and status by the hash of their id, and add sampling weights.

    Sampling reads no bodies and each task keeps only its top ``size`` ids per stratum. Bodies are joined afterwards.
    """
    stratum_key = ["data_nm", "http_status"]
    row_num = row_number().over(
        Window.partitionBy(*stratum_key).orderBy(
            sha2(col("call_id").cast("string"), 256)
        )
    )
    sampled_ids = responses.select(
        "call_id", *stratum_key, row_num.alias("place")
    ).filter(col("place") <= size)
    stratum_sizes = responses.groupBy(*stratum_key).agg(
        count("*").alias("stratum_size")
    )
    ids_with_sizes = materialize(
        skew_join(sampled_ids, stratum_sizes, stratum_key).select(
            "call_id", "stratum_size"
        )
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    sample = responses.join(broadcast_if_small(ids_with_sizes), "call_id")
    return sample.select(
        "call_id", *stratum_key, "body", "stratum_size", weight.alias("weight")
    )
