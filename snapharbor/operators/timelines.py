"""Interval merging and version numbering for time series.

Callers first aggregate to one row per key and time step, so window size is bounded by the number of time steps,
regardless of how many raw rows a key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, pmod, struct, when

Aggregations = Mapping[str, Callable[[str], Column]]


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], max_gap: int, totals: Aggregations
) -> DataFrame:
    """Transitively merge each key's intervals that overlap or are at most ``max_gap`` apart (gaps and islands).

    Intervals have integer ``start`` and ``end`` columns, and ``start`` must be unique per key. ``totals`` maps each
    additional column to its aggregate function.
    """
    window = Window.partitionBy(*key).orderBy("start")
    max_preceding_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") - max_preceding_end > max_gap, lit(True))
    return (
        intervals.withColumn("_opens_run", is_run_start)
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*key, "_run")
        .agg(*interval_aggregates(totals))
        .drop("_run")
    )


def merge_intervals_in_blocks(
    intervals: DataFrame,
    key: Sequence[str],
    max_gap: int,
    totals: Aggregations,
    block_width: int,
) -> DataFrame:
    """Run ``merge_intervals`` in two stages for long timelines. No interval may cross a multiple of ``block_width``.

    Each block is merged independently. Only its boundary runs, at most two, are then merged across blocks.
    """
    bucketed = intervals.withColumn(
        "_block", col("start") - pmod("start", lit(block_width))
    )
    runs = merge_intervals(bucketed, [*key, "_block"], max_gap, totals)
    block_start = col("_block")
    is_interior = (col("start") - max_gap >= block_start) & (
        col("end") + max_gap < block_start + block_width
    )
    regrouped_runs = runs.withColumn("_block", when(is_interior, block_start))
    return merge_intervals(regrouped_runs, [*key, "_block"], max_gap, totals).drop(
        "_block"
    )


def interval_aggregates(totals: Aggregations) -> list[Column]:
    """Return the aggregate expressions that merge a group of intervals into one."""
    return [
        aggregate(name).alias(name)
        for name, aggregate in {"start": F.min, "end": F.max, **totals}.items()
    ]


def with_version_no(
    df: DataFrame, key: Sequence[str], date_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add ``version_no``, which starts at 1 and increments when ``tracked_columns`` differ from the previous row."""
    window = Window.partitionBy(*key).orderBy(date_column)
    state = struct(*tracked_columns)
    return (
        df.withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .withColumn("version_no", count_if("_changed").over(window))
        .drop("_changed")
    )
