"""Running aggregates over ordered groups of any size.

A standard window sends an entire group to one task. These operators range-partition the rows evenly by group and
order, apply a window within each partition, and then combine the result with the aggregate of the preceding partitions.

``order`` should be unique within a group, since tied rows always end up in the same partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from snapharbor.operators.keyed import skew_join
from snapharbor.session import materialize

Order = Sequence[Column | str]

_ROWS_PER_BLOCK = 1024


def with_preceding_sum(
    df: DataFrame, name: str, value: Column, group: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    return _with_running_aggregate(
        df, name, value, group, order, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_preceding_min(
    df: DataFrame, name: str, value: Column, group: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name``: the minimum non-null ``value`` over the group's preceding rows."""
    return _with_running_aggregate(df, name, value, group, order, F.min, least)


def with_preceding_max(
    df: DataFrame, name: str, value: Column, group: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name``: the maximum non-null ``value`` over the group's preceding rows."""
    return _with_running_aggregate(df, name, value, group, order, F.max, greatest)


def with_position(
    df: DataFrame, name: str, group: Sequence[str], order: Order
) -> DataFrame:
    """Add column ``name``: the row's zero-based position in its group."""
    return with_preceding_sum(df, name, lit(1), group, order)


def with_preceding_values(
    df: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Order,
    count: int,
) -> DataFrame:
    """Add column ``name``: an array of ``value`` from up to ``count`` immediately preceding rows in the group.

    Groups are split into blocks by position. The last ``count`` rows of each block are replicated into the next one.
    """
    block_size = max(_ROWS_PER_BLOCK, count)
    position = col("_position")
    current_block = floor(position / block_size)
    blocks = sequence(current_block, floor((position + count) / block_size))
    lookback_window = (
        Window.partitionBy(*group, "_block").orderBy(position).rowsBetween(-count, -1)
    )
    return (
        with_position(df, "_position", group, order)
        .withColumn("_block", explode(blocks))
        .withColumn(name, collect_list(value).over(lookback_window))
        .filter(col("_block") == current_block)
        .drop("_position", "_block")
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Order,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep the partitions identical across both reads.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    )

    preceding_partitions = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        partitioned.groupBy(*group, "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(
            *group,
            "_slice",
            aggregate("_total").over(preceding_partitions).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = partitioned.withColumn(name, aggregate(value).over(preceding_rows))
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = skew_join(local_totals, broadcast(prefix_totals), [*group, "_slice"])
    return joined.withColumn(name, combine(col(name), col("_carried"))).drop(
        "_slice", "_carried"
    )
