"""Skew-tolerant deduplication and join operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_HASHES = 2_000_000

MIN_HOT_ROWS = 10_000
_MAX_HOT_KEYS = 100


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` per key, nulls lowest. Remaining columns break ties, left to right.

    Uses an aggregate instead of a window so that each task reduces a hot key to one row before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(struct(*order, *other_columns)).alias("_best")
    )
    return latest.select(*key, "_best.*").select(*rows.columns)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. Reusing
    the partitioning of an upstream aggregate on the same key would prevent that; the null-safe comparison forces a
    separate shuffle for the join. ``where`` is an additional join condition.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    condition = reduce(and_, conditions if where is None else [*conditions, where])
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that would each fill half a shuffle partition, or None if there are none.

    An approximate top-k sketch finds at most ``_MAX_HOT_KEYS`` keys in a single pass over the key columns.
    """
    key_hash = xxhash64(*key)
    top_k = call_function(
        "approx_top_k", key_hash, lit(_MAX_HOT_KEYS), lit(10 * _MAX_HOT_KEYS)
    )
    total_rows, top_counts = rows.agg(F.count("*"), top_k).first()
    rows_per_task = total_rows / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes = [
        value
        for value, count in top_counts
        if count >= max(rows_per_task / 2, MIN_HOT_ROWS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_join`` without shuffling hot keys. ``rows`` is read more than once, so it should be materialized.

    AQE measures compressed bytes, so it underestimates skew when a hot key's rows are duplicates or near-duplicates.
    Hot keys therefore use a broadcast join against their rows in ``lookup_df``. ``lookup_df`` must have one row per
    key, so at most ``_MAX_HOT_KEYS`` rows are broadcast.
    """
    is_hot = find_hot_keys(rows, key)
    if is_hot is None:
        return skew_join(rows, lookup_df, key, how)
    hot_joined = skew_join(
        rows.filter(is_hot), broadcast(lookup_df.filter(is_hot)), key, how
    )
    return hot_joined.union(skew_join(rows.filter(~is_hot), lookup_df, key, how))


def narrow_to_batch(df: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter a large ``df`` to the keys of a small, materialized ``batch`` to avoid shuffling all of it.

    The result is a superset of the matching rows. If the batch is too large to broadcast, ``df`` is returned as is.
    """
    if batch.count() > MAX_BROADCAST_HASHES:
        return df
    batch_hashes = broadcast(batch.select(xxhash64(*key).alias("_wanted")))
    return df.join(batch_hashes, xxhash64(*key) == col("_wanted"), "left_semi")


def is_broadcastable(df: DataFrame) -> bool:
    """Check by row count whether a narrow, materialized DataFrame is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``is_broadcastable``. Larger DataFrames are left to be shuffled."""
    return broadcast(df) if is_broadcastable(df) else df


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of ``columns`` is null."""
    return reduce(or_, map(isnull, columns))
