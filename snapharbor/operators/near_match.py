"""Fuzzy join that finds all pairs of strings within a Levenshtein distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return distinct row pairs whose strings are equal or differ by one inserted, deleted or replaced code point.

    Adds ``edits`` (0 or 1). Each edit type has its own join keys, and only matching rows share a key, so the cost
    scales with the output size instead of the number of possible pairs.
    """
    probes = _with_edit_keys(left, left_col, if_shorter="insert", if_longer="delete")
    index = _with_edit_keys(right, right_col, if_shorter="delete", if_longer="insert")
    # Force a sort-merge join: Spark's size estimates ignore the exploded keys and could trigger an unsafe broadcast.
    pairs = probes.join(index.hint("merge"), "_edit_key").drop("_edit_key")
    # levenshtein returns -1 above the threshold, which happens only on a hash collision.
    return (
        pairs.withColumn("edits", levenshtein(left_col, right_col, 1))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _with_edit_keys(
    df: DataFrame, column: str, if_shorter: str, if_longer: str
) -> DataFrame:
    """Explode to one row per join key: two for the full string and two for each single-code-point deletion."""
    text, position = col(column), col("_position")
    shortened = concat(substring(text, 1, position - 1), substr(text, position + 1))
    keys = when(
        position == 0,
        array(xxhash64(lit("equal"), text), xxhash64(lit(if_shorter), text)),
    )
    keys = keys.otherwise(
        array(
            xxhash64(lit("replace"), position, shortened),
            xxhash64(lit(if_longer), shortened),
        )
    )
    positions = df.withColumn("_position", explode(sequence(lit(0), length(text))))
    return positions.withColumn("_edit_key", explode(keys)).drop("_position")
