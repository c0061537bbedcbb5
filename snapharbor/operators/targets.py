"""Deduplication rules for staged and target rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapharbor.domain import Dataset
from snapharbor.operators.keyed import any_null, latest_per_key

# Order by snapshot date first, so that a late-arriving old snapshot never overwrites a newer one.
RECENCY_COLUMNS = ("date_info", "loaded_at", "load_id")


def dedup_order_columns(
    dataset: Dataset, recency: Sequence[str] = RECENCY_COLUMNS
) -> list[str]:
    """Return the columns that rank rows with the same key. Value columns break ties, so the result is deterministic."""
    return [
        *recency,
        *(name for name in dataset.value_columns if name not in dataset.key),
    ]


def newest_rows(
    rows: DataFrame, dataset: Dataset, recency: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the entire latest row for each key. Rows with a null key column are dropped."""
    return latest_per_key(
        rows.filter(~any_null(dataset.key)),
        dataset.key,
        dedup_order_columns(dataset, recency),
    )


def move_key_columns_first(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Reorder the columns so that the key columns come first."""
    return rows.select(
        *dataset.key, *(name for name in rows.columns if name not in dataset.key)
    )
