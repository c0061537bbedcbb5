"""Merge staged loads into the targets: claim the loads, rewrite the targets, and only then mark the loads DONE."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from snapharbor.domain import DATASETS, DONE, PROCESSING, Dataset
from snapharbor.operators.keyed import any_null
from snapharbor.operators.targets import RECENCY_COLUMNS, newest_rows
from snapharbor.session import materialize, run_concurrently
from snapharbor.sources.ledger import filter_by_loads
from snapharbor.sources.tables import Table, TableSpec, append_new
from snapharbor.sources.warehouse import Warehouse


def quarantine_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of distinct rows that could not be promoted because a key column is null."""
    return warehouse.table(TableSpec(f"quarantine_{dataset.name}", dataset.schema))


def promote(warehouse: Warehouse, recency: Sequence[str] = RECENCY_COLUMNS) -> None:
    """Claim all STAGING loads and merge them into the targets. This is a no-op if there are none."""
    claimed = warehouse.ledger.claim()
    if claimed is not None:
        _merge_and_mark_done(warehouse, claimed, recency)


def resume_promotion(
    warehouse: Warehouse, recency: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Finish promoting the loads that an interrupted run left in PROCESSING, and return them.

    The merge is idempotent, so it is safe to rerun regardless of where the previous run stopped.
    """
    claimed = warehouse.ledger.with_status(PROCESSING)
    if not claimed.isEmpty():
        claimed = materialize(claimed)
        _merge_and_mark_done(warehouse, claimed, recency)
    return claimed


def _merge_and_mark_done(
    warehouse: Warehouse, claimed: DataFrame, recency: Sequence[str]
) -> None:
    datasets = [
        dataset for dataset in DATASETS.values() if warehouse.staging(dataset).exists()
    ]
    run_concurrently(
        warehouse.spark,
        (
            partial(_merge_into_target, warehouse, dataset, claimed, recency)
            for dataset in datasets
        ),
    )
    warehouse.ledger.set_status(claimed, DONE)


def _merge_into_target(
    warehouse: Warehouse, dataset: Dataset, claimed: DataFrame, recency: Sequence[str]
) -> None:
    """Upsert the claimed loads by rewriting the target, unless they have no rows for it. Staging is read once.

    Daily snapshots touch nearly every key, so an incremental update would gain little over a full rewrite.
    """
    staged = materialize(
        filter_by_loads(warehouse.staging(dataset).read(), claimed).drop("copies")
    )
    if staged.isEmpty():
        return
    target = warehouse.target(dataset)
    version = target.version
    candidates = warehouse.target_candidates(dataset).unionByName(staged)
    # A target previously written by this job has no null keys, so in that case only staged rows need checking.
    append_new(
        quarantine_table(warehouse, dataset),
        (staged if version else candidates).filter(any_null(dataset.key)),
    )
    target.replace(newest_rows(candidates, dataset, recency), based_on=version)
