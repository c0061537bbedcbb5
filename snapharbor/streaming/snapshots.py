"""Streaming snapshot pipeline: stage objects as they land, and promote rows as they are staged."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    now,
    regexp_extract,
    unix_micros,
    when,
)

from snapharbor.domain import DATASETS, STAGING, Dataset
from snapharbor.functions.dates import compact_day, parse_compact_date, seoul_date
from snapharbor.functions.naming import path_dataset, deterministic_uuid
from snapharbor.operators.snapshots import (
    count_accounts,
    count_elements,
    parse_snapshots,
)
from snapharbor.operators.targets import newest_rows
from snapharbor.plans.staging.jobs import staged_rows
from snapharbor.sources.tables import TableSpec, append_all, merge_into
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

STAGED = "staged"
OBJECT_LOG = TableSpec(
    "object_log",
    "source_path string, dataset string, outcome string, rows_staged bigint, accounts bigint",
)
QUARANTINED_OBJECTS = TableSpec(
    "quarantined_objects",
    "source_path string, modified_at timestamp, body string, outcome string",
)


def stage_objects(warehouse: Warehouse, objects: DataFrame) -> None:
    """Flatten each incoming object into its dataset's staging table, or quarantine it, and log the outcome.

    Each staged object is then recorded in the ledger as a STAGING load, making it eligible for promotion.
    """
    counts = {
        "rows_staged": _count_for_staged_dataset(count_elements),
        "accounts": _count_for_staged_dataset(count_accounts),
    }
    endpoint = _count_for_staged_dataset(lambda _, dataset: lit(dataset.endpoint))

    def write_batch(batch: DataFrame, label: str) -> None:
        loads = _derive_load_metadata(batch)
        writes = {
            warehouse.table(QUARANTINED_OBJECTS): loads.filter(col("outcome") != STAGED)
        }
        for dataset in DATASETS.values():
            writes[warehouse.staging(dataset)] = staged_rows(
                loads.filter(_is_staged_as(dataset)), dataset
            )
        append_all(writes, label)
        ledger_cols = {
            "data_name": endpoint,
            "status": lit(STAGING),
            "msg": lit(""),
            "update_date": now(),
        }
        warehouse.ledger.record(
            loads.filter(col("outcome") == STAGED).withColumns(ledger_cols)
        )
        warehouse.table(OBJECT_LOG).append(loads.withColumns(counts), label)

    drain(warehouse, "stage_objects", objects, write_batch)


def upsert_staged_rows(
    warehouse: Warehouse, dataset: Dataset, staged_df: DataFrame
) -> None:
    """Upsert a stream of staged rows into the dataset's target. Each micro-batch merge is idempotent."""
    target = warehouse.target(dataset)
    deduplicate = partial(newest_rows, dataset=dataset)
    drain(
        warehouse,
        f"promote_{dataset.subject}",
        staged_df,
        lambda batch, _: merge_into(target, batch, deduplicate),
    )


def _derive_load_metadata(objects: DataFrame) -> DataFrame:
    """Derive each object's dataset and date from its path, not the ledger. The date defaults to the landing date."""
    path_date = parse_compact_date(regexp_extract("source_path", r"/(\d{8})[^/]*\z", 1))
    dataset = path_dataset(col("source_path"))
    unknown_body = when(dataset.isin(*DATASETS), None).otherwise(col("body"))
    loads = parse_snapshots(
        objects.withColumn("unknown_body", unknown_body)
    ).withColumns(
        {
            "dataset": dataset,
            "uuid": deterministic_uuid("source_path", unix_micros("modified_at")),
            "date_info": compact_day(coalesce(path_date, seoul_date("modified_at"))),
        }
    )
    parse_outcome = coalesce("flaw", lit(STAGED))
    outcome = when(col("dataset").isin(*DATASETS), parse_outcome).otherwise(
        "unknown_dataset"
    )
    return loads.withColumns(
        {"outcome": outcome, "body": coalesce("body", "unknown_body")}
    )


def _is_staged_as(dataset: Dataset) -> Column:
    return (col("outcome") == STAGED) & (col("dataset") == dataset.name)


def _count_for_staged_dataset(count_fn: Callable[[Column, Dataset], Column]) -> Column:
    document = col("document")
    return coalesce(
        *(
            when(_is_staged_as(dataset), count_fn(document, dataset))
            for dataset in DATASETS.values()
        )
    )
