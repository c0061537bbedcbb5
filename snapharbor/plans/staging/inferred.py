"""Stage pending snapshots using a schema inferred from their contents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapharbor.domain import DATASETS, READY, Dataset
from snapharbor.operators.inference import as_members, infer_shapes
from snapharbor.operators.keyed import skew_join
from snapharbor.operators.snapshots import list_elements
from snapharbor.plans.staging.jobs import open_latest_loads
from snapharbor.session import materialize, run_concurrently
from snapharbor.sources.warehouse import Warehouse
from snapharbor.sources.widening import SchemaEvolvingTable

_FIXED_COLUMNS = "load_id string, date_info string, account_id string"


def wide_staging(warehouse: Warehouse, dataset: Dataset) -> SchemaEvolvingTable:
    return SchemaEvolvingTable(
        warehouse.spark, warehouse.path(f"{dataset.staging_table}_wide"), _FIXED_COLUMNS
    )


def stage_with_inferred_schema(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Append the pending loads to each dataset's wide staging table, and return those tables by dataset name.

    Every field of the list elements becomes a column, and the schema evolves as new fields appear. The wide tables are
    separate from the declared-schema tables that feed promotion, so loads stay READY. No load is appended twice.
    """
    ready = materialize(warehouse.ledger.with_status(READY))
    loads = open_latest_loads(ready, warehouse.landing).filter(col("reason").isNull())
    loads = loads.withColumnRenamed("uuid", "load_id")
    jobs = (
        partial(_stage_dataset, wide_staging(warehouse, dataset), loads, dataset)
        for dataset in DATASETS.values()
    )
    return dict(zip(DATASETS, run_concurrently(warehouse.spark, jobs)))


def _stage_dataset(
    table: SchemaEvolvingTable, loads: DataFrame, dataset: Dataset
) -> DataFrame:
    staged_load_ids = table.read().select("load_id").distinct()
    new_loads = skew_join(
        loads.filter(col("dataset") == dataset.name),
        staged_load_ids,
        ["load_id"],
        "left_anti",
    )
    elements = list_elements(new_loads, dataset, "dataset", "load_id", "date_info")
    records = elements.withColumn("members", as_members(col("element")))
    for inferred_schema in infer_shapes(records, "dataset").values():
        table.append_records(records, inferred_schema)
    return table.read()
