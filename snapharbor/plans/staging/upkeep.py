"""Compact the staging tables and the object store without data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2

from snapharbor.domain import DATASETS, DONE, Dataset
from snapharbor.functions.naming import parse_object_path
from snapharbor.operators.keyed import skew_join, split_skew_join
from snapharbor.sources.ledger import load_ids, filter_by_loads
from snapharbor.sources.tables import Table, TableSpec
from snapharbor.sources.warehouse import Warehouse

PACKED_OBJECTS = TableSpec(
    "packed_objects",
    "source_path string, bucket_name string, body string, modified_at timestamp, data_name string, date_info string",
    partition_by=("data_name", "date_info"),
    rebalance=True,
)


def staging_archive(warehouse: Warehouse, dataset: Dataset) -> Table:
    return warehouse.table(
        TableSpec(f"archive_{dataset.name}", warehouse.staging(dataset).spec.schema)
    )


def compact_staging_table(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Archive the rows of DONE loads, merge duplicates appended by retries, and return the compacted staging rows.

    The archive is written first, skipping rows whose ``(load_id, loaded_at)`` is already archived. An interrupted run
    therefore loses no rows, and a rerun archives none twice, even if more rows were staged in the meantime.
    """
    staging = warehouse.staging(dataset)
    archive = staging_archive(warehouse, dataset)
    version = staging.version
    staged_df = staging.read()
    done_loads = warehouse.ledger.with_status(DONE)
    join_keys = ["load_id", "loaded_at"]
    archive.append(
        skew_join(
            filter_by_loads(staged_df, done_loads),
            archive.read().select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    )
    remaining_df = split_skew_join(
        staged_df, load_ids(done_loads), ["load_id"], "left_anti"
    )
    merged_df = remaining_df.groupBy(
        "load_id", "date_info", *dataset.value_columns
    ).agg(F.min("loaded_at").alias("loaded_at"), F.sum("copies").alias("copies"))
    return staging.replace(merged_df, based_on=version).select(*merged_df.columns)


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact staging and the ledger. Return the obsolete folders of the ledger, landing, staging and target tables."""
    staged_datasets = [
        dataset for dataset in DATASETS.values() if warehouse.staging(dataset).exists()
    ]
    if warehouse.ledger.table.exists():
        warehouse.ledger.compact()
    for dataset in staged_datasets:
        compact_staging_table(warehouse, dataset)
    dataset_tables = [
        get_table(dataset)
        for dataset in DATASETS.values()
        for get_table in (warehouse.staging, warehouse.target)
    ]
    tables = (warehouse.ledger.table, warehouse.landing.table, *dataset_tables)
    return [folder for table in tables for folder in table.obsolete_folders()]


def pack_objects(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Compact landed objects into large files partitioned by endpoint and day. Return a manifest of the output."""
    packed_df = warehouse.table(PACKED_OBJECTS).replace(
        objects.withColumns(parse_object_path("source_path"))
    )
    return packed_df.select(
        "source_path",
        "bucket_name",
        "data_name",
        "date_info",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
        "modified_at",
    )
