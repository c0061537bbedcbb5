"""Entry points for staging. Those that persist data write to ``folder``, or to a new shared folder by default."""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, when

from snapharbor.domain import ACHIEVEMENTS, CHARACTERS, DATASETS, READY
from snapharbor.functions.json_values import is_json
from snapharbor.operators.keyed import latest_per_key, skew_join
from snapharbor.plans.staging import audits, upkeep
from snapharbor.plans.staging.inferred import stage_with_inferred_schema
from snapharbor.session import scratch_folder
from snapharbor.sources.database import (
    PARTITION_COLUMN,
    Database,
    with_partition_column,
)
from snapharbor.sources.inputs import read_table, read_tables
from snapharbor.sources.landing import ObjectFolder
from snapharbor.sources.ledger import load_ids
from snapharbor.sources.warehouse import Warehouse

_CHARACTER_COLUMNS = (
    "ocid",
    "account_id",
    "character_name",
    "world_name",
    "character_class",
    "character_level",
)


def _largest_pending_load(ledger: DataFrame, objects: DataFrame) -> Row | None:
    pending = ledger.filter(
        (col("status") == READY) & (col("data_name") == CHARACTERS.endpoint)
    )
    candidates = objects.join(
        pending.groupBy("source_path").agg(F.min("uuid").alias("uuid")), "source_path"
    )
    # Use a column instead of a filter so the check is not pushed below the join and only pending objects are parsed.
    body = col("body")
    size = when(body.rlike(r"\A\s*\[") & is_json(body), length(body)).alias("size")
    largest = (
        candidates.select("source_path", "uuid", size)
        .orderBy(desc("size"), "uuid")
        .first()
    )
    return largest if largest and largest.size else None


def _with_pending_objects(
    spark: SparkSession, data_dir: str, folder: str | None, *inputs: str
) -> Warehouse:
    warehouse = Warehouse.starting_from(
        spark, data_dir, "load_ledger", *inputs, folder=folder
    )
    return warehouse.land_pending(read_table(spark, data_dir, "landed_objects"))


def append_staging_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    first_recent_day: str = "20240210",
) -> DataFrame:
    """Append the staged characters to a relational database, the backlog first and then the recent days.

    Returns the resulting table, read back from the database.
    """
    database = database or Database.of_session(spark)
    staged = read_table(spark, data_dir, "staged_characters")
    is_recent = col("date_info") >= first_recent_day
    for batch in (staged.filter(~is_recent), staged.filter(is_recent)):
        database.append(with_partition_column(batch), CHARACTERS.staging_table)
    stored = database.read(spark, CHARACTERS.staging_table, PARTITION_COLUMN)
    return stored.select(*_CHARACTER_COLUMNS, "date_info", "load_id", "loaded_at")


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in landed snapshot elements, and which the declared schemas are missing."""
    return audits.element_fields(read_table(spark, data_dir, "landed_objects"))


def audit_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every staged load for duplicate appends, null keys, conflicting rows and a missing ledger entry."""
    ledger = read_table(spark, data_dir, "load_ledger")
    reports = (
        audits.audit_loads(
            read_table(spark, data_dir, f"staged_{dataset.subject}"), ledger, dataset
        )
        for dataset in DATASETS.values()
    )
    return reduce(DataFrame.unionByName, reports)


def flag_shrunken_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag character snapshots under half their collector's recent median size, which were probably truncated."""
    return audits.undersized_snapshots(
        *read_tables(spark, data_dir, "load_ledger", "staged_characters")
    )


def compact_staging(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the promoted achievement loads, deduplicate rows, and return the rows remaining in staging."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, "load_ledger", "staged_achievements", folder=folder
    )
    return upkeep.compact_staging_table(warehouse, ACHIEVEMENTS)


def compact_landed_objects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the many small landed objects into one dataset, and return each object's size and checksum."""
    return upkeep.pack_objects(
        Warehouse(spark, folder), read_table(spark, data_dir, "landed_objects")
    )
