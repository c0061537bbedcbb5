"""Entry points for promotion. Those that persist data write to ``folder``, or to a new shared folder by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from snapharbor.domain import ACHIEVEMENTS, CHARACTERS, DATASETS, DONE, STAGING, Dataset
from snapharbor.functions.naming import path_bucket
from snapharbor.operators.keyed import skew_join
from snapharbor.operators.targets import move_key_columns_first
from snapharbor.plans.promotion.changes import (
    SYNCED_CHARACTERS,
    change_feed,
    merge_with_deletes,
    audit_target,
)
from snapharbor.plans.promotion.jobs import promote, resume_promotion
from snapharbor.plans.promotion.rollback import roll_back
from snapharbor.sources.inputs import read_tables
from snapharbor.sources.ledger import filter_by_loads
from snapharbor.sources.warehouse import Warehouse


def promote_characters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Promote the staged characters and return the new target, one row per ocid."""
    return _promote(spark, data_dir, folder, CHARACTERS)


def promote_achievements(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Promote the staged achievements and return the new target, one row per account and achievement."""
    return _promote(spark, data_dir, folder, ACHIEVEMENTS)


def restart_promotion_after_stop(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume the loads left in PROCESSING. Return one row per load with the number of target rows it contributes."""
    inputs = (
        "load_ledger",
        *_dataset_table_names(CHARACTERS),
        *_dataset_table_names(ACHIEVEMENTS),
    )
    warehouse = Warehouse.starting_from(spark, data_dir, *inputs, folder=folder)
    resumed = resume_promotion(warehouse).select("uuid", lit(True).alias("resumed"))
    loads = (
        warehouse.ledger.current()
        .select("uuid", "status")
        .join(resumed, "uuid", "left")
    )
    for dataset, column in (
        (CHARACTERS, "character_rows"),
        (ACHIEVEMENTS, "achievement_rows"),
    ):
        rows_by_load = (
            warehouse.target(dataset).read().groupBy(col("load_id").alias("uuid"))
        )
        loads = loads.join(rows_by_load.agg(count("*").alias(column)), "uuid", "left")
    return loads.fillna({"resumed": False, "character_rows": 0, "achievement_rows": 0})


def roll_back_promoted_loads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Roll back each collector's latest promoted character loads, and return the outcome for every character."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, "load_ledger", *_dataset_table_names(CHARACTERS), folder=folder
    )
    (ledger,) = read_tables(spark, data_dir, "load_ledger")
    promoted = ledger.filter(
        (col("status") == DONE) & (col("data_name") == CHARACTERS.endpoint)
    )
    promoted = promoted.withColumn("bucket_name", path_bucket("source_path"))
    latest_days = promoted.groupBy("bucket_name").agg(
        F.max("date_info").alias("date_info")
    )
    return roll_back(
        warehouse,
        CHARACTERS,
        skew_join(promoted, latest_days, latest_days.columns, "left_semi"),
    )


def promotion_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how promoting the STAGING loads would change each character, without modifying any table."""
    return change_feed(*_target_and_staged_rows(spark, data_dir, STAGING))


def audit_character_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target with the loads marked DONE, checking for missing, stale or duplicate characters."""
    return audit_target(*_target_and_staged_rows(spark, data_dir, DONE))


def sync_characters_with_deletes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the STAGING loads into the synced table, soft-deleting characters that are no longer listed."""
    target, staged = _target_and_staged_rows(spark, data_dir, STAGING)
    table = Warehouse(spark, folder).table(SYNCED_CHARACTERS)
    synced = table.replace(
        merge_with_deletes(table.read() if table.exists() else target, staged)
    )
    last_seen = col("date_info").alias("last_seen")
    return synced.select(
        "ocid", "account_id", "character_name", last_seen, "is_deleted", "deleted_on"
    )


def _promote(
    spark: SparkSession, data_dir: str, folder: str | None, dataset: Dataset
) -> DataFrame:
    """Run a promotion and return the target of ``dataset``.

    Promotion marks the loads of all datasets DONE, so all of them must be merged if the ledger persists in ``folder``.
    """
    inputs = [
        name
        for ds in (DATASETS.values() if folder else [dataset])
        for name in _dataset_table_names(ds)
    ]
    warehouse = Warehouse.starting_from(
        spark, data_dir, "load_ledger", *inputs, folder=folder
    )
    promote(warehouse)
    return move_key_columns_first(warehouse.target(dataset).read(), dataset)


def _dataset_table_names(dataset: Dataset) -> tuple[str, str]:
    return f"staged_{dataset.subject}", f"target_{dataset.subject}"


def _target_and_staged_rows(
    spark: SparkSession, data_dir: str, status: str
) -> tuple[DataFrame, DataFrame]:
    ledger, staged, target = read_tables(
        spark, data_dir, "load_ledger", *_dataset_table_names(CHARACTERS)
    )
    return target, filter_by_loads(staged, ledger.filter(col("status") == status))
