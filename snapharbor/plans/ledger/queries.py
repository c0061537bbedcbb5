"""Entry points for the ledger. Any writes go to ``folder``, or a new shared folder by default."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapharbor.domain import STAGING
from snapharbor.plans.ledger import reports
from snapharbor.sources.database import Database
from snapharbor.sources.inputs import read_table, read_tables
from snapharbor.sources.warehouse import Warehouse

# A fixed timestamp keeps runs with default arguments deterministic.
DEFAULT_CLAIM_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)


def claim_staged_loads(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    claimed_at: datetime = DEFAULT_CLAIM_TIME,
) -> DataFrame:
    """Move all STAGING loads to PROCESSING in one update, and return the ledger with the claimed loads flagged."""
    ledger = Warehouse.starting_from(
        spark, data_dir, "load_ledger", folder=folder
    ).ledger
    staged_loads = ledger.with_status(STAGING).select(
        "uuid", lit(True).alias("claimed")
    )
    ledger.claim(lit(claimed_at))
    return (
        ledger.current()
        .drop("revision")
        .join(staged_loads, "uuid", "left")
        .fillna({"claimed": False})
    )


def ledger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staging and promotion backlog, including how many loads have been pending for more than a day."""
    return reports.backlog(read_table(spark, data_dir, "load_ledger"))


def find_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a collector has no usable snapshot. The daily schedule does not backfill them."""
    return reports.snapshot_gaps(read_table(spark, data_dir, "load_ledger"))


def reconcile_ledger_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned objects, pending loads without data, and snapshots that would be staged twice."""
    return reports.reconcile_ledger(
        *read_tables(spark, data_dir, "load_ledger", "landed_objects")
    )


def plan_object_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify landed objects that can be purged without data loss, with a retention reason for the rest."""
    return reports.purge_plan(
        *read_tables(spark, data_dir, "load_ledger", "landed_objects")
    )


def collections_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily collections that never succeeded and whether each is retryable."""
    return reports.failed_collections(read_table(spark, data_dir, "load_ledger"))


def collection_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collection attempts and failures by endpoint and day, with subtotals and a grand total."""
    return reports.failure_rates(read_table(spark, data_dir, "load_ledger"))
