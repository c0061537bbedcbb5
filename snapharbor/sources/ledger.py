"""The load ledger: one row per collection attempt, with the processing status of its snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, current_timestamp, lit

from snapharbor.domain import PROCESSING, STAGING
from snapharbor.operators.keyed import is_broadcastable, latest_per_key, split_skew_join
from snapharbor.sources.tables import ConcurrentWriteError, Table, TableSpec

LEDGER = TableSpec(
    "load_ledger",
    "uuid string, data_name string, date_info string, source_path string, status string, msg string, "
    "update_date timestamp, revision bigint",
)


class Ledger:
    """Tracks the current state of all loads.

    Each update is appended as the load's next ``revision``, so updating a few loads never rewrites the others. Every
    method that modifies loads does so in a single atomic write.
    """

    def __init__(self, table: Table):
        self.table = table

    def current(self) -> DataFrame:
        """Return the latest revision of each load. Filters are pushed down to the scan for loads with no updates."""
        ledger_df = self.table.read()
        if not self.table.version:
            return ledger_df
        updates_df = ledger_df.filter("revision > 0")
        unchanged_df = ledger_df.filter("revision = 0").join(
            updates_df, "uuid", "left_anti"
        )
        return unchanged_df.union(latest_per_key(updates_df, ["uuid"], ["revision"]))

    def with_status(self, status: str) -> DataFrame:
        return self.current().filter(col("status") == status)

    def record(self, loads: DataFrame) -> None:
        """Insert new loads, which must have unique IDs. Loads already in the ledger keep their current state."""
        version = self.table.version
        self.table.append(
            with_initial_revision(loads).join(self.table.read(), "uuid", "left_anti"),
            based_on=version,
        )

    def set_status(
        self, loads: DataFrame, status: Column | str, updated_at: Column | None = None
    ) -> DataFrame:
        """Set ``status`` on loads read from ``current`` and return the written rows. ``updated_at`` defaults to now.

        Raises ``ConcurrentWriteError`` without writing anything if a load has been modified since it was read.
        """
        version = self.table.version
        expected_revisions = loads.select("uuid", col("revision").alias("seen"))
        if (
            version
            and expected_revisions.join(self.table.read(), "uuid")
            .filter("revision > 0 AND revision > seen")
            .first()
        ):
            raise ConcurrentWriteError(
                "a load has changed since it was read; run the job again"
            )
        updates = {
            "status": lit(status),
            "update_date": current_timestamp() if updated_at is None else updated_at,
            "revision": col("revision") + 1,
        }
        return self.table.append(loads.withColumns(updates), based_on=version)

    def claim(self, updated_at: Column | None = None) -> DataFrame | None:
        """Mark all STAGING loads as PROCESSING and return them. If there are none, return None without writing."""
        staged_loads = self.with_status(STAGING)
        return (
            None
            if staged_loads.isEmpty()
            else self.set_status(staged_loads, PROCESSING, updated_at)
        )

    def compact(self) -> None:
        """Keep only each load's latest revision."""
        version = self.table.version
        self.table.replace(self.current(), based_on=version)


def with_initial_revision(loads: DataFrame) -> DataFrame:
    """Add ``revision`` 0 to loads so that they match the ledger schema."""
    return loads.withColumn("revision", lit(0))


def load_ids(loads: DataFrame) -> DataFrame:
    """Select each load's ``uuid`` as ``load_id``, the join key used by the staging tables."""
    return loads.select(col("uuid").alias("load_id"))


def filter_by_loads(staged_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the staged rows that belong to ``loads``. If the IDs are few enough, broadcast them to avoid a shuffle."""
    ids = load_ids(loads)
    if is_broadcastable(ids):
        return staged_df.join(broadcast(ids), "load_id", "left_semi").select(
            *staged_df.columns
        )
    return split_skew_join(staged_df, ids, ["load_id"], "left_semi")
