"""The root storage location for all job output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapharbor.domain import DATASETS, READY, Dataset
from snapharbor.operators.keyed import broadcast_if_small
from snapharbor.operators.targets import newest_rows
from snapharbor.session import configure_session, scratch_folder
from snapharbor.sources.inputs import read_table
from snapharbor.sources.landing import LandingStore
from snapharbor.sources.ledger import LEDGER, Ledger, with_initial_revision
from snapharbor.sources.queues import FileQueue
from snapharbor.sources.tables import Table, TableSpec

ADOPTABLE_TABLES = (
    "load_ledger",
    "landed_objects",
    *(
        f"{stage}_{dataset.subject}"
        for stage in ("staged", "target")
        for dataset in DATASETS.values()
    ),
)


class Warehouse:
    """The ledger, landed snapshots, queues, staging and target tables under one ``folder``.

    If ``folder`` is omitted, a new one is created in the session's shared folder. ``initial`` maps table names to
    existing data, which is read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/") if folder else scratch_folder(spark)
        self._initial = initial or {}

    @classmethod
    def starting_from(
        cls, spark: SparkSession, data_dir: str, *inputs: str, folder: str | None = None
    ) -> "Warehouse":
        """Create a warehouse seeded with the given ``ADOPTABLE_TABLES`` from ``data_dir``."""
        tables = {name: read_table(spark, data_dir, name) for name in inputs}
        if LEDGER.name in tables:
            tables[LEDGER.name] = with_initial_revision(tables[LEDGER.name])
        for dataset in DATASETS.values():
            if (staged_df := tables.pop(f"staged_{dataset.subject}", None)) is not None:
                tables[dataset.staging_table] = with_initial_copy_count(staged_df)
        landed_objects = tables.pop("landed_objects", None)
        warehouse = cls(spark, folder, tables)
        if landed_objects is not None and not warehouse.landing.table.exists():
            warehouse.landing.copy_from(landed_objects)
        return warehouse

    def land_pending(self, objects: DataFrame) -> "Warehouse":
        """Copy only the ``objects`` referenced by READY loads into the landing store, and return this warehouse."""
        paths = self.ledger.with_status(READY).select("source_path")
        self.landing.copy_from(
            objects.join(broadcast_if_small(paths), "source_path", "left_semi")
        )
        return self

    def import_initial_rows(self) -> None:
        """Copy the initial tables into the warehouse folder so that it can be reopened without their sources."""
        dataset_tables = [
            table(dataset)
            for dataset in DATASETS.values()
            for table in (self.staging, self.target)
        ]
        for table in (self.ledger.table, *dataset_tables):
            if table.spec.name in self._initial:
                table.replace(table.read())

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, self.path(spec.name), spec, self._initial.get(spec.name)
        )

    def queue(self, name: str = "request_queue") -> FileQueue:
        return FileQueue(self.spark, self.path(name))

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.table(LEDGER))

    @property
    def landing(self) -> LandingStore:
        return LandingStore(self.spark, self.path("landing"))

    def staging(self, dataset: Dataset) -> Table:
        """Return the dataset's date-partitioned staging table. ``copies`` exceeds 1 for compacted duplicates."""
        schema = f"{dataset.schema}, copies bigint"
        return self.table(
            TableSpec(
                dataset.staging_table,
                schema,
                partition_by=("date_info",),
                rebalance=True,
            )
        )

    def target(self, dataset: Dataset) -> Table:
        """Return the dataset's target table, which holds the latest row per key."""
        spec = _target_spec(dataset)
        initial = self._initial.get(spec.name)
        return Table(
            self.spark,
            self.path(spec.name),
            spec,
            None if initial is None else newest_rows(initial, dataset),
        )

    def target_candidates(self, dataset: Dataset) -> DataFrame:
        """Read the target without deduplication. Its initial rows may still contain null or duplicate keys."""
        return self.table(_target_spec(dataset)).read()


def _target_spec(dataset: Dataset) -> TableSpec:
    return TableSpec(f"target_{dataset.subject}", dataset.schema)


def with_initial_copy_count(staged_df: DataFrame) -> DataFrame:
    """Add the ``copies`` column required by the staging schema, initialized to 1."""
    return staged_df.withColumn("copies", lit(1))
