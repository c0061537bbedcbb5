"""Parquet tables with atomic writes: data is written to a new folder, then committed.

Spark writes to ``write-id=<id>``. The folder becomes visible once the manifest ``_commits/<version>`` lists it.
Readers therefore always see a consistent snapshot, and a job that fails midway exposes no partial data. Only one
manifest can claim each version, so if two jobs commit concurrently, one is rejected.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from snapharbor.session import empty_dataframe, run_concurrently
from snapharbor.sources import files

_WRITE_COLUMN = "write-id"

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values as strings, with null represented by an empty string.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    ``rebalance`` redistributes each partition's rows into well-sized files, splitting large partitions across tasks.
    It costs a shuffle, which pays off when there are many partitions.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False

    @classmethod
    def like(cls, df: DataFrame, name: str, **layout) -> "TableSpec":
        """Build a table spec from the schema of ``df``."""
        return cls(name, df.schema.toNullable().toDDL(), **layout)


class ConcurrentWriteError(RuntimeError):
    """Another job has committed since this write's base version. None of the rejected write is visible."""


@dataclass
class _Manifest:
    """A table version's active folders, replaced initial data, and last batch label and folder per stream."""

    folders: list[str] = field(default_factory=list)
    has_initial_rows: bool = True
    replaced_initial_partitions: list[Partition] = field(default_factory=list)
    last_batches: dict[str, tuple[str, str]] = field(default_factory=dict)


class Table:
    """A versioned table at ``path``. Any ``initial`` rows are read in place until they are overwritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._initial = initial
        self._known_version = 0

    @property
    def version(self) -> int:
        """The number of commits so far, found by exponential search to avoid listing the commit log."""

        def is_uncommitted(version: int) -> bool:
            return not files.is_committed(self.spark, self._note_path(version))

        step = 1
        while not is_uncommitted(self._known_version + step):
            self._known_version, step = self._known_version + step, 2 * step
        candidate_versions = range(self._known_version + 1, self._known_version + step)
        self._known_version += bisect_left(candidate_versions, True, key=is_uncommitted)
        return self._known_version

    def exists(self) -> bool:
        """Return whether the table was given initial rows or has any commits."""
        return self._initial is not None or self.version > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not change the result."""
        manifest = self._note(self.version)
        if self._initial is None or not manifest.has_initial_rows:
            return self._scan(manifest.folders)
        initial = self._conform(self._initial)
        if manifest.replaced_initial_partitions:
            initial = initial.filter(~self.is_in(manifest.replaced_initial_partitions))
        return (
            initial.union(self._scan(manifest.folders)) if manifest.folders else initial
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values of ``df``, at most one entry per output partition folder."""
        return [
            tuple(values)
            for (values,) in df.select(self._partition()).distinct().collect()
        ]

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a partition pruning predicate that selects only ``partitions``."""
        return self._partition().isin(
            [lit(list(partition)) for partition in partitions]
        )

    def append(
        self, df: DataFrame, label: str = "", based_on: int | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows. See ``replace`` for ``based_on``.

        A ``label`` of the form ``<stream>-<batch>`` makes retries of a stream's last batch idempotent: nothing is
        written, and the previously committed rows are returned.
        """
        return self._scan([self.add(df, label, based_on)])

    def add(self, df: DataFrame, label: str = "", based_on: int | None = None) -> str:
        """Write like ``append``, but return the folder name without listing the written files."""
        if label:
            last_label, folder = self._last_batch(label)
            if label == last_label:
                return folder
        folder = self._write(df)
        version = self.version if based_on is None else based_on
        manifest = self._note(version)
        if label:
            manifest.last_batches[_stream_name(label)] = label, folder
        return self._publish(version, manifest, folder)

    def last_label(self, label: str) -> str:
        """Return the last label committed by the stream that ``label`` belongs to, or an empty string."""
        return self._last_batch(label)[0]

    def replace(
        self,
        df: DataFrame,
        based_on: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only ``partitions``, with ``df`` and return the written rows.

        If ``df`` is derived from this table, set ``based_on`` to the ``version`` captured before reading it.
        """
        version = self.version if based_on is None else based_on
        manifest = self._note(version)
        if partitions is None:
            manifest.folders, manifest.has_initial_rows = [], False
        else:
            manifest.folders = [
                path
                for folder in manifest.folders
                for path in self._without(folder, set(partitions))
            ]
            if self._initial is not None:
                manifest.replaced_initial_partitions = sorted(
                    {*map(tuple, manifest.replaced_initial_partitions), *partitions}
                )
        return self._scan([self._publish(version, manifest, self._write(df))])

    def obsolete_folders(self) -> list[str]:
        """List write folders absent from the current manifest. Delete them only when no job is using the table."""
        current = {
            folder.partition("/")[0] for folder in self._note(self.version).folders
        }
        written = (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(_WRITE_COLUMN)
        )
        return [f"{self.path}/{name}" for name in written if name not in current]

    def _note_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}"

    def _note(self, version: int) -> _Manifest:
        return (
            _Manifest(
                **json.loads(
                    files.read_commit_file(self.spark, self._note_path(version))
                )
            )
            if version
            else _Manifest()
        )

    def _last_batch(self, label: str) -> tuple[str, str]:
        return self._note(self.version).last_batches.get(_stream_name(label), ("", ""))

    def _publish(self, version: int, manifest: _Manifest, folder: str) -> str:
        manifest.folders.append(folder)
        if not files.publish(
            self.spark, self._note_path(version + 1), json.dumps(asdict(manifest))
        ):
            raise ConcurrentWriteError(
                f"{self.spec.name} has changed since version {version}; run the job again"
            )
        return folder

    def _partition(self) -> Column:
        return array(
            *(
                coalesce(col(name).cast("string"), lit(""))
                for name in self.spec.partition_by
            )
        )

    def _without(self, folder: str, partitions: set[Partition]) -> list[str]:
        """Return ``[folder]`` if it contains none of ``partitions``, otherwise its remaining subfolders."""
        values = (name.partition("=")[2] for name in folder.split("/")[1:])
        partition = tuple(
            "" if value == _NULL_PARTITION else unquote(value) for value in values
        )
        if len(partition) == len(self.spec.partition_by):
            return [] if partition in partitions else [folder]
        children = [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if "=" in name
        ]
        retained = [
            path
            for subfolder in children
            for path in self._without(subfolder, partitions)
        ]
        return [folder] if retained and retained == children else retained

    def _write(self, df: DataFrame) -> str:
        df = self._conform(df)
        folder = f"{_WRITE_COLUMN}={uuid.uuid4().hex}"
        if self.spec.rebalance:
            df = df.hint("rebalance", *self.spec.partition_by)
        self._write_files(df, f"{self.path}/{folder}")
        return folder

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return df.selectExpr(*casts)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self.spec.partition_by).parquet(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(folders, "parquet", schema, basePath=self.path)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self._read_files(
            paths, StructType([*self.schema, StructField(_WRITE_COLUMN, StringType())])
        )
        # Spark reads empty partition values back as null, so restore the empty string in non-nullable columns.
        for name in self.spec.partition_by:
            if not self.schema[name].nullable:
                df = df.withColumn(name, coalesce(name, lit("")))
        return df.select(*self.schema.names)


def _stream_name(label: str) -> str:
    return label.rpartition("-")[0]


def merge_into(
    table: Table, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert ``df`` by rewriting the affected partitions, applying ``deduplicate`` to their existing and new rows."""
    version = table.version
    df = df.select(*table.schema.names)
    if table.spec.partition_by and table.exists():
        partitions = table.partitions_of(df)
        table.replace(
            deduplicate(table.read().filter(table.is_in(partitions)).union(df)),
            version,
            partitions,
        )
    else:
        table.replace(deduplicate(table.read().union(df)), version)


def append_new(table: Table, df: DataFrame) -> None:
    """Append the distinct rows of ``df`` that are not already in the table, making reruns idempotent."""
    table.append(df.select(*table.schema.names).subtract(table.read()))


def append_all(writes: Mapping[Table, DataFrame], label: str = "") -> list[DataFrame]:
    """Append to several independent tables concurrently and return the written rows."""
    spark = next(iter(writes)).spark
    return run_concurrently(
        spark, (partial(table.append, df, label) for table, df in writes.items())
    )
