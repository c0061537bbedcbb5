"""Replay stored tables as streams with bounded micro-batch sizes."""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapharbor.sources import files
from snapharbor.sources.inputs import read_table, table_path

MAX_ROWS_PER_BATCH = 100_000_000
MIN_REPLAY_BATCHES = 2


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class Replay:
    """A folder of Parquet files that is streamed ``files_per_batch`` at a time."""

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_batch: int

    def read(self) -> DataFrame:
        """Read the stream's source files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return stream_folder(self.spark, self.folder, self.schema, self.files_per_batch)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spool_folder: str,
    min_batches: int = MIN_REPLAY_BATCHES,
    without: Sequence[str] = (),
    max_rows: int = MAX_ROWS_PER_BATCH,
) -> DataFrame:
    """Stream an input table in the micro-batches planned by ``plan_replay``."""
    return plan_replay(
        spark, data_dir, table_name, spool_folder, min_batches, without, max_rows
    ).stream()


def plan_replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    spool_folder: str,
    min_batches: int,
    without: Sequence[str],
    max_rows: int,
) -> Replay:
    """Split an input table into micro-batches of at most ``max_rows`` rows, dropping the columns in ``without``.

    Plans at least ``min_batches`` batches if the table has that many rows. Each batch consists of whole files. The
    table is streamed in place if its file layout allows it; otherwise it is first rewritten under ``spool_folder``.
    The rewrite happens only once, so a restarted stream sees the same files.
    """
    df = read_table(spark, data_dir, table_name).drop(*without)
    folder = table_path(data_dir, table_name)
    n_files = _count_files(spark, folder) if folder else 0
    if (
        n_files < max(min_batches, 2)
        or (rows_per_file := _max_file_row_count(df, folder)) > max_rows
    ):
        batch_rows = min(math.ceil(df.count() / min_batches), max_rows)
        rows_per_file = max(batch_rows // spark.sparkContext.defaultParallelism, 1)
        folder, rows_per_file = _spool(
            df, f"{spool_folder}/{table_name}", rows_per_file
        )
        n_files = _count_files(spark, folder)
    files_per_batch = min(
        _rows_per_batch(n_files, min_batches), max_rows // rows_per_file
    )
    return Replay(spark, folder, df.schema, max(files_per_batch, 1))


def _rows_per_batch(count: int, min_batches: int) -> int:
    """Return the batch size, rounded up to avoid an extra remainder batch unless that leaves too few batches."""
    batch_size = math.ceil(count / min_batches)
    return batch_size - 1 if batch_size * (min_batches - 1) >= count else batch_size


def _max_file_row_count(df: DataFrame, folder: str) -> int:
    row_counts = (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder)
        .groupBy("_metadata.file_path")
        .count()
    )
    return row_counts.agg(F.max("count")).first()[0] or 1


def _spool(df: DataFrame, parent: str, rows_per_file: int) -> tuple[str, int]:
    """Write ``df`` under ``parent`` once and return its folder and rows per file. Uncommitted writes are ignored."""
    spark = df.sparkSession
    commit_path = f"{parent}/complete"
    if not files.is_committed(spark, commit_path):
        folder = f"{parent}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        files.publish(spark, commit_path, json.dumps([folder, rows_per_file]))
    return tuple(json.loads(files.read_commit_file(spark, commit_path)))


def _count_files(spark: SparkSession, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in files.list_names(spark, folder))
