"""Spark helpers shared by the operators: document keys, materialization and common column expressions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    transform,
    zeroifnull,
)

from snapharbor.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    configure_session,
    scratch_folder,
    temporary_settings,
)

# Composite key of document id and text hash. The hash distinguishes texts with duplicate or null ids.
DOC_KEY = ["doc", "tag"]
DOC_KEY_SCHEMA = "doc long, tag int"

_STEP_SPARK_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
}

# Small row groups limit the Parquet writer's buffer size.
_STEP_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY``, followed by ``columns``."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        zeroifnull(doc_id).alias("doc"), F.hash(doc_id, text()).alias("tag"), *columns
    )


def keyed_bytes(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``keyed``, but also select the text as UTF-8 bytes for kernels to parse."""
    return keyed(docs, text().cast("binary").alias("text"), *columns)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Like ``keyed``, but nest all input columns in a ``row`` struct to avoid column name collisions."""
    return keyed(docs, struct("*").alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result as Parquet in the shared scratch directory and read it back.

    The data survives executor loss, and later steps benefit from column pruning. Shuffle files are released as soon as
    the write completes, so a long job only needs local disk for one step at a time.
    """
    return _materialize_to(scratch_folder(rows.sparkSession), rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``store``, but delete the new directory on exit. Use for large tables read only in the ``with`` block."""
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark)
    materialized_df = _materialize_to(scratch_dir, rows)
    try:
        yield materialized_df
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _materialize_to(path: str, rows: DataFrame) -> DataFrame:
    spark = configure_session(rows.sparkSession)
    with temporary_settings(spark, _STEP_SPARK_CONF):
        rows.write.options(**_STEP_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of where or how often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]
