"""Entry points that ingest ``snapshot_replies`` into ``folder``, or a new shared folder by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.domain import ACHIEVEMENTS, CHARACTERS, DATASETS, FAIL, READY
from snapharbor.functions.calls import HTTP_FORBIDDEN, parse_error_status
from snapharbor.functions.json_text import record_count
from snapharbor.functions.naming import path_bucket
from snapharbor.operators.targets import move_key_columns_first
from snapharbor.plans.collection.erasure import ERASURE_KEYS, erase_buckets
from snapharbor.sources.database import Database
from snapharbor.sources.inputs import read_table, read_tables
from snapharbor.sources.warehouse import Warehouse


def erase_collector_data(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Erase all data from collectors that received an HTTP 403, and return row counts per table and day."""
    sources = dict(zip(ERASURE_KEYS, read_tables(spark, data_dir, *ERASURE_KEYS)))
    forbidden_loads = sources["load_ledger"].filter(
        parse_error_status("msg") == HTTP_FORBIDDEN
    )
    buckets = forbidden_loads.select(path_bucket("source_path").alias("bucket_name"))
    return erase_buckets(Warehouse(spark, folder), sources, buckets)
