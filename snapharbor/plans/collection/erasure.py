"""Erase all data ingested by specific collectors, for example after their API access is revoked."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from snapharbor.functions.dates import compact_day, seoul_date
from snapharbor.functions.naming import path_bucket
from snapharbor.operators.keyed import skew_join
from snapharbor.session import materialize, run_concurrently
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse

_CHARACTER_TABLES = ("staged_characters", "target_characters")
_ACCOUNT_TABLES = (*_CHARACTER_TABLES, "staged_achievements", "target_achievements")

# Maps each table to the key types used to match its rows for erasure.
ERASURE_KEYS = {
    "load_ledger": ("bucket",),
    "landed_objects": ("bucket",),
    **dict.fromkeys(_ACCOUNT_TABLES, ("load_id", "account_id")),
    "detail_replies": ("ocid",),
}

_PENDING_ERASURE = TableSpec("pending_erasure", "id string, kind string")


def erase_buckets(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], buckets: DataFrame
) -> DataFrame:
    """Write each ``ERASURE_KEYS`` table to ``retained_<table>``, excluding data for each given ``bucket_name``.

    The delete cascades from the buckets' loads and objects to the rows of those loads and their accounts, then to
    responses for characters with no remaining rows. The IDs are persisted first and cleared last, so a restart can
    recover them after their source rows are deleted. Subsequent runs read the retained tables instead of ``sources``.

    Returns ``rows_erased`` and ``rows_left`` per ``table_name`` and ``day``.
    """
    tables = {
        name: warehouse.table(TableSpec.like(sources[name], f"retained_{name}"))
        for name in ERASURE_KEYS
    }
    inputs = {
        name: table.read() if table.exists() else sources[name]
        for name, table in tables.items()
    }
    pending = warehouse.table(_PENDING_ERASURE)
    ids = pending.replace(
        _ids_to_erase(
            inputs, pending.read().union(buckets.select("bucket_name", lit("bucket")))
        )
    )

    def erase_from_table(name: str) -> DataFrame:
        retained = tables[name].replace(_without(inputs[name], ids, ERASURE_KEYS[name]))
        group_cols = lit(name).alias("table_name"), _date_column(name).alias("day")
        tagged = (
            inputs[name]
            .select(*group_cols, lit(False).alias("is_left"))
            .union(retained.select(*group_cols, lit(True)))
        )
        retained_count = count_if("is_left")
        return tagged.groupBy("table_name", "day").agg(
            (count_if(~col("is_left")) - retained_count).alias("rows_erased"),
            retained_count.alias("rows_left"),
        )

    reports = run_concurrently(
        warehouse.spark, (partial(erase_from_table, name) for name in ERASURE_KEYS)
    )
    pending.replace(ids.limit(0))
    return reduce(DataFrame.union, reports)


def _ids_to_erase(tables: Mapping[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Expand ``ids`` by cascading from buckets to loads, from loads to accounts, and from both to characters."""

    def union_ids(df: DataFrame, key_type: str) -> DataFrame:
        return ids.union(df.select(key_type, lit(key_type))).dropna().distinct()

    def union_distinct(table_names: tuple[str, ...], *columns: str) -> DataFrame:
        return reduce(
            DataFrame.union, (tables[name].select(*columns) for name in table_names)
        ).distinct()

    loads = tables["load_ledger"].withColumnRenamed("uuid", "load_id")
    ids = materialize(
        union_ids(_join_erasure_ids(loads, ids, "bucket", "left_semi"), "load_id")
    )
    accounts = union_distinct(_ACCOUNT_TABLES, "load_id", "account_id")
    ids = materialize(
        union_ids(
            _join_erasure_ids(accounts, ids, "load_id", "left_semi"), "account_id"
        )
    )
    characters = union_distinct(_CHARACTER_TABLES, "load_id", "account_id", "ocid")
    retained = _without(characters, ids, ("load_id", "account_id"))
    return union_ids(
        characters.select("ocid")
        .distinct()
        .subtract(retained.select("ocid").distinct()),
        "ocid",
    )


def _join_erasure_ids(
    df: DataFrame, ids: DataFrame, key_type: str, how: str
) -> DataFrame:
    join_key = path_bucket("source_path") if key_type == "bucket" else col(key_type)
    erasure_ids = ids.filter(col("kind") == key_type).select(col("id").alias("_id"))
    return skew_join(df.withColumn("_id", join_key), erasure_ids, ["_id"], how).drop(
        "_id"
    )


def _without(df: DataFrame, ids: DataFrame, key_types: tuple[str, ...]) -> DataFrame:
    return reduce(
        lambda acc, key_type: _join_erasure_ids(acc, ids, key_type, "left_anti"),
        key_types,
        df,
    )


def _date_column(table: str) -> Column:
    date_cols = {
        "landed_objects": seoul_date("modified_at"),
        "detail_replies": col("request_date"),
    }
    return compact_day(date_cols[table]) if table in date_cols else col("date_info")
