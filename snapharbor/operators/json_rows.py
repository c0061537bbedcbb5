"""Parse JSON text and flatten it into rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    lit,
    parse_json,
    posexplode_outer,
    replace,
    size,
    to_json,
    when,
)

from snapharbor.functions.json_values import (
    array_at,
    json_type,
    map_at,
    parse_with_sentinels,
    strip_sentinels,
)
from snapharbor.session import scratch_folder

_LEVELS_PER_PASS = 7


def once(value: Column) -> Column:
    """Wrap ``value`` in a predicate pushdown barrier so that it is evaluated only once per row.

    Catalyst inlines an expression into every filter that references it, but cannot do so through an explode, even of a
    single-element array. Filters on other columns are still pushed down to the scan.
    """
    return explode(array(value))


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``document`` column with ``text`` parsed as a variant, or null if it is not exactly one JSON value."""
    parsed = df.withColumn("_framed", parse_with_sentinels(text))
    return parsed.withColumn("document", once(strip_sentinels(col("_framed")))).drop(
        "_framed"
    )


def flatten_json(documents: DataFrame, text: str) -> DataFrame:
    """Flatten the valid JSON in the column ``text`` into one row per leaf: a scalar, empty object or empty array.

    Each leaf has its JSON Pointer as ``path``, its ``json_type``, and a ``text_value`` or ``number_value``. Each pass
    explodes several nesting levels without a shuffle and is written to the shared scratch folder. Only deeper branches
    are processed in the next pass, so depth is unlimited and only deeply nested values incur extra work.
    """
    spark = documents.sparkSession
    passthrough_cols = [name for name in documents.columns if name != text]
    branches = documents.select(
        *passthrough_cols, lit("").alias("path"), col(text).alias("text_value")
    )
    leaves = []
    while not leaves or not branches.isEmpty():
        nodes = _unpack_variant(
            _explode_levels(
                branches.withColumn("value", parse_json("text_value")), passthrough_cols
            )
        )
        scratch_path = scratch_folder(spark)
        nodes.write.parquet(scratch_path)
        nodes = spark.read.schema(nodes.schema).parquet(scratch_path)
        leaves.append(nodes.filter(~col("is_branch")).drop("is_branch"))
        branches = nodes.filter("is_branch")
    return reduce(DataFrame.unionByName, leaves)


def _unpack_variant(nodes: DataFrame) -> DataFrame:
    """Replace the variant ``value`` with typed columns. Branch nodes keep their JSON in ``text_value``."""
    value = col("value")
    value_type = col("json_type")
    is_branch = value_type.isin("object", "array") & ~to_json(value).isin("{}", "[]")
    value_cols = {
        "text_value": when(
            value_type.isin("string", "boolean") | col("is_branch"),
            value.cast("string"),
        ),
        "number_value": when(value_type == "number", value.try_cast("double")),
    }
    typed_nodes = nodes.withColumn("json_type", json_type(value)).withColumn(
        "is_branch", is_branch
    )
    return typed_nodes.withColumns(value_cols).drop("value")


def _explode_levels(nodes: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode objects and arrays into their children, ``_LEVELS_PER_PASS`` levels deep. Leaves pass through."""
    value = col("value")
    children = {"_members": map_at(value), "_items": array_at(value)}
    leaf_value = when(
        greatest(array_size("_items"), size("_members"), lit(0)) == 0, value
    )
    exploded_members = explode_outer("_members").alias("_key", "_member")
    exploded_items = posexplode_outer("_items").alias("_index", "_item")
    escaped_key = replace(replace("_key", lit("~"), lit("~0")), lit("/"), lit("~1"))
    path = concat_ws("/", "path", escaped_key, col("_index").cast("string")).alias(
        "path"
    )
    child = coalesce("_member", "_item", "value").alias("value")
    for _ in range(_LEVELS_PER_PASS):
        with_children = nodes.withColumns(children).withColumn("value", leaf_value)
        nodes = (
            with_children.select("*", exploded_members)
            .select("*", exploded_items)
            .select(*passthrough_cols, path, child)
        )
    return nodes
