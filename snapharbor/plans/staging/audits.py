"""Data quality checks on landed and staged data, to run before a promotion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from snapharbor.domain import CHARACTERS, DATASETS, DONE, PROCESSING, STAGING, Dataset
from snapharbor.functions.json_values import (
    array_at,
    json_type,
    map_at,
    as_record_array,
)
from snapharbor.functions.naming import path_bucket
from snapharbor.operators.json_rows import with_parsed_json
from snapharbor.operators.keyed import any_null
from snapharbor.operators.running import with_preceding_values

BASELINE_LOADS = 7
MIN_SIZE_RATIO = 0.5


def audit_loads(staged: DataFrame, ledger: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each load's total, distinct and null-key rows, its conflicting keys, and how often it was appended."""
    has_null_key = any_null(dataset.key)
    distinct_rows = staged.groupBy("load_id", "date_info", *dataset.value_columns).agg(
        F.count("*").alias("rows")
    )
    key_stats = distinct_rows.groupBy("load_id", *dataset.key).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("forms")
    )
    load_stats = key_stats.groupBy("load_id").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum("forms").alias("distinct_rows"),
        F.sum(when(has_null_key, col("rows")).otherwise(0)).alias("null_key_rows"),
        count_if(~has_null_key & (col("forms") > 1)).alias("conflicting_keys"),
    )
    append_counts = staged.groupBy("load_id").agg(
        count_distinct("loaded_at").alias("appends")
    )
    statuses = ledger.select(
        col("uuid").alias("load_id"), col("status").alias("ledger_status")
    )
    report = load_stats.join(append_counts, "load_id").join(statuses, "load_id", "left")
    count_columns = (
        "staged_rows",
        "distinct_rows",
        "null_key_rows",
        "conflicting_keys",
        "appends",
    )
    return report.select(
        lit(dataset.name).alias("dataset"), "load_id", "ledger_status", *count_columns
    )


def undersized_snapshots(ledger: DataFrame, staged_characters: DataFrame) -> DataFrame:
    """Compare each staged character snapshot with the median size of its collector's previous snapshots."""
    is_staged = (col("data_name") == CHARACTERS.endpoint) & col("status").isin(
        STAGING, PROCESSING, DONE
    )
    loads = ledger.filter(is_staged).select(
        "uuid", path_bucket("source_path").alias("bucket_name"), "date_info"
    )
    sizes = staged_characters.groupBy(col("load_id").alias("uuid")).agg(
        count_distinct("ocid").alias("characters")
    )
    with_sizes = loads.join(sizes, "uuid", "left").fillna({"characters": 0})
    with_history = with_preceding_values(
        with_sizes,
        "recent",
        col("characters"),
        group=["bucket_name"],
        order=["date_info", "uuid"],
        count=BASELINE_LOADS,
    )
    is_undersized = coalesce(
        col("characters") < col("baseline") * MIN_SIZE_RATIO, lit(False)
    )
    return (
        with_history.withColumn("baseline", _median(col("recent")))
        .withColumn("is_shrunken", is_undersized)
        .drop("recent")
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2


def element_fields(objects: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of list elements in landed snapshots, and flag the declared fields."""
    parsed = with_parsed_json(objects, col("body"))
    records = parsed.select(
        "source_path",
        "modified_at",
        explode(as_record_array(col("document"))).alias("record"),
    )
    list_structs = [
        struct(
            lit(dataset.list_field).alias("list_name"),
            lit([name for name, _ in dataset.element_fields]).alias("declared"),
            array_at(col("record"), dataset.list_path).alias("items"),
        )
        for dataset in DATASETS.values()
    ]
    fields = (
        records.select("*", inline(array(*list_structs)))
        .select("*", explode("items").alias("element"))
        .select("*", explode(map_at(col("element"))).alias("field", "value"))
        .withColumn("json_type", json_type(col("value")))
        .withColumn("is_declared", array_contains("declared", col("field")))
    )
    return fields.groupBy("list_name", "field", "json_type").agg(
        F.count("*").alias("elements"),
        count_distinct("source_path").alias("objects"),
        F.min("modified_at").alias("first_seen"),
        bool_or("is_declared").alias("is_declared"),
    )
