"""Schema-agnostic views of the documents: field profiles, leaf values and content versions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_filter,
    min_by,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from snapharbor.domain import REQUEST_KEY
from snapharbor.functions.calls import is_valid_response
from snapharbor.functions.json_text import normalize_numbers
from snapharbor.functions.json_values import (
    is_object,
    json_type,
    map_at,
    as_record_array,
)
from snapharbor.operators.json_rows import flatten_json
from snapharbor.operators.keyed import latest_per_key, skew_join
from snapharbor.operators.replies import REPLY_ORDER, valid_replies
from snapharbor.operators.timelines import with_version_no
from snapharbor.session import materialize, empty_dataframe


def field_profile(replies: DataFrame) -> DataFrame:
    """Count each endpoint's top-level fields by JSON type, with the first and last date each was seen."""
    record = col("record")
    records = valid_replies(replies).withColumn(
        "record", explode(as_record_array(col("document")))
    )
    exploded_fields = posexplode_outer(map_at(record)).alias("place", "field", "value")
    field_rows = records.filter(is_object(record)).select(
        "data_nm", "request_date", exploded_fields
    )
    # Count each record at its first field (or a null field if it is empty) to get record totals in the same pass.
    field_stats = materialize(
        field_rows.groupBy(
            "data_nm", "field", json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("records"),
            count_if(zeroifnull("place") == 0).alias("records_begun"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        )
    )
    totals = field_stats.groupBy("data_nm").agg(
        F.sum("records_begun").alias("all_records")
    )
    type_flags = field_stats.groupBy("data_nm", "field").agg(
        (count_if(col("json_type") != "null") > 1).alias("is_mixed")
    )
    share = (col("records") / col("all_records")).alias("share")
    profile = skew_join(
        field_stats.join(type_flags, ["data_nm", "field"]), totals, ["data_nm"]
    )
    return profile.select(
        "data_nm",
        "field",
        "json_type",
        "records",
        share,
        "first_date",
        "last_date",
        "is_mixed",
    )


def column_completeness(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the data type, total row count and non-null count for each column in ``tables``."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(lit(name), lit(column), lit(dtype), count("*"), count(f"`{column}`"))
            for column, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    schema = "table_nm string, column_name string, data_type string, table_rows bigint, filled_rows bigint"
    return reduce(
        DataFrame.union,
        map(profile_table, tables, tables.values()),
        empty_dataframe(spark, schema),
    )


def document_leaves(replies: DataFrame) -> DataFrame:
    """Fully flatten each request's latest valid response into one row per leaf, with its JSON Pointer and value."""
    valid = replies.filter(is_valid_response()).select(
        *REQUEST_KEY, *REPLY_ORDER, "body"
    )
    latest = latest_per_key(valid, REQUEST_KEY, REPLY_ORDER)
    leaves = flatten_json(latest.select("call_id", "data_nm", "body"), text="body")
    return leaves.select(
        "call_id", "path", "data_nm", "json_type", "text_value", "number_value"
    )


def content_versions(replies: DataFrame) -> DataFrame:
    """Collapse consecutive daily documents with identical content into versions per character, endpoint and grade.

    Content is the JSON value excluding ``date``. It is hashed during the scan to avoid shuffling response bodies.
    """
    series_keys = ("ocid", "data_nm", "skill_grade")
    content_fields = map_filter(map_at(col("document")), lambda key, _: key != "date")
    contents = valid_replies(replies.filter(col("ocid").isNotNull())).withColumn(
        "content", coalesce(to_json(content_fields), to_json("document"))
    )
    digest = unhex(sha2(normalize_numbers(col("content")), 256)).alias("digest")
    daily_keys = (*series_keys, "request_date")
    daily_digests = latest_per_key(
        contents.select(*daily_keys, *REPLY_ORDER, digest), daily_keys, REPLY_ORDER
    )
    versions = with_version_no(
        daily_digests, series_keys, "request_date", ["digest"]
    ).groupBy(*series_keys, "version_no")
    return versions.agg(
        F.min("request_date").alias("first_date"),
        F.max("request_date").alias("last_date"),
        count("*").alias("documents"),
        min_by("call_id", "request_date").alias("call_id"),
    ).drop("version_no")
