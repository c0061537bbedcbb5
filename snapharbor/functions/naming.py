"""Column expressions for table names, object paths, load IDs and character names."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    when,
)

_REGULAR_PATH = r"(?s)\A([^/]+)/(.+)/(\d{8})_data\.json\z"


def table_name(endpoint: Column | str) -> Column:
    """Derive the table or dataset name from an endpoint. Slashes become underscores; hyphens are preserved."""
    return replace(endpoint, lit("/"), lit("_"))


def build_object_path(
    bucket: Column | str, endpoint: Column | str, date_info: Column | str
) -> Column:
    """Build the object path for a collector's daily snapshot of an endpoint."""
    return concat(concat_ws("/", bucket, endpoint, date_info), lit("_data.json"))


def parse_object_path(path: Column | str) -> dict[str, Column]:
    """Parse a path built by ``build_object_path``. All three parts are null if the format does not match."""
    return {
        part: nullif(regexp_extract(path, _REGULAR_PATH, group), lit(""))
        for group, part in enumerate(("bucket_name", "data_name", "date_info"), start=1)
    }


def path_bucket(path: Column | str) -> Column:
    """Extract the bucket name, which is the segment before the first slash."""
    return substring_index(path, "/", 1)


def path_dataset(path: Column) -> Column:
    """Derive the dataset name from the text between the first and last slash; null with fewer than two slashes."""
    endpoint_pattern = r"(?s)/(.*)/"
    return when(
        path.rlike(endpoint_pattern),
        table_name(regexp_extract(path, endpoint_pattern, 1)),
    )


def deterministic_uuid(*parts: Column | str) -> Column:
    """Hash ``parts`` into a UUID-formatted ID that is stable across task and job retries."""
    return regexp_replace(
        md5(concat_ws("\n", *parts)),
        "(.{8})(.{4})(.{4})(.{4})(.{12})",
        "$1-$2-$3-$4-$5",
    )


def split_on_commas(text: Column | str) -> Column:
    """Split a comma-separated list, preserving whitespace, empty items and duplicates."""
    return split(text, ",")


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters to match a case-insensitive database collation."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, as Spark has no built-in equivalent."""

    @pandas_udf("string")
    def nfc(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC")

    return nfc(text)
