"""The object store for landed snapshots, in two layouts.

``LandingStore`` stores many snapshots per file and is used by the bulk jobs. ``ObjectFolder`` stores one file per
snapshot, like collectors that upload objects individually. Both return ``source_path``, ``modified_at`` and ``body``.
"""

import re
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    rtrim,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from snapharbor.domain import DATASETS
from snapharbor.functions.dates import parse_compact_date
from snapharbor.functions.json_text import TEXT_CHUNK_PATTERN
from snapharbor.functions.json_values import is_json
from snapharbor.functions.naming import path_dataset, parse_object_path
from snapharbor.operators.keyed import latest_per_key
from snapharbor.session import empty_dataframe
from snapharbor.sources import files
from snapharbor.sources.tables import Table, TableSpec, merge_into

_OBJECT_COLUMNS = ("source_path", "modified_at", "body")
_PARTITION_COLUMNS = ("dataset", "day")
_FALLBACK_PARTITION = "other"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_LANDING = TableSpec(
    "landing",
    "source_path string, modified_at timestamp, reply_id bigint, body string, dataset string, day string",
    partition_by=_PARTITION_COLUMNS,
    rebalance=True,
)


class _JsonLinesTable(Table):
    """Stores each object as one line of JSON: ``{"source_path": ..., "modified_at": ..., "body": <the document>}``.

    A body that cannot be inlined, such as truncated or multiline JSON, is stored in ``text`` as an array of chunks,
    because Spark limits the length of a single JSON string. Both forms round-trip unchanged.
    """

    def _write_files(self, df: DataFrame, folder: str) -> None:
        body = col("body")
        metadata_columns = ("source_path", "modified_at", "reply_id")
        json_prefix = rtrim(to_json(struct(*metadata_columns), _JSON_OPTIONS), lit("}"))
        inline_json = concat(json_prefix, lit(',"body":'), body, lit("}"))
        chunks = regexp_extract_all(body, lit(TEXT_CHUNK_PATTERN), 0).alias("text")
        can_inline = body.rlike(r"\A[\[{][^\r\n]*[\]}]\z") & is_json(body)
        line = when(can_inline, inline_json).otherwise(
            to_json(struct(*metadata_columns, chunks), _JSON_OPTIONS)
        )
        df.select(line, *_PARTITION_COLUMNS).write.partitionBy(
            *_PARTITION_COLUMNS
        ).text(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType(
            [*schema, StructField("text", ArrayType(StringType()))]
        )
        df = self.spark.read.load(
            folders,
            "json",
            read_schema,
            basePath=self.path,
            mode="FAILFAST",
            **_JSON_OPTIONS,
        )
        return df.withColumn("body", coalesce("body", array_join("text", "")))


class LandingStore:
    """Landed snapshots in JSON Lines files, partitioned by dataset and day. Keeps the latest object per path."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = _JsonLinesTable(spark, path, _LANDING)

    def put(self, objects: DataFrame) -> None:
        """Upsert objects by path, keeping the latest ``modified_at``. An optional ``reply_id`` breaks ties."""
        deduplicate = partial(
            latest_per_key,
            key=[*_PARTITION_COLUMNS, "source_path"],
            order=["modified_at", "reply_id"],
        )
        merge_into(self.table, _with_partition_columns(objects), deduplicate)

    def copy_from(self, objects: DataFrame) -> None:
        """Upsert objects from another store. Their paths are already unique, so the initial load skips the merge."""
        if self.table.exists():
            self.put(objects)
        else:
            self.table.append(_with_partition_columns(objects), based_on=0)

    def objects(self) -> DataFrame:
        """Return all objects, each with its originating ``reply_id``."""
        return self.table.read().drop(*_PARTITION_COLUMNS)

    def find(self, source_path: str) -> DataFrame:
        """Return the object at ``source_path``, if any, scanning only its partition."""
        objects = self.table.read().filter(col("source_path") == source_path)
        for name, value in _partition_values(lit(source_path)).items():
            objects = objects.filter(col(name) == value)
        return objects.select(*_OBJECT_COLUMNS)

    def objects_near(self, loads: DataFrame) -> DataFrame:
        """Return all objects in the partitions that ``loads`` reference (at most one partition per dataset and day)."""
        partitions = (
            loads.select(
                concat_ws("/", *_partition_values(col("source_path")).values())
            )
            .distinct()
            .collect()
        )
        partition_filter = concat_ws("/", *_PARTITION_COLUMNS).isin(
            [partition for (partition,) in partitions]
        )
        return self.table.read().filter(partition_filter).select(*_OBJECT_COLUMNS)


def _with_partition_columns(objects: DataFrame) -> DataFrame:
    if "reply_id" not in objects.columns:
        objects = objects.withColumn("reply_id", lit(None))
    return objects.withColumns(_partition_values(col("source_path")))


def _partition_values(source_path: Column) -> dict[str, Column]:
    """Derive the dataset and day from a path. Unknown datasets and invalid dates go to the fallback partition."""
    dataset = path_dataset(source_path)
    day = parse_object_path(source_path)["date_info"]
    is_valid = dataset.isin(*DATASETS) & parse_compact_date(day).isNotNull()
    return {
        name: when(is_valid, value).otherwise(_FALLBACK_PARTITION)
        for name, value in zip(_PARTITION_COLUMNS, (dataset, day))
    }


class ObjectFolder:
    """Landed snapshots as one JSON file each, at ``<root>/<source_path>``. ``root`` may be just ``s3a://``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root if root.endswith("/") else f"{root}/"

    def find(self, source_path: str) -> DataFrame:
        """Return the object at ``source_path``, if any."""
        location = self._locate(source_path)
        if not files.exists(self.spark, location):
            return empty_dataframe(
                self.spark, "source_path string, modified_at timestamp, body string"
            )
        file_df = self.spark.read.text(_escape_glob(location), wholetext=True)
        return file_df.select(
            lit(source_path), "_metadata.file_modification_time", "value"
        ).toDF(*_OBJECT_COLUMNS)

    def objects(self, bucket: str) -> DataFrame:
        """Return all non-empty objects in ``bucket``, in the schema that ``LandingStore.copy_from`` expects."""
        folder = files.qualify_path(self.spark, self._locate(bucket)).rstrip("/")
        files_df = self.spark.read.load(
            _escape_glob(folder), "binaryFile", recursiveFileLookup=True
        )
        source_path = concat(lit(bucket), substr("path", lit(len(folder) + 1)))
        return files_df.select(
            source_path, "modificationTime", col("content").cast("string")
        ).toDF(*_OBJECT_COLUMNS)

    def add(self, source_path: str, objects: DataFrame) -> None:
        """Write the object matching ``source_path`` to a new file, with a trailing newline."""
        location = self._locate(source_path)
        if files.exists(self.spark, location):
            raise FileExistsError(location)
        # Spark generates its own file names, so write to a hidden folder and then move the part file into place.
        temp_folder = f"{location.rpartition('/')[0]}/_upload-{uuid.uuid4().hex}"
        objects.filter(col("source_path") == source_path).select("body").limit(
            1
        ).write.text(temp_folder)
        (part_file,) = (
            name
            for name in files.list_names(self.spark, temp_folder)
            if name.startswith("part-")
        )
        files.move(self.spark, f"{temp_folder}/{part_file}", location)

    def _locate(self, source_path: str) -> str:
        if ".." in source_path.split("/"):
            raise ValueError(f"the path {source_path!r} leads out of the store")
        return self.root + source_path


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
