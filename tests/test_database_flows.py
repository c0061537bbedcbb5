"""Tests for ingestion and staging with the ledger in a relational database. All response bodies are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from snapharbor.domain import CHARACTERS
from snapharbor.sources.database import (
    PARTITION_COLUMN,
    Database,
    with_partition_column,
)

NOON = datetime(2024, 3, 9, 12, tzinfo=UTC)
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def reply(reply_id, bucket, day, body, status=200, timestamp=NOON):
    return reply_id, bucket, CHARACTERS.endpoint, day, timestamp, status, body, None


def test_partitioned_read_distributes_identical_rows_across_all_connections(spark):
    database = Database.of_session(spark)
    database.append(
        with_partition_column(spark.range(400).select(lit(NOON).alias("loaded_at"))),
        "same",
    )
    assert (
        database.read(spark, "same", PARTITION_COLUMN)
        .select(spark_partition_id())
        .distinct()
        .count()
        == database.connections
    )
