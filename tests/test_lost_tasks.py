"""Tests that retrying a partially completed task, e.g. after executor loss, neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from snapharbor.session import temporary_settings
from snapharbor.sources.queues import FileQueue
from snapharbor.sources.tables import TableSpec
from tests.awkward_tables import DAYS, SEOUL_MIDNIGHT
from tests.helpers import assert_same_rows


@pytest.fixture
def dying_once(spark, tmp_path):
    """Wrap a DataFrame so that each task reading it fails on its first attempt, after emitting some rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 3 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("task ended by the test")
            yield batch

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        yield lambda df: df.repartition(2).mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_table_append_writes_each_row_exactly_once(spark, warehouse, dying_once):
    df = spark.range(200).withColumn("part", col("id") % 3)
    table = warehouse.table(TableSpec.like(df, "numbers", partition_by=("part",)))
    assert_same_rows(table.append(dying_once(df)), df)


def test_queue_publishes_each_message_exactly_once_at_unique_offset(
    spark, tmp_path, dying_once
):
    messages = spark.range(200).selectExpr("binary(string(id)) AS msg_value")
    queue = FileQueue(spark, str(tmp_path / "queue"), messages_per_file=15)
    queue.publish(dying_once(messages))
    assert_same_rows(queue.read().select("msg_value"), messages)
    assert queue.read().select("partition_id", "msg_offset").distinct().count() == 200
