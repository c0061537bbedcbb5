"""File-based and Kafka implementations of the request queue.

Both accept the output of ``encode_messages`` and are read as a stream with ``QUEUE_SCHEMA``. Delivery is
at-least-once: retrying a partially failed publish may produce duplicate messages.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from snapharbor.sources import files
from snapharbor.sources.replay import Replay, plan_replay, stream_folder

QUEUE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, published_at timestamp, msg_key binary, msg_value binary, "
    "headers map<string,string>"
)

# Default maximum number of messages per consumer micro-batch.
MESSAGES_PER_BATCH = 100_000
_FILES_PER_BATCH = 8

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_OFFSETS_PER_SEGMENT = 1 << 33


class Queue(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Append messages to the queue."""

    def stream(self) -> DataFrame:
        """Stream the queue from the earliest offset, in micro-batches of bounded size."""


@dataclass(frozen=True)
class FileQueue:
    """A queue backed by a folder of Parquet files. Each publish adds one numbered segment.

    A micro-batch has at most ``messages_per_file * files_per_batch`` messages. The defaults suit reprocessing. The
    live API is slower, so use small batches with it to limit refetching after a restart.
    """

    spark: SparkSession
    path: str
    messages_per_file: int = MESSAGES_PER_BATCH // _FILES_PER_BATCH
    files_per_batch: int = _FILES_PER_BATCH

    def publish(self, messages: DataFrame) -> None:
        """Append messages, using one queue partition per write task and offsets above those of all earlier segments."""
        relative_offset = monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        metadata_columns = {
            "partition_id": spark_partition_id().cast("bigint"),
            "msg_offset": relative_offset + self._next_segment() * _OFFSETS_PER_SEGMENT,
            "published_at": current_timestamp(),
        }
        self.deliver(messages.withColumns(metadata_columns))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp, such as those from another queue."""
        segment_path = f"{self.path}/segment-{self._next_segment():08d}"
        messages.write.option("maxRecordsPerFile", self.messages_per_file).parquet(
            segment_path
        )

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        files.make_folder(self.spark, self.path)
        return self.spark.read.schema(QUEUE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return stream_folder(self.spark, self.path, QUEUE_SCHEMA, self.files_per_batch)

    def _next_segment(self) -> int:
        segments = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("segment-")
        ]
        return int(segments[-1].removeprefix("segment-")) + 1 if segments else 0


@dataclass(frozen=True)
class KafkaQueue:
    """A queue backed by a Kafka topic with ``partitions`` partitions. Needs Spark's Kafka connector on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    topic: str
    partitions: int = 1
    messages_per_batch: int = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages, self.partitions).write.format("kafka")
        writer.options(topic=self.topic, **self._connection()).save()

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.topic,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.messages_per_batch,
            minPartitions=self.spark.sparkContext.defaultParallelism,
            includeHeaders=True,
            **self._connection(),
        )
        return from_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def replay_queue(
    spark: SparkSession, data_dir: str, spool_folder: str, messages_per_batch: int
) -> DataFrame:
    """Replay the ``request_queue`` input table as a stream. A longer queue produces more batches, not larger ones."""
    return plan_queue_replay(spark, data_dir, spool_folder, messages_per_batch).stream()


def plan_queue_replay(
    spark: SparkSession, data_dir: str, spool_folder: str, messages_per_batch: int
) -> Replay:
    """Return the replay plan for the files that ``replay_queue`` streams."""
    return plan_replay(
        spark, data_dir, "request_queue", spool_folder, 1, (), messages_per_batch
    )


def to_kafka_records(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Convert messages to the Kafka sink schema. They all share one key, so partition by a hash of the value."""
    headers = map_entries(col("headers").cast("map<string,binary>"))
    partition = pmod(F.hash("msg_value"), lit(num_partitions))
    return messages.select("msg_key", "msg_value", headers, partition).toDF(
        "key", "value", "headers", "partition"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``QUEUE_SCHEMA``, keeping the first value for each duplicate header key."""
    headers = col("headers")
    unique_headers = F.filter(
        headers,
        lambda header, index: array_position(headers["key"], header["key"])
        == index + 1,
    )
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("published_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(unique_headers).cast("map<string,string>").alias("headers"),
    )
