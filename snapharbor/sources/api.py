"""The API interface used by consumers, and implementations that replay recorded replies."""

from collections.abc import Callable
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, trunc, when, xxhash64

from snapharbor.domain import REQUEST_KEY
from snapharbor.operators.keyed import (
    latest_per_key,
    skew_join,
    narrow_to_batch,
    split_skew_join,
)
from snapharbor.operators.messages import expand_calls, valid_messages
from snapharbor.operators.replies import REPLY_ORDER
from snapharbor.session import empty_dataframe, scratch_folder, temporary_settings
from snapharbor.sources.tables import Table, TableSpec

REQUEST_SCHEMA = "ocid string, request_date date, data_nm string, skill_grade string"
REPLY_SCHEMA = (
    "call_id bigint, caller string, called_at timestamp, elapsed_ms int, http_status int, body string, "
    "error_text string"
)
REPLY_COLUMNS = tuple(column.split()[0] for column in REPLY_SCHEMA.split(", "))
NO_REPLY = "no recorded reply"
QUEUE_FILE = "queue_file"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Api(Protocol):
    def answer(self, calls: DataFrame) -> DataFrame:
        """Add ``REPLY_COLUMNS`` to each call. Calls without a reply have a null ``call_id``.

        Evaluating the result may call the API, so materialize it before reusing it.
        """


class RecordedApi:
    """Replays the latest recorded reply for each request, to reprocess data without using API quota.

    Replies are written once, partitioned by request week. Each batch reads only the partitions it needs and shuffles
    only the replies that match its requests.
    """

    def __init__(self, replies: DataFrame):
        self._week = trunc("request_date", "week").alias("week")
        self._replies = _write_partitioned_by(
            "week", replies.select(*REQUEST_KEY, *REPLY_COLUMNS, self._week)
        )

    def answer(self, calls: DataFrame) -> DataFrame:
        batch_replies = _read_replies_for_calls(
            calls.select(*REQUEST_KEY, self._week), self._replies
        ).drop("week")
        latest_replies = latest_per_key(batch_replies, REQUEST_KEY, REPLY_ORDER)
        return _with_no_reply_error(split_skew_join(calls, latest_replies, REQUEST_KEY))


class RecordedBacklogApi:
    """A variant of ``RecordedApi`` for a file-based queue that ``read_queue`` returns as a DataFrame.

    Batches from a large backlog request the same weeks repeatedly. This class joins all pending messages to the replies
    once and partitions the result by queue file, so each batch reads only its own partitions. Late-arriving files are
    joined when one first appears in a batch. Calls must have the column added by ``with_queue_file``.
    """

    def __init__(self, replies: DataFrame, read_queue: Callable[[], DataFrame]):
        self._replies = replies
        self._read_queue = read_queue
        self._filings: list[tuple[set[int], DataFrame]] = []

    def answer(self, calls: DataFrame) -> DataFrame:
        batch_file_ids = _queue_file_ids(calls)
        known_file_ids = set().union(*(file_ids for file_ids, _ in self._filings))
        if batch_file_ids - known_file_ids:
            backlog = with_queue_file(self._read_queue()).filter(
                ~col(QUEUE_FILE).isin(*known_file_ids)
            )
            new_file_ids = _queue_file_ids(backlog) - known_file_ids
            if batch_file_ids - known_file_ids - new_file_ids:
                raise ValueError("these calls come from the files of another queue")
            self._filings.append((new_file_ids, self._file_answers(backlog)))
        reply_dfs = [
            df.filter(col(QUEUE_FILE).isin(*file_ids & batch_file_ids))
            for file_ids, df in self._filings
            if file_ids & batch_file_ids
        ]
        schema = f"{QUEUE_FILE} bigint, {REQUEST_SCHEMA}, {REPLY_SCHEMA}"
        batch_replies = reduce(
            DataFrame.union, reply_dfs or [empty_dataframe(calls.sparkSession, schema)]
        )
        return _with_no_reply_error(
            skew_join(calls, batch_replies, [QUEUE_FILE, *REQUEST_KEY])
        )

    def _file_answers(self, messages: DataFrame) -> DataFrame:
        # A struct join key is null-safe. Each request occurs at most once per file, so the join has no hot keys.
        request_key = (
            struct(*REQUEST_KEY).cast(f"struct<{REQUEST_SCHEMA}>").alias("request")
        )
        requests = (
            expand_calls(valid_messages(messages))
            .select(QUEUE_FILE, request_key)
            .distinct()
        )
        latest_replies = latest_per_key(
            self._replies.select(request_key, *REPLY_COLUMNS), ["request"], REPLY_ORDER
        )
        matched_replies = latest_replies.join(requests, "request").select(
            QUEUE_FILE, "request.*", *REPLY_COLUMNS
        )
        with temporary_settings(
            matched_replies.sparkSession, _SHUFFLE_CLEANUP_SETTINGS
        ):
            return _write_partitioned_by(QUEUE_FILE, matched_replies).read()


class RecordedAttemptsApi:
    """Replays a request's nth recorded reply for ``attempt`` n, to simulate a retry policy.

    Spark applies the attempt limit before the shuffle, which limits skew from requests with many replies.
    """

    def __init__(self, replies: DataFrame, max_attempts: int):
        attempt = row_number().over(
            Window.partitionBy(*REQUEST_KEY).orderBy(*REPLY_ORDER)
        )
        ranked_replies = replies.select(
            *REQUEST_KEY, *REPLY_COLUMNS, attempt.alias("attempt")
        )
        self._answers = _write_partitioned_by(
            "attempt", ranked_replies.filter(col("attempt") <= max_attempts)
        )

    def answer(self, calls: DataFrame) -> DataFrame:
        return _with_no_reply_error(
            skew_join(
                calls,
                _read_replies_for_calls(calls, self._answers),
                [*REQUEST_KEY, "attempt"],
            )
        )


def with_queue_file(messages: DataFrame) -> DataFrame:
    """Add ``QUEUE_FILE``, a hash of each message's source file name, to a file-based batch or streaming DataFrame."""
    return messages.select("*", xxhash64("_metadata.file_name").alias(QUEUE_FILE))


def _queue_file_ids(df: DataFrame) -> set[int]:
    return {file_id for (file_id,) in df.select(QUEUE_FILE).distinct().collect()}


def _write_partitioned_by(column: str, replies: DataFrame) -> Table:
    spec = TableSpec.like(replies, "answers", partition_by=(column,), rebalance=True)
    table = Table(replies.sparkSession, scratch_folder(replies.sparkSession), spec)
    table.append(replies)
    return table


def _read_replies_for_calls(calls: DataFrame, reply_table: Table) -> DataFrame:
    return narrow_to_batch(
        reply_table.read().filter(reply_table.is_in(reply_table.partitions_of(calls))),
        calls,
        REQUEST_KEY,
    )


def _with_no_reply_error(replies: DataFrame) -> DataFrame:
    return replies.withColumn(
        "error_text",
        when(col("call_id").isNull(), NO_REPLY).otherwise(col("error_text")),
    )
