"""Measure message lag by matching the queue stream with the reply stream.

A stream-stream join would pair every message for a hot request key with every reply, and needs a watermark to expire
unmatched messages. Instead, both streams are written to one journal, and each message is matched to the next reply for
its request in event-time order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from snapharbor.domain import MESSAGE_KEY
from snapharbor.functions.dates import MICROS_PER_SECOND
from snapharbor.operators.keyed import narrow_to_batch
from snapharbor.operators.messages import valid_messages
from snapharbor.operators.running import with_preceding_min
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

TIMEOUT_MICROS = 600 * MICROS_PER_SECOND

_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")

# ``at`` is in microseconds since the Unix epoch. A message has a partition and an offset; a reply has a call ID.
TRAFFIC_JOURNAL = TableSpec(
    "traffic_journal",
    "ocid string, request_date date, data_nm string, at bigint, "
    "partition_id bigint, msg_offset bigint, call_id bigint, http_status int, day bigint",
    partition_by=("day",),
    rebalance=True,
)
FIRST_REPLIES = TableSpec(
    "first_replies",
    "partition_id bigint, msg_offset bigint, at bigint, reply struct<at: bigint, call_id: bigint, http_status: int>",
)


def track_lag(warehouse: Warehouse, messages: DataFrame, replies: DataFrame) -> None:
    """Record each message's earliest reply within the timeout in ``FIRST_REPLIES``.

    A micro-batch can only affect journal rows that share its request keys and fall within the timeout of its events,
    so only those date partitions are read. If a message is matched again, the earlier reply takes precedence.
    """
    message_events = valid_messages(messages).select(
        *MESSAGE_KEY, unix_micros("published_at").alias("at"), *_MESSAGE_ID_COLUMNS
    )
    reply_events = replies.select(
        *MESSAGE_KEY, unix_micros("called_at").alias("at"), "call_id", "http_status"
    )
    events = message_events.unionByName(reply_events, allowMissingColumns=True).filter(
        col("ocid").isNotNull()
    )
    journal = warehouse.table(TRAFFIC_JOURNAL)

    def epoch_day(offset_micros: int) -> Column:
        return call_function("div", col("at") + offset_micros, lit(_MICROS_PER_DAY))

    def write_batch(batch: DataFrame, label: str) -> None:
        new_events = journal.append(batch.withColumn("day", epoch_day(0)), label)
        days = new_events.select(
            explode(array(epoch_day(-TIMEOUT_MICROS), epoch_day(TIMEOUT_MICROS))).alias(
                "day"
            )
        )
        candidate_events = journal.read().filter(
            journal.is_in(journal.partitions_of(days))
        )
        affected_events = narrow_to_batch(candidate_events, new_events, MESSAGE_KEY)
        warehouse.table(FIRST_REPLIES).append(_with_first_reply(affected_events), label)

    drain(warehouse, "lag", events, write_batch)


def get_message_lags(warehouse: Warehouse) -> DataFrame:
    """Return each message's first reply and lag. Messages with no match so far are flagged ``timed_out``."""
    matches = (
        warehouse.table(FIRST_REPLIES)
        .read()
        .groupBy(*_MESSAGE_ID_COLUMNS, "at")
        .agg(F.min("reply").alias("reply"))
    )
    lag_ms = floor((col("reply.at") - col("at")) / 1_000).alias("lag_ms")
    timed_out = col("reply").isNull().alias("timed_out")
    return matches.select(
        *_MESSAGE_ID_COLUMNS, "reply.call_id", "reply.http_status", lag_ms, timed_out
    )


def _with_first_reply(events: DataFrame) -> DataFrame:
    """Add each message's next reply within the timeout, using a running minimum per request in reverse time order."""
    is_reply = col("call_id").isNotNull()
    reply = when(is_reply, struct("at", "call_id", "http_status"))
    descending_order = [desc("at"), desc_nulls_last("call_id"), *_MESSAGE_ID_COLUMNS]
    messages = with_preceding_min(
        events, "reply", reply, MESSAGE_KEY, descending_order
    ).filter(~is_reply)
    return messages.withColumn(
        "reply", when(col("reply.at") - col("at") <= TIMEOUT_MICROS, col("reply"))
    )
