"""Plan the API calls for queued messages: estimate their cost and track which are complete or pending."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from snapharbor.domain import CALLS_PER_SECOND, MESSAGE_KEY, REQUEST_KEY, SKILL_ENDPOINT
from snapharbor.functions.calls import (
    ALL_GRADE_BITS,
    required_call_count,
    ceil_div,
    grade_bit,
    is_valid_response,
)
from snapharbor.functions.dates import days_inclusive
from snapharbor.operators.keyed import skew_join
from snapharbor.operators.messages import decode_messages, expand_calls, valid_messages
from snapharbor.operators.replies import request_outcomes
from snapharbor.operators.running import with_position, with_preceding_sum
from snapharbor.session import materialize

MESSAGES_PER_BATCH = 5


def distinct_requests(queue: DataFrame) -> DataFrame:
    """Deduplicate the queue's character requests, adding a ``messages`` count and ``first_asked_at``."""
    grouped = (
        valid_messages(queue).filter(col("ocid").isNotNull()).groupBy(*MESSAGE_KEY)
    )
    requests = expand_calls(
        grouped.agg(
            count("*").alias("messages"), F.min("published_at").alias("first_asked_at")
        )
    )
    return requests.select(*REQUEST_KEY, "messages", "first_asked_at")


def missing_calls(queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the queue's distinct requests that have no valid response yet, with their failed call counts."""
    requests = distinct_requests(queue)
    pending = skew_join(requests, request_outcomes(responses), REQUEST_KEY).filter(
        col("first_success_at").isNull()
    )
    return pending.select(
        *requests.columns, zeroifnull("replies").alias("failed_calls")
    )


def run_progress(queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each published run's done, failing and untried requests, regardless of which run made the calls."""
    messages = valid_messages(queue).filter(col("run_id").isNotNull())
    requests = expand_calls(
        messages.groupBy("run_id", *MESSAGE_KEY).agg(count("*").alias("messages"))
    )
    is_done = col("first_success_at").isNotNull()
    is_untried = col("replies").isNull()
    runs = skew_join(requests, request_outcomes(responses), REQUEST_KEY).groupBy(
        "run_id"
    )
    return runs.agg(
        F.sum(when(col("call_no") == 1, col("messages"))).alias("messages"),
        count("*").alias("requests"),
        count_if(is_done).alias("done"),
        count_if(~is_done & ~is_untried).alias("failing"),
        count_if(is_untried).alias("untried"),
        (count_if(is_done) / count("*")).alias("progress"),
        when(bool_and(is_done), F.max("first_success_at")).alias("completed_at"),
    )


def consumer_batches(queue: DataFrame) -> DataFrame:
    """Split each queue partition into batches, with commit offsets and start times that respect the API rate limit."""
    call_count = when(
        col("reason").isNull(), required_call_count(col("data_nm"))
    ).otherwise(0)
    messages = materialize(
        decode_messages(queue).select(
            "partition_id", "msg_offset", call_count.alias("calls")
        )
    )
    indexed = with_position(
        messages, "position", group=["partition_id"], order=["msg_offset"]
    )
    batch_no = ceil_div(col("position") + 1, MESSAGES_PER_BATCH).alias("batch_no")
    batches = indexed.groupBy("partition_id", batch_no).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("commit_offset"),
        count("*").alias("messages"),
        F.sum("calls").alias("calls"),
    )
    duration_seconds = greatest(ceil_div(col("calls"), CALLS_PER_SECOND), lit(1))
    return with_preceding_sum(
        batches,
        "start_second",
        duration_seconds,
        group=["partition_id"],
        order=["batch_no"],
    )


def refresh_plan(
    characters: DataFrame, responses: DataFrame, endpoints: Sequence[str], today: date
) -> DataFrame:
    """Report coverage, staleness and gaps, all in days, for each character and endpoint."""
    key = ["ocid", "data_nm"]
    in_scope = (
        col("ocid").isNotNull()
        & col("data_nm").isin(list(endpoints))
        & (col("request_date") <= today)
    )
    fetched = responses.filter(in_scope & is_valid_response())
    days = fetched.groupBy(*key, "request_date").agg(
        bit_or(grade_bit(col("skill_grade"))).alias("grades")
    )
    covered_days = days.filter(
        (col("data_nm") != SKILL_ENDPOINT) | (col("grades") == ALL_GRADE_BITS)
    )
    first_date = F.min("request_date")
    last_date = F.max("request_date")
    coverage = covered_days.groupBy(*key).agg(
        count("*").alias("covered_days"),
        last_date.alias("last_covered"),
        datediff(lit(today), last_date).cast("bigint").alias("days_behind"),
        (days_inclusive(first_date, last_date) - count("*")).alias("holes"),
    )
    endpoint = explode(lit(list(endpoints)).cast("array<string>"))
    expected_keys = (
        characters.select("ocid").dropna().distinct().withColumn("data_nm", endpoint)
    )
    return expected_keys.join(coverage, key, "left").fillna({"covered_days": 0})
