"""Retry failed API calls, either by requeuing them or by calling the API again directly."""

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, unix_micros, when

from snapharbor.domain import MESSAGE_KEY, REQUEST_KEY
from snapharbor.functions.calls import is_valid_response, is_retryable
from snapharbor.operators.messages import encode_messages
from snapharbor.operators.replies import request_outcomes
from snapharbor.session import materialize
from snapharbor.sources.api import REPLY_SCHEMA, REQUEST_SCHEMA, Api
from snapharbor.sources.queues import Queue
from snapharbor.sources.tables import TableSpec, append_new
from snapharbor.sources.warehouse import Warehouse

MAX_ATTEMPTS = 5

ATTEMPTS = TableSpec(
    "call_attempts", f"{REQUEST_SCHEMA}, attempt int, {REPLY_SCHEMA}, outcome string"
)
DEAD_LETTERS = TableSpec(
    "dead_letters",
    f"{REQUEST_SCHEMA}, outcome string, attempts bigint, http_status int, called_at timestamp",
)


def requeue_failures(
    warehouse: Warehouse, responses: DataFrame, queue: Queue, run_id: str = "retry"
) -> None:
    """Requeue requests that never succeeded if their last error is retryable, and dead-letter them otherwise.

    Messages have no skill grade, so one message covers all grades to retry. Its headers hold the number of requests
    and failed calls it represents, and the time of the last failure in microseconds since the Unix epoch.
    """
    outcomes = request_outcomes(responses.filter(col("ocid").isNotNull()))
    failed = materialize(outcomes.filter(col("first_success_at").isNull()))
    can_retry = is_retryable(col("last_status"))

    column_mapping = {
        "replies": "attempts",
        "last_status": "http_status",
        "last_called_at": "called_at",
    }
    dead_letters = (
        failed.filter(~can_retry)
        .withColumnsRenamed(column_mapping)
        .withColumn("outcome", lit("refused"))
    )
    append_new(warehouse.table(DEAD_LETTERS), dead_letters)

    headers = {
        "due_requests": count("*"),
        "failed_calls": F.sum("replies"),
        "last_failed_at": unix_micros(F.max("last_called_at")),
    }
    retries = (
        failed.filter(can_retry)
        .groupBy(*MESSAGE_KEY)
        .agg(*(value.alias(name) for name, value in headers.items()))
    )
    queue.publish(
        encode_messages(retries.withColumn("run_id", lit(run_id)), list(headers))
    )


def call_with_retries(
    warehouse: Warehouse,
    requests: DataFrame,
    api: Api,
    max_attempts: int = MAX_ATTEMPTS,
    backoff_seconds: float = 0,
) -> DataFrame:
    """Send all ``requests``, retrying transient failures with exponential backoff, up to ``max_attempts`` each.

    Each attempt's responses are written to ``ATTEMPTS`` before the next attempt starts.
    Returns one row per request, whose ``outcome`` is 'succeeded', 'refused', 'gave_up' or 'unanswered'.
    """
    outcome = (
        when(col("call_id").isNull(), "unanswered")
        .when(is_valid_response(), "succeeded")
        .when(~is_retryable(col("http_status")), "refused")
        .when(col("attempt") == max_attempts, "gave_up")
    )
    attempt_dfs = []
    for attempt in range(1, max_attempts + 1):
        responses = api.answer(
            requests.select(*REQUEST_KEY, lit(attempt).alias("attempt"))
        )
        attempt_dfs.append(
            warehouse.table(ATTEMPTS).append(responses.withColumn("outcome", outcome))
        )
        requests = attempt_dfs[-1].filter(col("outcome").isNull())
        if requests.isEmpty():
            break
        time.sleep(backoff_seconds * 2 ** (attempt - 1))

    attempts = reduce(DataFrame.union, attempt_dfs)
    dead_letters = attempts.filter(
        col("outcome").isin("refused", "gave_up")
    ).withColumnRenamed("attempt", "attempts")
    append_new(warehouse.table(DEAD_LETTERS), dead_letters)
    answered_attempt = when(col("call_id").isNotNull(), col("attempt"))
    return attempts.groupBy(*REQUEST_KEY).agg(
        F.max("outcome").alias("outcome"),
        count("call_id").cast("int").alias("attempts"),
        *(
            max_by(name, answered_attempt).alias(name)
            for name in ("call_id", "http_status")
        ),
    )
