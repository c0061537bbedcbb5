"""Fetch responses for a large batch of queued messages in small rounds, committing each before the next starts.

Rounds must be small because an interrupted round repeats its calls. Reading the queue, decoding and assigning calls to
consumers have a nearly fixed cost, so they are done once per batch instead of once per round.
"""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from snapharbor.operators.messages import expand_calls
from snapharbor.session import materialize
from snapharbor.sources import files
from snapharbor.sources.live_api import LiveApi
from snapharbor.sources.tables import Table

ROUNDS_PER_BATCH = 100


def fetch_in_rounds(
    api: LiveApi,
    response_table: Table,
    plans_folder: str,
    messages_per_round: int,
    messages: DataFrame,
    label: str,
) -> None:
    """Call the API for one batch of valid ``messages``. Reusing a ``label`` resumes after its last committed round."""
    folder, n_rounds = _get_or_create_plan(
        messages, f"{plans_folder}/{label}", messages_per_round, api.consumers
    )
    schema = expand_calls(messages).schema
    # The final round uses the batch label, which marks the whole batch as committed.
    labels = [
        label if round_no == n_rounds - 1 else f"{label}.{round_no}"
        for round_no in range(n_rounds)
    ]
    last_committed = response_table.last_label(label)
    pending_rounds = range(
        labels.index(last_committed) + 1 if last_committed in labels else 0, n_rounds
    )

    def build_responses(round_no: int) -> DataFrame:
        calls = response_table.spark.read.schema(schema).parquet(
            f"{folder}/turn={round_no}", recursiveFileLookup=True
        )
        return api.answer(calls, is_dealt=True)

    # Build later rounds' DataFrames in the background. They are lazy, so no call is made until a round is written.
    with ThreadPoolExecutor(1) as pool, closing(
        pool.map(build_responses, pending_rounds)
    ) as response_dfs:
        for round_no, responses in zip(pending_rounds, response_dfs):
            response_table.add(responses, labels[round_no])


def _get_or_create_plan(
    messages: DataFrame, parent: str, messages_per_round: int, n_consumers: int
) -> tuple[str, int]:
    """Partition calls evenly by round and consumer. Return the folder and round count, both reused on restart."""
    spark = messages.sparkSession
    commit_path = f"{parent}/complete"
    if not files.is_committed(spark, commit_path):
        folder = f"{parent}/{uuid.uuid4().hex}"
        indexed, n_messages = _with_row_index(messages)
        calls = expand_calls(
            indexed.withColumn("turn", expr(f"number DIV {messages_per_round}"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("turn").orderBy("number", "call_no")
        )
        assigned_calls = calls.withColumn("consumer", row_number % n_consumers).drop(
            "number"
        )
        assigned_calls.write.partitionBy("turn", "consumer").parquet(folder)
        files.publish(
            spark,
            commit_path,
            json.dumps([folder, math.ceil(n_messages / messages_per_round)]),
        )
    return tuple(json.loads(files.read_commit_file(spark, commit_path)))


def _with_row_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based ``number`` without shuffling the rows. Return the DataFrame and its row count."""
    materialized = materialize(df).withColumn("task", spark_partition_id())
    sizes = dict(materialized.groupBy("task").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    # The lower 33 bits hold the row index within the partition; the upper bits hold the partition ID.
    local_index = monotonically_increasing_id() % (1 << 33)
    return (
        materialized.withColumn("number", lit(offsets)[col("task")] + local_index).drop(
            "task"
        ),
        offsets[-1],
    )
