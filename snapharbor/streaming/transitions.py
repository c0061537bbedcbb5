"""Track each load's state from a stream of status changes, accepting only legal transitions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, pmod, struct, when

from snapharbor.domain import DONE, FAIL, OPEN_STATUSES
from snapharbor.operators.keyed import (
    find_hot_keys,
    latest_per_key,
    skew_join,
    narrow_to_batch,
)
from snapharbor.plans.ledger.jobs import CHANGE_SCHEMA
from snapharbor.session import materialize
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.drain import drain

LEGAL_TRANSITIONS = (
    *pairwise((*OPEN_STATUSES, DONE)),
    *((status, FAIL) for status in OPEN_STATUSES),
)

_JOURNAL_BUCKETS = 32

CHANGE_JOURNAL = TableSpec(
    "change_journal",
    f"{CHANGE_SCHEMA}, bucket int",
    partition_by=("bucket",),
    rebalance=True,
)
LOAD_STATES = TableSpec(
    "load_states",
    "uuid string, status string, update_date timestamp, accepted bigint, changes bigint",
)


def track_transitions(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append a stream of status changes to the journal and update ``LOAD_STATES``.

    A late change can make a previously rejected transition legal, so each micro-batch replays the full history of the
    affected loads.
    """
    journal = warehouse.table(CHANGE_JOURNAL)

    def write_batch(batch: DataFrame, label: str) -> None:
        new_changes = journal.append(
            batch.withColumn("bucket", pmod(F.hash("uuid"), lit(_JOURNAL_BUCKETS))),
            label,
        )
        candidate_changes = journal.read().filter(
            journal.is_in(journal.partitions_of(new_changes))
        )
        history = materialize(
            narrow_to_batch(candidate_changes, new_changes, ["uuid"]).distinct()
        )
        loads = narrow_to_batch(warehouse.ledger.current(), new_changes, ["uuid"])
        warehouse.table(LOAD_STATES).append(replay_changes(loads, history), label)

    drain(warehouse, "transitions", changes, write_batch)


def get_current_states(warehouse: Warehouse) -> DataFrame:
    """Return each load's current state, with counts of accepted and rejected changes."""
    all_states = _build_initial_states(warehouse.ledger.current()).unionByName(
        warehouse.table(LOAD_STATES).read()
    )
    # A load's latest state is the one with the most processed changes.
    states = latest_per_key(all_states, ["uuid"], ["changes"])
    return states.withColumn("refused", col("changes") - col("accepted")).drop(
        "changes"
    )


def replay_changes(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply already deduplicated ``changes`` in timestamp and ID order, and return each affected load's state.

    Statuses only move forward, so a load accepts at most one change per open status. Each iteration aggregates to find
    the earliest legal change after the last accepted one, which avoids collecting a load's history in a single task.
    Hot keys are replayed separately, with their states broadcast to avoid shuffling their changes.
    """
    is_hot = find_hot_keys(changes, ["uuid"])
    if is_hot is None:
        return _apply_transitions(loads, changes)
    hot_key_states = _apply_transitions(
        loads.filter(is_hot), changes.filter(is_hot), broadcast=True
    )
    return hot_key_states.unionByName(
        _apply_transitions(loads, changes.filter(~is_hot))
    )


def _apply_transitions(
    loads: DataFrame, changes: DataFrame, broadcast: bool = False
) -> DataFrame:
    changes = changes.select(
        "uuid", struct("changed_at", "change_id", "status").alias("change")
    )
    states = _build_initial_states(loads).withColumn(
        "last", lit(None).cast(changes.schema["change"].dataType)
    )
    change = col("change")
    next_change = col("step")
    is_eligible = _is_legal_transition(col("status"), change["status"]) & coalesce(
        change > col("last"), lit(True)
    )
    state_updates = {
        "status": coalesce(next_change["status"], "status"),
        "update_date": coalesce(next_change["changed_at"], "update_date"),
        "accepted": col("accepted") + next_change.isNotNull().cast("int"),
        "last": coalesce(next_change, "last"),
    }
    for _ in OPEN_STATUSES:
        joined_df = skew_join(
            changes, F.broadcast(states) if broadcast else states, ["uuid"], "inner"
        )
        states = joined_df.groupBy("uuid", *state_updates).agg(
            count("*").alias("changes"), F.min(when(is_eligible, change)).alias("step")
        )
        states = states.withColumns(state_updates).drop("step")
    return states.drop("last")


def _build_initial_states(loads: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    return loads.select(
        "uuid", "status", "update_date", zero.alias("accepted"), zero.alias("changes")
    )


def _is_legal_transition(old_status: Column, new_status: Column) -> Column:
    return array(old_status, new_status).isin(
        [lit(list(transition)) for transition in LEGAL_TRANSITIONS]
    )
