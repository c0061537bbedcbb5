"""Tests that streaming results are unaffected by mid-batch failures, input order and micro-batch boundaries."""

import random
import re
from pathlib import Path

import pytest

from snapharbor.domain import CHARACTERS, REQUEST_KEY
from snapharbor.operators.keyed import narrow_to_batch
from snapharbor.plans.promotion.jobs import promote
from snapharbor.sources.api import RecordedApi
from snapharbor.sources.inputs import read_table
from snapharbor.streaming import lag, queries, transitions
from tests import awkward_tables
from tests.helpers import assert_same_rows, get_final_plan


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    tables = awkward_tables.build(seed=2)
    for records in tables.values():
        random.Random(2).shuffle(records)
    return awkward_tables.write(tmp_path_factory.mktemp("shuffled"), tables)


def test_micro_batch_prunes_recorded_reply_partitions(spark, awkward_dir):
    replies = read_table(spark, awkward_dir, "detail_replies")
    calls = spark.createDataFrame(replies.select(*REQUEST_KEY).limit(1).toArrow())
    plan = get_final_plan(RecordedApi(replies).answer(calls))
    assert (
        re.search(r"PartitionFilters: .*week", plan)
        and "BroadcastHashJoin LeftSemi" in plan
    )


@pytest.mark.parametrize(
    ("module", "query", "partition"),
    [
        (transitions, queries.stream_ledger_transitions, "bucket"),
        (lag, queries.stream_match_requests_to_replies, "day"),
    ],
)
def test_micro_batch_prunes_journal_partitions(
    spark, shuffled_dir, monkeypatch, module, query, partition
):
    plans = []

    def narrow_and_capture_plan(table, batch, key):
        narrowed = narrow_to_batch(table, batch, key)
        if partition in table.columns:
            plans.append(get_final_plan(narrowed))
        return narrowed

    monkeypatch.setattr(module, "narrow_to_batch", narrow_and_capture_plan)
    query(spark, shuffled_dir)
    assert len(plans) >= 2
    for plan in plans:
        assert (
            re.search(rf"PartitionFilters: .*{partition}", plan)
            and "BroadcastHashJoin LeftSemi" in plan
        )


def test_streamed_snapshots_are_promoted(spark, warehouse, tmp_path):
    landed = (
        "b/character/list/20240301_data.json",
        '{"character_list":[{"ocid":"o"}]}',
        awkward_tables.SEOUL_MIDNIGHT,
    )
    data_dir = awkward_tables.write(tmp_path / "input", {"landed_objects": [landed]})
    queries.stream_stage_landed_objects(spark, data_dir, warehouse.folder)
    promote(warehouse)
    assert_same_rows(warehouse.target(CHARACTERS).read().select("ocid"), [("o",)])
