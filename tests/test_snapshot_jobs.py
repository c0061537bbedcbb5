"""Tests for collection, staging and promotion jobs: output, write ordering and crash recovery."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from snapharbor.domain import CHARACTERS
from snapharbor.plain_sql import plain_sql
from snapharbor.plans.collection.queries import erase_collector_data
from snapharbor.plans.promotion.changes import merge_with_deletes
from snapharbor.plans.promotion.jobs import promote, quarantine_table, resume_promotion
from snapharbor.plans.promotion.queries import (
    promote_achievements,
    promote_characters,
    roll_back_promoted_loads,
)
from snapharbor.plans.staging.upkeep import compact_staging_table, staging_archive
from snapharbor.sources.landing import ObjectFolder
from snapharbor.sources.tables import ConcurrentWriteError
from snapharbor.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    list_commit_markers,
    create_df,
    rows,
    run_sql,
    crash_before_commit,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
LATER = NOON + timedelta(microseconds=1)
PATH = "b/character/list/20240301_data.json"


def roster(*names):
    return json.dumps(
        [
            {
                "account_id": "a",
                "character_list": [{"ocid": n, "character_name": n} for n in names],
            }
        ]
    )


def reply(
    reply_id, body, timestamp=NOON, status=200, endpoint=CHARACTERS.endpoint, bucket="b"
):
    return reply_id, bucket, endpoint, date(2024, 3, 1), timestamp, status, body, None


def load(uuid, status, path=PATH, endpoint=CHARACTERS.endpoint):
    return uuid, endpoint, "20240301", path, status, "", NOON


def character(ocid, name, load_id, day="20240301"):
    return "a", ocid, name, None, None, None, day, load_id, NOON


@pytest.fixture
def warehouse_with(spark, tmp_path):
    def build_warehouse(**tables):
        data_dir = awkward_tables.write(tmp_path / "input", tables)
        return Warehouse.starting_from(
            spark, data_dir, *tables, folder=str(tmp_path / "warehouse")
        )

    return build_warehouse


def get_ledger_statuses(warehouse):
    return dict(rows(warehouse.ledger.current().select("uuid", "status")))


def test_landing_store_round_trips_objects(spark, warehouse, awkward_dir):
    objects = spark.read.parquet(f"{awkward_dir}/landed_objects.parquet")
    warehouse.landing.put(objects)
    assert_same_rows(warehouse.landing.objects().select(*objects.columns), objects)


def test_object_folder_rejects_path_traversal_and_overwrite(spark, tmp_path):
    with pytest.raises(ValueError, match="out of the store"):
        ObjectFolder(spark, str(tmp_path)).find("b/../../elsewhere")
    (tmp_path / "taken").write_text("[]")
    with pytest.raises(FileExistsError):
        ObjectFolder(spark, str(tmp_path)).add(
            "taken", create_df(spark, "landed_objects", [])
        )


def test_interrupted_promotion_leaves_target_unchanged_and_can_resume(warehouse_with):
    warehouse = warehouse_with(
        load_ledger=[load("u1", "STAGING"), load("u2", "READY")],
        staged_characters=[
            character("o1", "new", "u1"),
            character(None, "keyless", "u1"),
            character("o2", "x", "u2"),
        ],
        target_characters=[character("o1", "old", "u0", "20240229")],
    )
    target = warehouse.target(CHARACTERS)
    with crash_before_commit("target_characters"):
        promote(warehouse)
    assert get_ledger_statuses(warehouse) == {"u1": "PROCESSING", "u2": "READY"}
    assert_same_rows(target.read().select("character_name"), [("old",)])

    with crash_before_commit("load_ledger"):
        resume_promotion(warehouse)
    resume_promotion(warehouse)
    assert get_ledger_statuses(warehouse) == {"u1": "DONE", "u2": "READY"}
    assert_same_rows(target.read().select("character_name"), [("new",)])
    assert_same_rows(
        quarantine_table(warehouse, CHARACTERS).read().select("character_name"),
        [("keyless",)],
    )

    commits_before = list_commit_markers(warehouse)
    resume_promotion(warehouse)
    promote(warehouse)
    assert list_commit_markers(warehouse) == commits_before


def test_soft_delete_persists_until_character_reappears(spark):
    def merge(target, *staged):
        merged = merge_with_deletes(
            target, create_df(spark, "staged_characters", list(staged))
        )
        return merged, dict(rows(merged.select("ocid", "deleted_on")))

    target = create_df(
        spark, "target_characters", [character("o1", "x", "u0", "20240201")]
    )
    target, deletion_dates = merge(target, character("o2", "y", "u1", "20240202"))
    assert deletion_dates == {"o1": "20240202", "o2": None}
    target, deletion_dates = merge(target, character("o2", "y", "u2", "20240203"))
    assert deletion_dates == {"o1": "20240202", "o2": None}
    target, deletion_dates = merge(target, character("o1", "x", "u3", "20240204"))
    assert deletion_dates == {"o1": None, "o2": "20240204"}


def test_interrupted_compaction_loses_no_rows_and_archives_exactly_once(warehouse_with):
    staged = [character("o1", "x", "done")] * 2 + [character("o2", "y", "open")] * 3
    warehouse = warehouse_with(
        load_ledger=[load("done", "DONE")], staged_characters=staged
    )
    with crash_before_commit(CHARACTERS.staging_table):
        compact_staging_table(warehouse, CHARACTERS)
    staging = warehouse.staging(CHARACTERS)
    assert staging.read().count() == 5
    staging.append(staging.read().filter("load_id = 'open'"))
    for _ in range(2):
        assert_same_rows(
            compact_staging_table(warehouse, CHARACTERS).select("ocid", "copies"),
            [("o2", 6)],
        )
        assert staging_archive(warehouse, CHARACTERS).read().count() == 2


def test_status_update_from_stale_snapshot_is_rejected(warehouse_with):
    warehouse = warehouse_with(load_ledger=[load("u1", "STAGING")])
    ledger_snapshot = warehouse.ledger.current()
    warehouse.ledger.set_status(ledger_snapshot, "PROCESSING")
    with pytest.raises(ConcurrentWriteError):
        warehouse.ledger.set_status(ledger_snapshot, "FAIL")
    assert get_ledger_statuses(warehouse) == {"u1": "PROCESSING"}


def test_promoting_characters_preserves_achievements_in_persistent_warehouse(
    spark, sample_dir, tmp_path
):
    promote_characters(spark, sample_dir, str(tmp_path))
    expected = run_sql(sample_dir, plain_sql("promote_achievements"))
    assert_same_rows(promote_achievements(spark, sample_dir, str(tmp_path)), expected)


def test_rollback_restores_previous_rows_and_is_idempotent(spark, warehouse, tmp_path):
    tables = {
        "load_ledger": [
            load("bad", "DONE"),
            ("good", CHARACTERS.endpoint, "20240229", PATH, "DONE", "", NOON),
        ],
        "staged_characters": [
            character(ocid, "before", "good", "20240229") for ocid in ("o1", "o3")
        ],
        "target_characters": [
            *(character(ocid, "x", "bad") for ocid in ("o1", "o2")),
            character("o3", "k", "u", "1"),
        ],
    }
    data_dir = awkward_tables.write(tmp_path / "input", tables)
    outcomes = roll_back_promoted_loads(spark, data_dir, warehouse.folder).select(
        "action", "character_name"
    )
    assert_same_rows(
        outcomes, [("restored", "before"), ("removed", None), ("kept", "k")]
    )
    assert get_ledger_statuses(warehouse) == {"bad": "FAIL"}
    commits_before = list_commit_markers(warehouse)
    roll_back_promoted_loads(spark, data_dir, warehouse.folder)
    assert list_commit_markers(warehouse) == commits_before


def test_interrupted_erasure_deletes_replies_of_erased_characters_on_retry(
    spark, warehouse, tmp_path
):
    replies = [
        (1, ocid, NOON.date(), "a/b", None, "k", NOON, 1, 200, "{}", None)
        for ocid in ("gone", "moved", None)
    ]
    tables = {
        "load_ledger": [
            (
                "u1",
                CHARACTERS.endpoint,
                "20240301",
                PATH,
                "FAIL",
                "API request failed: 403, no",
                NOON,
            )
        ],
        "staged_characters": [
            character("moved", "x", "u1"),
            character("gone", "same account", "u2"),
        ],
        "target_characters": [("other account", *character("moved", "x", "u3")[1:])],
        "detail_replies": replies,
    }
    data_dir = awkward_tables.write(tmp_path / "input", tables)
    with crash_before_commit("retained_detail_replies"):
        erase_collector_data(spark, data_dir, warehouse.folder)
    report = erase_collector_data(spark, data_dir, warehouse.folder).drop("day")
    assert_same_rows(report, [("target_characters", 0, 1), ("detail_replies", 1, 2)])
