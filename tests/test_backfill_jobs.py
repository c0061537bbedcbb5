"""Tests for backfill publishing, queues, retries and storage of fetched documents."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from snapharbor.plans.backfill.retries import DEAD_LETTERS, call_with_retries
from snapharbor.sources.api import RecordedAttemptsApi
from tests.helpers import assert_same_rows, create_df, rows

NOON = datetime(2024, 3, 1, 3, tzinfo=UTC)
DAY = date(2024, 2, 29)
BASIC = "character/basic"


@pytest.fixture
def characters(spark):
    return create_df(
        spark,
        "ocid string, character_name string",
        [("o1", "A"), ("o4", "Twin"), ("o3", "Twin")],
    )


def create_replies_df(spark, **responses_by_ocid):
    """Create one row per ``(status, body)`` response for each character, with timestamps one second apart."""
    calls = [
        (ocid, response)
        for ocid, responses in responses_by_ocid.items()
        for response in responses
    ]
    replies = [
        (
            call_id,
            ocid,
            DAY,
            BASIC,
            None,
            "k",
            NOON + timedelta(seconds=call_id),
            1,
            *response,
            None,
        )
        for call_id, (ocid, response) in enumerate(calls)
    ]
    return create_df(spark, "detail_replies", replies)


@pytest.fixture
def requests(spark):
    request_rows = [("r", ocid, DAY, BASIC) for ocid in ("o1", "o1", 'o"별\\', None)]
    return create_df(
        spark,
        "run_id string, ocid string, request_date date, data_nm string",
        request_rows,
    )


def test_retries_only_transient_failures(spark, warehouse):
    replies_df = create_replies_df(
        spark,
        late=[(503, ""), (200, "{}")],
        down=[(500, "")] * 4,
        refused=[(400, ""), (200, "{}")],
    )
    requests_df = replies_df.select(
        "ocid", "request_date", "data_nm", "skill_grade"
    ).distinct()
    outcomes_df = call_with_retries(
        warehouse, requests_df, RecordedAttemptsApi(replies_df, 3), max_attempts=3
    )
    expected_dead_letters = [("down", "gave_up", 3), ("refused", "refused", 1)]
    assert_same_rows(
        outcomes_df.select("ocid", "outcome", "attempts"),
        [("late", "succeeded", 2), *expected_dead_letters],
    )
    assert_same_rows(
        warehouse.table(DEAD_LETTERS).read().select("ocid", "outcome", "attempts"),
        expected_dead_letters,
    )
