"""Tests for physical plans: predicate pushdown, column pruning, shuffles and join strategies."""

import re

import pytest

from snapharbor.registry import all_queries
from tests.helpers import get_final_plan

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_final_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["plan_character_refresh", "ledger_backlog"])
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_typed_report_pushes_down_filters_and_does_not_shuffle_body(plan_of):
    plan = plan_of("character_stats_wide")
    assert (
        "EqualTo(data_nm,character/stat)" in plan and "EqualTo(http_status,200)" in plan
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "body" in columns or "document" in columns for columns in exchange_inputs
    )


def test_rate_limit_audit_prunes_body_column(plan_of):
    assert (
        "ReadSchema: struct<caller:string,called_at:timestamp,http_status:int>"
        in plan_of("audit_rate_limit")
    )


def test_leaderboard_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*row_number\(\), 10, Partial",
        plan_of("top_characters_per_world"),
    )


def test_global_rank_avoids_single_partition_window(plan_of):
    ranked_windows = re.findall(
        r"\) Window\nInput .*score.*\nArguments: (.*)", plan_of("account_overview")
    )
    assert ranked_windows and all("_slice" in window for window in ranked_windows)
