"""Tests that compare the generic operators with brute-force results on inputs spread across many tasks."""

import random
from itertools import accumulate, pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, nullif, spark_partition_id

from snapharbor.operators import keyed, running
from snapharbor.operators.components import connected_components
from snapharbor.operators.near_match import join_within_one_edit
from snapharbor.operators.timelines import merge_intervals, merge_intervals_in_blocks
from snapharbor.session import temporary_settings
from snapharbor.sources.ledger import filter_by_loads
from tests.helpers import assert_same_rows, get_final_plan, create_df, rows


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs still span many tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def groups():
    """Return ordered values for a large group, a null-key group and a single-row group."""
    rng = random.Random(1)
    sizes = {"hot": 2500, None: 300, "a": 1}
    return {
        name: [rng.randrange(-50, 1000) for _ in range(size)]
        for name, size in sizes.items()
    }


def create_ordered_df(spark, groups):
    records = [
        (name, 7 * index, value)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    return create_df(spark, "name string, step bigint, value bigint", records)


def max_partition_size(df):
    return max(count for _, count in rows(df.groupBy(spark_partition_id()).count()))


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "key string, day int, name string",
        [("a", 2, None), ("a", 1, "x"), (None, None, "y")] * 2,
    )
    assert_same_rows(
        keyed.latest_per_key(df, ["key"], ["day"]), [("a", 2, None), (None, None, "y")]
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark, many_tasks):
    facts = spark.range(60_000, numPartitions=8).select(
        "id", greatest(col("id"), lit(40_000)).alias("key")
    )
    lookup = spark.range(60_000).groupBy(nullif("id", lit(0)).alias("key")).count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with temporary_settings(spark, skew_settings):
        assert "skew=true" in get_final_plan(keyed.skew_join(facts, lookup, ["key"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_split_skew_join_distributes_hot_keys_and_matches_skew_join(
    spark, many_tasks, how
):
    facts = spark.range(45_000, numPartitions=8).selectExpr(
        "array(NULL, -1, id)[int(id % 3)] AS key"
    )
    lookup = create_df(
        spark, "key bigint, label string", [(None, "hot"), (2, "cold"), (1, "unused")]
    )
    joined = keyed.split_skew_join(facts, lookup, ["key"], how)
    assert_same_rows(joined, keyed.skew_join(facts, lookup, ["key"], how))
    assert max_partition_size(joined) < 5_000


def test_broadcasts_respect_size_thresholds(spark, many_tasks, monkeypatch):
    table, batch = spark.range(100), spark.range(10)
    assert keyed.narrow_to_batch(table, batch, ["id"]).count() == 10
    assert "Broadcast" in get_final_plan(
        table.join(keyed.broadcast_if_small(batch), "id")
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 9)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_HASHES", 9)
    assert keyed.narrow_to_batch(table, batch, ["id"]).count() == 100
    assert "Broadcast" not in get_final_plan(
        table.join(keyed.broadcast_if_small(batch), "id")
    )


def test_running_sum_carries_across_partitions(spark, many_tasks, groups):
    result = running.with_preceding_sum(
        create_ordered_df(spark, groups), "total", col("value"), ["name"], ["step"]
    )
    expected = [
        (name, 7 * index, value, total)
        for name, values in groups.items()
        for index, (value, total) in enumerate(
            zip(values, accumulate(values, initial=0))
        )
    ]
    assert_same_rows(result, expected)
    assert max_partition_size(result.filter("total > 0")) < len(groups["hot"]) * 0.6


def test_running_min_supports_descending_order(spark, many_tasks, groups):
    result = running.with_preceding_min(
        create_ordered_df(spark, groups), "low", col("value"), ["name"], [desc("step")]
    )
    expected = [
        (name, 7 * index, value, min(values[index + 1 :], default=None))
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    assert_same_rows(result, expected)


def test_running_max_carries_across_partitions(spark, many_tasks, groups):
    result = running.with_preceding_max(
        create_ordered_df(spark, groups), "high", col("value"), ["name"], ["step"]
    )
    expected = [
        (name, 7 * index, value, max(values[:index], default=None))
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    assert_same_rows(result, expected)


def test_filter_by_loads_skips_broadcast_above_threshold(
    spark, many_tasks, monkeypatch
):
    staged = spark.range(400).selectExpr("id AS row_no", "string(id % 200) AS load_id")
    loads = spark.range(100).selectExpr("string(id) AS uuid")
    broadcast_result = filter_by_loads(staged, loads)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 99)
    assert "Broadcast" in get_final_plan(
        broadcast_result
    ) and "Broadcast" not in get_final_plan(filter_by_loads(staged, loads))
    assert_same_rows(filter_by_loads(staged, loads), broadcast_result)


def test_preceding_values_span_block_boundaries(spark, many_tasks, groups):
    result = running.with_preceding_values(
        create_ordered_df(spark, groups),
        "recent",
        col("value"),
        ["name"],
        ["step"],
        count=3,
    )
    actual = {(name, step // 7): recent for name, step, _, recent in rows(result)}
    assert result.count() == len(actual)
    assert actual == {
        (name, index): values[max(index - 3, 0) : index]
        for name, values in groups.items()
        for index in range(len(values))
    }


def test_merge_intervals_handles_nested_and_adjacent_intervals(spark):
    intervals = create_df(
        spark,
        "start int, end int, parts bigint",
        [(0, 9, 1), (1, 2, 1), (10, 10, 1), (12, 13, 1)],
    )
    assert_same_rows(
        merge_intervals(intervals, [], 1, {"parts": F.sum}), [(0, 10, 3), (12, 13, 1)]
    )


def test_merge_intervals_in_blocks_matches_merge_intervals(spark):
    points = random.Random(2).sample(range(-300, 300), 250)
    intervals = create_df(
        spark,
        "key int, start int, end int",
        [(point % 2, point, point) for point in points],
    )
    actual = merge_intervals_in_blocks(
        intervals, ["key"], max_gap=4, totals={}, block_width=16
    )
    assert_same_rows(actual, merge_intervals(intervals, ["key"], max_gap=4, totals={}))


def test_connected_components_converges_on_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    components = [chain, [99, *range(10, 60)], [1, 2, 3]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_connected_components_limits_tasks_and_shuffle_files_for_small_graph(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.index")
        }

    cores = spark.sparkContext.defaultParallelism
    files_before = list_shuffle_files()
    conf = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        roots = connected_components(
            create_df(spark, "a int, b int", list(pairwise(range(9))))
        )
    assert len(list_shuffle_files() - files_before) < 12 * cores
    assert roots.rdd.getNumPartitions() == cores
    assert_same_rows(roots, [(node, 0) for node in range(1, 9)])


def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("a별😀", repeat=length)
    ]

    def generate_edits(text):
        splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *"a별😀")
            for skip in (0, 1)
        }

    expected = [
        (left, right, int(left != right))
        for left in texts
        for right in generate_edits(left) & set(texts)
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    assert_same_rows(
        join_within_one_edit(df.toDF("left"), "left", df.toDF("right"), "right"),
        expected,
    )
