"""Build verified pairs and connected components from candidate buckets, without enumerating a large cluster's pairs.

``members`` has one row per ``bucket`` and ``node``. Within a bucket, each probe node (``probes``) is a candidate match
for every other indexed node (``listed``). A ``PairMatcher`` decides which candidates actually match.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from snapharbor.llm.corpus import store
from snapharbor.operators.components import connected_components
from snapharbor.operators.keyed import skew_join
from snapharbor.session import estimate_num_partitions

PAIR_COLUMNS = ["low", "high"]

MAX_NODE_RANK = 1023

_TILE_SIZE = 256

# Buckets up to this size are never split. Like the sample sizes, this affects performance, never results.
_SMALL_BUCKET_SIZE = 16

# A bucket is sampled only if the sampled fraction would be below _MAX_SAMPLE_SHARE.
_FIRST_SAMPLE = 8
_SAMPLE_GROWTH = 16
_MAX_SAMPLE_SHARE = 1 / 6

_MEMBER_COLUMNS = ["node", "party", "is_inside", "probes", "listed", "outline"]


class PairMatcher(NamedTuple):
    """Two-stage matcher: ``may_link`` prefilters on node summaries (``outline``); ``verify`` keeps matching pairs."""

    outlines: DataFrame
    may_link: Callable[[Column, Column], Column]
    verify: Callable[[DataFrame], DataFrame]


class BucketSplitter(NamedTuple):
    """Strategy for splitting a group of hot buckets (``crowd``) into smaller buckets.

    ``split`` maps ``crowd`` and ``node`` rows to ``members`` in which matching nodes of a group share a bucket.
    ``cost`` estimates the cost of re-bucketing a node from its summary, measured in pair comparisons.
    """

    split: Callable[[DataFrame], DataFrame]
    cost: Callable[[Column], Column]


def generate_node_id(rank: Column) -> Column:
    """Generate unique row IDs, ordered by ``rank`` (0 to ``MAX_NODE_RANK``), for a DataFrame about to be materialized.

    The lowest ID becomes the bucket leader, so assign low ranks to nodes likely to be central to their cluster.
    """
    return shiftleft(rank.cast("long"), 53) + monotonically_increasing_id()


def find_cluster_roots(
    members: DataFrame, matcher: PairMatcher, splitter: BucketSplitter | None = None
) -> DataFrame:
    """Return the connected components of all verified pairs as ``node`` and ``root``. Root nodes have no row.

    Each node is first compared with its bucket leaders, which connects most of a duplicate cluster using a few pairs
    per node. The optional ``splitter`` then splits buckets with many unconnected nodes. In buckets that remain large,
    those nodes are compared with increasingly large samples, so a node with many matches stops after the first few.
    Finally, all nodes still unconnected are compared, so the result is identical to verifying every candidate pair.
    """
    candidate_members = _find_candidate_buckets(members)
    checked_pairs = _select_distinct_pairs(
        candidate_members.filter(col("probes") & (col("node") != col("leader"))),
        "node",
        "leader",
    )
    roots = connected_components(matcher.verify(checked_pairs).select(*PAIR_COLUMNS))
    unresolved = _with_summaries(
        _find_unresolved_members(candidate_members, roots), matcher
    )
    if splitter:
        unresolved = _split_hot_buckets(unresolved, roots, matcher, splitter)

    sample_size = _FIRST_SAMPLE
    while not (
        large_buckets := unresolved.filter(
            col("size") * _MAX_SAMPLE_SHARE > sample_size
        )
    ).isEmpty():
        pairs = store(
            _generate_sampled_candidates(large_buckets, matcher, sample_size).join(
                checked_pairs, PAIR_COLUMNS, "left_anti"
            )
        )
        checked_pairs = checked_pairs.union(pairs)
        roots = _merge_components(roots, matcher.verify(pairs))
        unresolved = store(_find_unresolved_members(unresolved, roots))
        sample_size = sample_size * _SAMPLE_GROWTH
    return _merge_components(
        roots,
        matcher.verify(
            _generate_cross_component_candidates(unresolved, matcher).join(
                checked_pairs, PAIR_COLUMNS, "left_anti"
            )
        ),
    )


def find_matching_pairs(members: DataFrame, matcher: PairMatcher) -> DataFrame:
    """Return all verified pairs. Unlike ``find_cluster_roots``, this is quadratic in the size of a dense cluster."""
    singletons = _find_candidate_buckets(members).withColumns(
        {"party": col("node"), "is_inside": lit(False)}
    )
    return matcher.verify(
        _generate_cross_component_candidates(
            _with_summaries(singletons, matcher), matcher
        )
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that yield candidates, with ``leader`` and ``size``. Deduplicate identical buckets."""
    buckets = members.groupBy("bucket").agg(
        F.min(when(col("listed"), col("node"))).alias("leader"),
        count("*").alias("size"),
        bool_or("probes").alias("is_probed"),
        bit_xor(xxhash64("node", "probes", "listed")).alias("roster"),
    )
    candidate_buckets = buckets.filter("size > 1 AND is_probed AND leader IS NOT NULL")
    distinct_buckets = (
        candidate_buckets.groupBy("leader", "size", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    return store(members.join(distinct_buckets, "bucket"))


def _with_summaries(members: DataFrame, matcher: PairMatcher) -> DataFrame:
    return store(members.join(matcher.outlines, "node"))


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components (``party``). ``is_inside`` flags the ``largest`` one."""
    n_partitions = estimate_num_partitions(members)
    with_roots = skew_join(members.drop("largest"), roots, ["node"]).coalesce(
        max(n_partitions, estimate_num_partitions(roots))
    )
    with_components = with_roots.withColumn("party", coalesce("root", "node")).drop(
        "root"
    )
    component_sizes = (
        with_components.groupBy("bucket", "party")
        .agg(count("*").alias("n"))
        .coalesce(n_partitions)
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("n", "party")).alias("top"), count("*").alias("n_parties")
    )
    largest_components = (
        bucket_stats.filter("n_parties > 1")
        .select("bucket", col("top.party").alias("largest"))
        .coalesce(n_partitions)
    )
    unresolved = skew_join(
        with_components, largest_components, ["bucket"], "inner"
    ).coalesce(n_partitions)
    return unresolved.withColumn("is_inside", expr("party = largest"))


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    edges = store(edges.select(*PAIR_COLUMNS))
    # Materializing resets the size estimate of ``roots``, which otherwise grows each pass until planning takes minutes.
    return roots if edges.isEmpty() else connected_components(store(roots.union(edges)))


def _split_hot_buckets(
    unresolved: DataFrame,
    roots: DataFrame,
    matcher: PairMatcher,
    splitter: BucketSplitter,
) -> DataFrame:
    """Split each group of hot buckets into smaller buckets when that is cheaper than comparing its nodes directly.

    A group (``crowd``) is all large buckets with the same largest component, since similar nodes share many of them.
    """
    members = unresolved.withColumn(
        "crowd", when(col("size") > _SMALL_BUCKET_SIZE, col("largest"))
    )
    grouped_by_node = members.filter(isnotnull("crowd")).groupBy(
        "crowd", "node", splitter.cost(col("outline")).alias("cost")
    )
    node_costs = grouped_by_node.agg(
        F.sum(when(~col("is_inside"), col("size"))).alias("comparisons")
    )
    savings = node_costs.groupBy("crowd").agg(
        (F.sum("comparisons") - F.sum("cost")).alias("saving")
    )
    groups_to_split = store(savings.filter("saving > 0").select("crowd"))
    if groups_to_split.isEmpty():
        return unresolved
    hot_members = skew_join(
        members.filter(isnotnull("crowd")), groups_to_split, ["crowd"], "left_semi"
    )
    rebucketed = _find_candidate_buckets(
        splitter.split(hot_members.select("crowd", "node").distinct())
    )
    replaced_buckets = hot_members.select("bucket").distinct()
    unchanged_members = skew_join(unresolved, replaced_buckets, ["bucket"], "left_anti")
    return store(
        unchanged_members.unionByName(
            _find_unresolved_members(rebucketed, roots).join(matcher.outlines, "node")
        )
    )


def _generate_sampled_candidates(
    members: DataFrame, matcher: PairMatcher, sample_size: int
) -> DataFrame:
    """Generate candidates between nodes outside a bucket's largest component and about ``sample_size`` of its nodes."""
    member = struct(*_MEMBER_COLUMNS)
    hash_fraction = pmod(xxhash64("node"), 1 << 40) / (1 << 40)
    outside_members = members.filter(~col("is_inside")).select(
        "bucket", member.alias("visitor")
    )
    sampled_members = members.filter(hash_fraction * col("size") < sample_size).select(
        "bucket", member.alias("host")
    )
    return _select_distinct_pairs(
        skew_join(
            outside_members,
            sampled_members,
            ["bucket"],
            "inner",
            _is_candidate(matcher),
        ),
        "visitor.node",
        "host.node",
    )


def _generate_cross_component_candidates(
    members: DataFrame, matcher: PairMatcher
) -> DataFrame:
    """Generate candidate pairs across components, with at most one ``is_inside`` node. Salt large buckets by tile."""
    n_tiles = ceil(col("size") / _TILE_SIZE)
    member = struct(*_MEMBER_COLUMNS)
    replicated_members = members.filter(~col("is_inside")).select(
        "bucket",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        member.alias("visitor"),
    )
    salted_members = members.select(
        "bucket", pmod(xxhash64("node"), n_tiles).alias("tile"), member.alias("host")
    )
    left, right = col("visitor"), col("host")
    candidates = replicated_members.join(salted_members, ["bucket", "tile"]).filter(
        (right.is_inside | (left.node < right.node)) & _is_candidate(matcher)
    )
    return _select_distinct_pairs(candidates, "visitor.node", "host.node")


def _is_candidate(matcher: PairMatcher) -> Column:
    left, right = col("visitor"), col("host")
    return (
        (left.party != right.party)
        & (left.probes & right.listed | left.listed & right.probes)
        & matcher.may_link(left.outline, right.outline)
    )


def _select_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ).distinct()
