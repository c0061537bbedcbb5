"""Exact Jaccard self-join of word shingles by partitioning the token universe (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the shingles into a fixed number of segments. Two
similar sets differ in at most ``d`` shingles, so each set allocates ``d + 1`` *probe steps* across its segments. The
first step on a segment finds sets with an identical segment, and the second finds sets whose segment differs by one
shingle. By the pigeonhole principle, this finds every similar set. Steps are allocated to the shortest posting lists,
and candidate pairs are verified against their full sets.

Most sets have ``d + 1`` unique segments, so they produce no candidates and can be pruned. The one-deletion
neighbourhoods, which would be as large as the corpus, are built only for the remaining sets.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    struct,
    when,
)

from snapharbor.llm import arrays
from snapharbor.llm.batches import KernelOutput, columns, map_batches, map_groups
from snapharbor.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    keyed_bytes,
    keyed_rows,
    store,
    total,
)
from snapharbor.llm.linking import (
    MAX_NODE_RANK,
    PAIR_COLUMNS,
    PairMatcher,
    find_matching_pairs,
    find_cluster_roots,
    generate_node_id,
)
from snapharbor.llm.sieve import has_company, filter_by_hash
from snapharbor.llm.texts import TextBuffer, split_on_whitespace
from snapharbor.operators.keyed import skew_join

_BAND_RATIO = 1.5

# Use more segments than probe steps so that empty and frequent segments can be skipped.
_SEGMENTS_PER_STEP = 1.15

_BITMAP_WORDS = 16

_SET_KEY = ["set_hash", "set_check"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity (``percent``) and words per shingle (``shingle_words``) for matching texts."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def steps(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the probe step count: the largest symmetric difference of matching sets of these sizes, plus one."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent) + 1

    def steps_for_any_partner(self, size: np.ndarray) -> np.ndarray:
        return self.steps(size, size * 100 // self.percent)

    def band_tops(self) -> np.ndarray:
        """Return each size band's upper bound. A set's smaller matches are in its own band or the previous one."""
        upper_bounds = [0, 1]
        ratio = max(_BAND_RATIO, 100 / self.percent)
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)


class SimilarityJoinResult(NamedTuple):
    """``membership`` maps each ``doc_id`` to its shingle set's ``class_id``. ``links`` pairs up similar classes."""

    membership: DataFrame
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.
    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle becomes a single
    shingle. Null or blank texts have no shingles and never match. Repeated rows count as duplicates of each other.
    """
    is_empty = col("n_shingles") == 0
    return _assign_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        when(is_empty, col("doc_id"))
        .otherwise(col("component_id"))
        .alias("component_id"),
        when(is_empty, 1).otherwise(col("component_size")).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``near_duplicate_groups``. Null ids sort as 0.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = _assign_components(docs, similarity)
    retained_keys = store(
        clustered.filter(
            (col("n_shingles") == 0) | (struct(*DOC_KEY) == col("keeper"))
        ).select(*DOC_KEY)
    )
    return (
        keyed_rows(docs)
        .join(retained_keys.hint("merge"), DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def find_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Group texts with identical shingle sets into classes and find all pairs of similar classes.

    Each pair has ``class_id``, ``other_class_id``, ``n_shared`` and ``n_union``. A class is identified by its smallest
    document id, and texts without shingles have no class. See ``near_duplicate_groups`` for the matching rules. Prefer
    that function when a cluster may contain many distinct texts, because this one returns every matching pair.
    """
    profiles, sets = _distinct_sets(docs, similarity)
    pairs = find_matching_pairs(*_generate_candidates(docs, sets, similarity))
    for side in PAIR_COLUMNS:
        pairs = pairs.join(
            sets.select(col("node").alias(side), col("class_id").alias(f"{side}_id")),
            side,
        )
    id_columns = least("low_id", "high_id").alias("class_id"), greatest(
        "low_id", "high_id"
    ).alias("other_class_id")
    membership = profiles.join(
        sets.select(*_SET_KEY, "class_id"), _SET_KEY, "left"
    ).select("doc_id", "class_id")
    return SimilarityJoinResult(
        membership, pairs.select(*id_columns, "n_shared", "n_union")
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles, sets = _distinct_sets(docs, similarity)
    roots = find_cluster_roots(*_generate_candidates(docs, sets, similarity))
    sets_with_root = sets.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = sets_with_root.groupBy("root").agg(
        F.min("class_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.min("first").alias("keeper"),
    )
    return profiles.join(
        skew_join(sets_with_root.select(*_SET_KEY, "root"), components, ["root"]),
        _SET_KEY,
        "left",
    )


def _distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set profile, and the distinct sets with a node id and an ``is_free`` (prunable) flag."""
    count_columns = ["n_shingles", "own_slack", "lower_slack"]
    schema = ", ".join(
        [
            DOC_KEY_SCHEMA,
            *(f"{name} long" for name in ("doc_id", *_SET_KEY, *count_columns)),
        ]
    )
    texts = keyed_bytes(docs, col("doc_id").cast("long"))
    profiles = store(map_batches(texts, _profile_sets, schema, similarity=similarity))

    # ``owner`` is the set hash, which is always even, with the low bit set for segments in the band below its own.
    signature_kernel = partial(_emit_segment_signatures, similarity=similarity)
    n_segments = total(profiles, "n_shingles")
    shared_segments = filter_by_hash(
        texts.select("text"),
        signature_kernel,
        "signature long, owner long",
        n_segments,
        has_company,
        distinct=True,
    )
    is_lower_band = col("owner").bitwiseAND(1) == 1
    shared_counts = shared_segments.groupBy(
        col("owner").bitwiseAND(-2).alias("set_hash")
    ).agg(
        count_if(~is_lower_band).alias("own_shared"),
        count_if(is_lower_band).alias("lower_shared"),
    )

    distinct_sets = (
        profiles.filter("n_shingles > 0")
        .groupBy(*_SET_KEY, *count_columns)
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min(struct(*DOC_KEY)).alias("first"),
            count("*").alias("copies"),
        )
    )
    sets = distinct_sets.join(shared_counts, "set_hash", "left").fillna(
        0, ["own_shared", "lower_shared"]
    )
    is_prunable = expr(
        "own_shared <= own_slack AND lower_shared <= lower_slack AS is_free"
    )
    # Sets that share more of their segments are closer to the centre of their cluster.
    outlier_score = expr(
        "1 - least(greatest(own_shared - own_slack, 0) / n_shingles, 1)"
    )
    node = generate_node_id(outlier_score * MAX_NODE_RANK).alias("node")
    return profiles, store(
        sets.select(*_SET_KEY, "class_id", "first", "copies", is_prunable, node)
    )


def _generate_candidates(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, PairMatcher]:
    """Index the unpruned sets and allocate their probe steps. Return the bucket members and a pair matcher."""
    texts = (
        keyed_bytes(docs)
        .join(sets.filter("NOT is_free").select("first.*", "node"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    schema = "node long, shingles binary, size long, bitmap array<long>"
    shingled = store(map_batches(texts, _emit_shingles, schema, similarity=similarity))

    schema = "signature long, node long, is_own boolean, spare int, segment int, is_whole boolean, is_empty boolean"
    index_kernel = partial(_emit_index_entries, similarity=similarity)
    entries = store(
        filter_by_hash(
            shingled.select("node", "shingles"),
            index_kernel,
            schema,
            2 * total(shingled, "size"),
            _can_form_pair,
        )
    )
    posting_counts = entries.groupBy("signature").agg(
        count_if(expr("is_own AND is_whole")).alias("n_whole"),
        count_if(expr("is_own AND NOT is_whole")).alias("n_deleted"),
    )
    hits = skew_join(entries, posting_counts, ["signature"], "inner")
    schema = "bucket long, node long, probes boolean, listed boolean"
    bucket_members = store(
        map_groups(hits, ["node", "is_own"], _select_probe_buckets, schema)
    )

    sketches = shingled.select("node", struct("size", "bitmap").alias("outline"))
    prefilter = partial(_may_match, similarity.percent)
    verify = partial(_verify, shingled, similarity.percent)
    return bucket_members, PairMatcher(sketches, prefilter, verify)


def _may_match(percent: int, one: Column, other: Column) -> Column:
    """Check whether a pair can reach the similarity threshold, using only set sizes and bitmaps.

    Each shingle flips one bit of its set's bitmap, so the Hamming distance is a lower bound on the size of the
    symmetric difference.
    """
    hamming_distance = reduce(
        add,
        (
            bit_count(one.bitmap[i].bitwiseXOR(other.bitmap[i]))
            for i in range(_BITMAP_WORDS)
        ),
    )
    return greatest(hamming_distance, F.abs(one.size - other.size)) * (
        100 + percent
    ) <= (one.size + other.size) * (100 - percent)


def _verify(shingled: DataFrame, percent: int, candidates: DataFrame) -> DataFrame:
    for side in PAIR_COLUMNS:
        candidates = candidates.join(
            shingled.select("node", "shingles").toDF(side, f"{side}_set"), side
        )
    overlaps = map_batches(
        candidates, _count_overlaps, "low long, high long, n_shared long, n_union long"
    )
    return overlaps.filter(100 * col("n_shared") >= percent * col("n_union"))


class _Segments(NamedTuple):
    """The sets in ``rows``, each partitioned into ``counts`` segments. ``slots`` maps each shingle to its segment."""

    rows: np.ndarray
    counts: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    slots: np.ndarray


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_on_whitespace(texts, lower_ascii=True)
    n_words = np.diff(words.offsets)
    padded_starts = arrays.counts_to_offsets(n_words + width)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[arrays.concat_ranges(padded_starts[:-1], n_words)] = words.hashes()

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(padded_starts[:-1], counts)
    ]
    offsets = arrays.counts_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_indices = arrays.run_offsets(arrays.parent_indices(counts), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _assign_size_bands(
    sizes: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bound of each set's own band and of the previous band (0 if it cannot contain a match)."""
    upper_bounds = similarity.band_tops()
    band = np.searchsorted(upper_bounds, sizes)
    prev_bounds = upper_bounds[np.maximum(band - 1, 0)]
    return upper_bounds[band], np.where(
        100 * prev_bounds >= similarity.percent * sizes, prev_bounds, 0
    )


def _split_into_segments(
    shingles: np.ndarray,
    offsets: np.ndarray,
    upper_bounds: np.ndarray,
    similarity: SimilarityConfig,
) -> _Segments:
    """Partition each set into segments for the size band given by ``upper_bounds``.

    Signatures are sums of hashes, so a shingle can be deleted by subtracting its hash.
    """
    rows = np.flatnonzero(upper_bounds)
    sizes = np.diff(offsets)[rows]
    upper_bounds = upper_bounds[rows]
    counts = np.ceil(
        similarity.steps_for_any_partner(upper_bounds) * _SEGMENTS_PER_STEP
    ).astype(np.int64)
    slot_offsets = arrays.counts_to_offsets(counts)
    shingles = shingles[arrays.concat_ranges(offsets[rows], sizes)]
    slots = (
        (shingles >> 33).view(np.int64) * np.repeat(counts, sizes) >> 31
    ) + np.repeat(slot_offsets[:-1], sizes)
    segment_sizes = np.bincount(slots, minlength=slot_offsets[-1])
    signatures = arrays.mix_hash64(
        arrays.concat_ranges(upper_bounds << 31, counts)
    ) + arrays.segment_sums(shingles, arrays.counts_to_offsets(segment_sizes))
    return _Segments(rows, counts, signatures, segment_sizes, shingles, slots)


def _hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.segment_sums(shingles, offsets) << 1


def _profile_sets(batch: pa.RecordBatch, similarity: SimilarityConfig) -> KernelOutput:
    """Emit each document's set key, set size, and slack in its own and the previous band.

    Slack is the number of non-empty segments a set can share while keeping one unique segment per probe step.
    """
    shingles, offsets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    own_bounds, prev_bounds = _assign_size_bands(sizes, similarity)
    slacks = -similarity.steps_for_any_partner(sizes), -np.where(
        prev_bounds, similarity.steps(sizes, prev_bounds), 0
    )
    for slack, upper_bounds in zip(slacks, (own_bounds, prev_bounds)):
        segments = _split_into_segments(shingles, offsets, upper_bounds, similarity)
        slack[segments.rows] += arrays.segment_sums(
            segments.sizes > 0, arrays.counts_to_offsets(segments.counts)
        )
    set_key = _hash_sets(shingles, offsets), arrays.segment_sums(
        arrays.mix_hash64(shingles), offsets
    )
    yield batch["doc"], batch["tag"], batch["doc_id"], *set_key, sizes, *slacks


def _emit_segment_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> KernelOutput:
    shingles, offsets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    set_hashes = _hash_sets(shingles, offsets)
    for is_lower_band, upper_bounds in enumerate(
        _assign_size_bands(np.diff(offsets), similarity)
    ):
        segments = _split_into_segments(shingles, offsets, upper_bounds, similarity)
        yield segments.signatures[segments.sizes > 0], np.repeat(
            set_hashes[segments.rows] + is_lower_band, segments.counts
        )[segments.sizes > 0]


def _emit_shingles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> KernelOutput:
    shingles, offsets = _build_shingle_sets(batch["text"], similarity.shingle_words)
    bitmaps = np.zeros((len(batch), _BITMAP_WORDS), np.int64)
    signed = shingles.view(np.int64)
    np.bitwise_xor.at(
        bitmaps,
        (arrays.parent_indices(np.diff(offsets)), (signed >> 6) % _BITMAP_WORDS),
        1 << (signed & 63),
    )
    bitmap_column = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1) * _BITMAP_WORDS, bitmaps.ravel()
    )
    yield batch["node"], TextBuffer(
        shingles.view(np.uint8), 8 * offsets
    ).to_arrow(), np.diff(offsets), bitmap_column


def _unpack_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = TextBuffer.of(column)
    return packed.data.view(np.uint64), packed.offsets // 8


def _count_overlaps(batch: pa.RecordBatch) -> KernelOutput:
    (low, low_offsets), (high, high_offsets) = (
        _unpack_shingles(batch[f"{side}_set"]) for side in PAIR_COLUMNS
    )
    pairs = zip(np.split(low, low_offsets[1:-1]), np.split(high, high_offsets[1:-1]))
    n_shared = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
    )
    yield batch["low"], batch["high"], n_shared, np.diff(low_offsets) + np.diff(
        high_offsets
    ) - n_shared


def _emit_index_entries(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> KernelOutput:
    """Emit index entries for each whole segment and its one-deletion variants. The larger set of a pair probes."""
    shingles, offsets = _unpack_shingles(batch["shingles"])
    sizes = np.diff(offsets)
    for is_own, upper_bounds in zip(
        (True, False), _assign_size_bands(sizes, similarity)
    ):
        segments = _split_into_segments(shingles, offsets, upper_bounds, similarity)
        spare_steps = (
            2 * segments.counts
            - similarity.steps(sizes, np.minimum(sizes, upper_bounds))[segments.rows]
        )
        set_columns = (
            batch["node"].to_numpy()[segments.rows],
            np.full(len(segments.rows), is_own),
            spare_steps,
        )
        segment_columns = *(
            np.repeat(column, segments.counts) for column in set_columns
        ), arrays.concat_ranges(0, segments.counts)
        yield segments.signatures, *segment_columns, np.ones(
            len(segments.sizes), bool
        ), segments.sizes == 0
        deletions = segments.signatures[segments.slots] - segments.shingles
        is_empty = segments.sizes[segments.slots] == 1
        yield deletions, *(
            column[segments.slots] for column in segment_columns
        ), np.zeros(len(deletions), bool), is_empty


def _can_form_pair(entries: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Check that each signature is shared and has at least one whole-segment entry and one own-band entry."""
    return has_company(entries, runs) & np.all(
        [arrays.segment_sums(entries[name], runs) for name in ("is_whole", "is_own")], 0
    )


def _select_probe_buckets(hits: pa.RecordBatch) -> KernelOutput:
    """Skip each set's ``spare`` most expensive probe steps and emit the buckets that the remaining steps probe.

    A step's cost is the number of candidate sets it finds. Steps with no candidates have no row in ``hits`` and are
    always selected. Whole segments are bucketed by signature, and one-deletion variants by its bitwise complement.
    """
    signature, node, is_own, spare_steps, segment = columns(
        hits, "signature", "node", "is_own", "spare", "segment"
    )
    is_whole, is_empty, n_whole, n_deleted = columns(
        hits, "is_whole", "is_empty", "n_whole", "n_deleted"
    )
    group = arrays.parent_indices(np.diff(arrays.run_offsets(node, is_own)))
    _, first_rows, slot = np.unique(
        (group << 32) + segment, return_index=True, return_inverse=True
    )

    n_exact = np.where(is_whole, n_whole - is_own, 0)
    n_one_edit = np.where(is_whole, n_deleted, n_whole)
    # A shared empty segment is no evidence of overlap, so penalize these steps to select them only as a last resort.
    weight = np.where(is_empty, 2.0**40, 1.0)
    exact_cost = np.bincount(slot, n_exact * weight)
    costs = np.concatenate(
        [exact_cost, np.maximum(exact_cost, np.bincount(slot, n_one_edit * weight))]
    )
    step_row = np.tile(first_rows, 2)
    by_cost_desc = np.lexsort((costs, group[step_row]))[::-1]
    rank = arrays.concat_ranges(
        0, np.diff(arrays.run_offsets(group[step_row[by_cost_desc]]))
    )
    selected_steps = by_cost_desc[rank >= spare_steps[step_row[by_cost_desc]]]
    n_steps = np.bincount(selected_steps % len(first_rows), minlength=len(first_rows))[
        slot
    ]

    exact_bucket = np.where(is_whole, signature, ~signature)
    one_edit_bucket = np.where(is_whole, ~signature, signature)
    is_probe = (n_steps >= 1) & (n_exact > 0)
    should_emit = is_probe | is_own
    yield exact_bucket[should_emit], node[should_emit], is_probe[should_emit], is_own[
        should_emit
    ]
    is_probe = (n_steps == 2) & (n_one_edit > 0)
    yield one_edit_bucket[is_probe], node[is_probe], is_probe[is_probe], ~is_probe[
        is_probe
    ]
