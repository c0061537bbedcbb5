"""Remove repeated byte strings with a sparse suffix array, built by distributed prefix doubling with discarding.

See Dementiev, Kärkkäinen, Mehnert and Sanders, "Better External Memory Suffix Array Construction" (2008). One row per
byte would shuffle a hundred times the corpus size, so suffixes start only at *anchors*: content-defined positions that
are the same in every copy of a string. The text from one anchor to the end of the next is a *phrase*.

1. Each suffix is ranked by the hash of its first phrase.
2. Each suffix's rank is paired with the rank ``offset`` phrases later. Spark sorts and reranks the pairs, and the
   offset doubles. A suffix is discarded once its rank is unique, or once its tied prefix reaches the threshold and is
   therefore a duplicate.
3. Duplicates need not end at anchors. Every substring of threshold length has a *core* of whole phrases, identified by
   the ranks of two overlapping prefixes. If a core is tied but its substrings are not yet known to be duplicates, the
   suffixes that share it are compared on the surrounding bytes. This makes the span boundaries byte-exact.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, listagg, monotonically_increasing_id

from snapharbor.llm import arrays, batches
from snapharbor.llm.batches import (
    KernelOutput,
    columns,
    unpack_records,
    keys,
    map_batches,
    map_groups,
    nest,
    pack_records,
)
from snapharbor.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, keyed_bytes, store, total
from snapharbor.llm.passages import (
    MAX_PASSAGES_PER_KEY,
    as_bytes,
    find_repeated_spans,
    with_spans,
)
from snapharbor.llm.sieve import make_duplicate_predicate, filter_by_hash
from snapharbor.llm.texts import TextBuffer
from snapharbor.operators.keyed import skew_join

_ANCHOR_BYTES = 16

# Sentinel that cannot collide with a real rank: initial ranks are even and later ranks are non-negative.
_UNIQUE_RANK = -1

# Substrings that share a core and start within this many bytes are compared as one passage.
_SEGMENT_BYTES = 256

# Run-length encoded: one row covers ``repeats`` consecutive suffixes starting at ``phrase``, as in periodic text.
_SUFFIX_SCHEMA = f"{DOC_KEY_SCHEMA}, phrase int, repeats int, n_bytes int"

# Anchor record: (first window that selects it, position). Phrase record: (length, hash).
_ANCHOR, _PHRASE = "<i4,<i4", "<i4,<u8"

# Tied suffix record: (level, phrase, repeats, prefix length, rank).
_TIE_DTYPE = "i1,<i4,<i4,<i4,<i8"


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 200, max_passages: int = MAX_PASSAGES_PER_KEY
) -> DataFrame:
    """Remove every sequence of ``threshold`` UTF-8 bytes that also occurs elsewhere, including in the same text.

    Matches may overlap but never cross text boundaries. All occurrences are removed, including the first, so no
    tie-breaking is needed and duplicate rows end up empty. Nothing is removed from null, empty or short texts.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and
    ``kept_bytes``, which may contain partial UTF-8 characters. ``max_passages`` limits memory use per task and does not
    affect the result.
    """
    if threshold < 2 * _ANCHOR_BYTES:
        raise ValueError(f"the threshold must be at least {2 * _ANCHOR_BYTES} bytes")
    schema = f"{DOC_KEY_SCHEMA}, size int, anchors binary, phrases binary"
    parsed = store(
        map_batches(keyed_bytes(docs), _parse_phrases, schema, threshold=threshold)
    )

    estimated_phrases = (
        2 * total(parsed, "size") // (_anchor_window_size(threshold) - _ANCHOR_BYTES)
    )
    ranked = filter_by_hash(
        parsed.drop("anchors"),
        _initial_ranks,
        f"rank long, {_SUFFIX_SCHEMA}",
        estimated_phrases,
        make_duplicate_predicate("repeats"),
    )
    levels = [_group_suffixes_by_text(ranked, 0, threshold)]
    while not (pending := levels[-1].filter("goes_on")).isEmpty():
        pairs = map_batches(
            pending,
            _prefix_doubling_pairs,
            f"front long, back long, {_SUFFIX_SCHEMA}",
            threshold=threshold,
        )
        levels.append(_group_suffixes_by_text(_rerank(pairs), len(levels), threshold))

    ties = (
        reduce(DataFrame.union, levels)
        .groupBy(*DOC_KEY)
        .agg(listagg("ties").alias("ties"))
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, spans array<struct<start int, end int>>,"
        " cores array<struct<first int, n_windows int, key long, is_open boolean>>"
    )
    docs_with_ties = parsed.drop("phrases").join(ties, DOC_KEY).dropDuplicates(DOC_KEY)
    duplicates = store(
        map_batches(docs_with_ties, _find_duplicate_spans, schema, threshold=threshold)
    )

    cores = duplicates.select(*DOC_KEY, inline("cores"))
    boundary_cores = skew_join(
        cores, cores.filter("is_open").select("key").distinct(), ["key"], "left_semi"
    )
    boundary_spans = find_repeated_spans(
        docs, boundary_cores, threshold, as_bytes, _find_duplicate_strings, max_passages
    )
    spans = duplicates.select(*DOC_KEY, inline("spans")).unionByName(boundary_spans)

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start int, end int>>, kept_bytes binary"
    return map_batches(with_spans(docs, spans), _remove_bytes, schema)


def _rerank(pairs: DataFrame) -> DataFrame:
    """Keep suffixes whose rank pair occurs more than once and assign a new ``rank`` in pair sort order.

    Equal pairs are aggregated before the shuffle, so even a heavily skewed prefix adds only one row to the sort.
    """
    pair_cols = ["front", "back"]
    tied_pairs = (
        pairs.groupBy(*pair_cols).agg(F.sum("repeats").alias("n")).filter("n > 1")
    )
    ranks = tied_pairs.orderBy(*pair_cols).select(
        *pair_cols, monotonically_increasing_id().alias("rank")
    )
    return pairs.join(ranks, pair_cols).drop(*pair_cols)


def _group_suffixes_by_text(ranked: DataFrame, level: int, threshold: int) -> DataFrame:
    """Collect each text's tied suffixes in position order, so the next round can pair them locally."""
    schema = f"{DOC_KEY_SCHEMA}, ties binary, goes_on boolean, has_twin boolean"
    return store(
        map_groups(
            ranked,
            DOC_KEY,
            _collect_tied_ranks,
            schema,
            level=level,
            threshold=threshold,
        )
    )


def _anchor_window_size(threshold: int) -> int:
    """Return the minimizer window size in bytes, such that a duplicate's first and last windows never share an anchor."""
    return (threshold + _ANCHOR_BYTES - 1) // 2


def _parse_phrases(batch: pa.RecordBatch, threshold: int) -> KernelOutput:
    """Yield each text's anchors, the first window that selects each one, and the hashed phrases between them."""
    texts = TextBuffer.of(batch["text"])

    def hash_anchors(chunk: slice) -> np.ndarray:
        return arrays.mix_hash64(texts.blocks[chunk] * 31 + texts.blocks[8:][chunk])

    row, first_window, _, anchor_pos = arrays.minimizers(
        hash_anchors, texts.offsets, _ANCHOR_BYTES, _anchor_window_size(threshold)
    )
    start_anchors = np.flatnonzero(row[1:] == row[:-1])
    start = anchor_pos[start_anchors]
    end = anchor_pos[start_anchors + 1] + _ANCHOR_BYTES
    yield (
        batch["doc"],
        batch["tag"],
        np.diff(texts.offsets),
        pack_records(
            row,
            len(batch),
            _ANCHOR,
            first_window - texts.offsets[row],
            anchor_pos - texts.offsets[row],
        ),
        pack_records(
            row[start_anchors],
            len(batch),
            _PHRASE,
            end - start,
            texts.hashes(start, end) << 1,
        ),
    )


def _initial_ranks(batch: pa.RecordBatch) -> KernelOutput:
    row, n_bytes, phrase_hash = unpack_records(batch["phrases"], _PHRASE)
    yield _build_suffix_rows(
        batch, row, arrays.concat_ranges(0, np.bincount(row)), n_bytes, phrase_hash
    )


def _prefix_doubling_pairs(batch: pa.RecordBatch, threshold: int) -> KernelOutput:
    """Yield the rank pairs for the next doubling round.

    Rows with the same id and text share one list of ties, so their pairs are emitted twice.
    """
    for doc_batch in (batch, batch.filter(batch["has_twin"])):
        yield _build_suffix_rows(
            doc_batch, *_extend_tied_prefixes(doc_batch["ties"], threshold)
        )


def _extend_tied_prefixes(ties: pa.Array, threshold: int) -> tuple[np.ndarray, ...]:
    """Pair each tied prefix shorter than ``threshold`` with the prefix that follows it.

    Prefixes without a tied successor are dropped, because they would be unique once extended.
    """
    row, level, phrase, n_bytes, rank = _suffixes(ties)
    position = (row << 32) + phrase
    next_position = position + (1 << level)
    successor = np.searchsorted(position, next_position, "right") - 1
    left = np.flatnonzero(
        (position[successor] == next_position) & (n_bytes < threshold)
    )
    right = successor[left]
    return (
        row[left],
        phrase[left],
        n_bytes[left] + n_bytes[right] - _ANCHOR_BYTES,
        rank[left],
        rank[right],
    )


def _suffixes(ties: pa.Array) -> tuple[np.ndarray, ...]:
    """Expand run-length encoded ties into the row, level, phrase, prefix length and rank of each suffix."""
    row, level, phrase, repeats, n_bytes, rank = unpack_records(ties, _TIE_DTYPE)
    record_idx = arrays.parent_indices(repeats)
    return (
        row[record_idx],
        level[record_idx],
        arrays.concat_ranges(phrase, repeats),
        n_bytes[record_idx],
        rank[record_idx],
    )


def _build_suffix_rows(
    batch: pa.RecordBatch, row: np.ndarray, phrase: np.ndarray, *fields: np.ndarray
) -> tuple:
    """Build the rank and ``_SUFFIX_SCHEMA`` columns. ``fields`` holds each suffix's prefix length, then its ranks."""
    n_bytes, *ranks = fields
    run_offsets = arrays.run_offsets(row, phrase - np.arange(len(phrase)), *fields)
    run_starts = run_offsets[:-1]
    return (
        *(rank[run_starts] for rank in ranks),
        *keys(batch, row[run_starts]),
        phrase[run_starts],
        np.diff(run_offsets),
        n_bytes[run_starts],
    )


def _collect_tied_ranks(
    batch: pa.RecordBatch, level: int, threshold: int
) -> KernelOutput:
    phrase, repeats, n_bytes, rank = columns(
        batch, "phrase", "repeats", "n_bytes", "rank"
    )
    doc_offsets = arrays.run_offsets(*columns(batch, *DOC_KEY))
    row = arrays.parent_indices(np.diff(doc_offsets))
    _, unique_idx = np.unique((row << 32) + phrase, return_index=True)
    fields = np.full(len(row), level), phrase, repeats, n_bytes, rank
    ties = pack_records(
        row[unique_idx],
        len(doc_offsets) - 1,
        _TIE_DTYPE,
        *(values[unique_idx] for values in fields),
    )
    can_extend = (
        np.bincount(_extend_tied_prefixes(ties, threshold)[0], minlength=len(ties)) > 0
    )
    yield *keys(batch, doc_offsets[:-1]), ties, can_extend, np.bincount(
        row[unique_idx]
    ) < np.diff(doc_offsets)


def _find_duplicate_spans(batch: pa.RecordBatch, threshold: int) -> KernelOutput:
    """Yield each text's duplicate spans confirmed by rank, and its candidate segments of substrings with a tied core."""
    anchor_row, first_window, anchor_pos = unpack_records(batch["anchors"], _ANCHOR)
    row, level, phrase, n_bytes, rank = _suffixes(batch["ties"])
    anchor = np.searchsorted(anchor_row, np.arange(len(batch)))[row] + phrase
    is_duplicate = n_bytes >= threshold
    start = anchor_pos[anchor[is_duplicate]]
    span_row, start, end = arrays.merge_row_spans(
        row[is_duplicate], start, start + n_bytes[is_duplicate]
    )

    # Positions encode the row index in their high bits. A segment ends where its first or last anchor changes.
    row_base = np.arange(len(batch) + 1) << 32
    anchor_changes = (anchor_row << 32) + first_window
    last_window_offset = threshold - _anchor_window_size(threshold)
    bounds = np.unique(
        np.concatenate([anchor_changes, anchor_changes - last_window_offset, row_base])
    )
    n_substrings = batch["size"].to_numpy() - threshold + 1
    core_row, _, first, stop = arrays.split_spans_at_bounds(
        bounds, row_base[:-1], row_base[:-1] + n_substrings
    )
    first_anchor, last_anchor = (
        np.searchsorted(anchor_changes, first + shift, "right") - 1
        for shift in (0, last_window_offset)
    )
    key, is_tied = _compute_core_keys(
        first_anchor, last_anchor, level, anchor, rank, len(anchor_pos)
    )

    span_start, span_end = (
        np.append(-1, row_base[span_row] + endpoint) for endpoint in (start, end)
    )
    is_unresolved = (
        span_end[np.searchsorted(span_start, first, "right") - 1] < stop + threshold - 1
    )

    key_order = np.flatnonzero(is_tied)[np.argsort(key[is_tied], kind="stable")]
    group_offsets = arrays.run_offsets(
        key[key_order], first[key_order] // _SEGMENT_BYTES
    )
    text_order = np.argsort(key_order[group_offsets[:-1]])
    first_segment = key_order[group_offsets[:-1]][text_order]
    last_segment = key_order[group_offsets[1:] - 1][text_order]
    cores = nest(
        core_row[first_segment],
        len(batch),
        first=first[first_segment] - row_base[core_row[first_segment]],
        n_windows=stop[last_segment] - first[first_segment],
        key=key[first_segment],
        is_open=arrays.segment_sums(is_unresolved[key_order], group_offsets)[text_order]
        > 0,
    )
    yield batch["doc"], batch["tag"], nest(
        span_row, len(batch), start=start, end=end
    ), cores


def _compute_core_keys(
    first_anchor: np.ndarray,
    last_anchor: np.ndarray,
    level: np.ndarray,
    anchor: np.ndarray,
    rank: np.ndarray,
    n_anchors: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash key for each core, built from the ranks at its two ends, and whether both ranks are tied."""
    n_phrases = last_anchor - first_anchor
    core_level = np.log2(n_phrases).astype(np.int64)
    ranks = np.full(
        (max(level.max(), core_level.max(initial=0)) + 1, n_anchors), _UNIQUE_RANK
    )
    ranks[level, anchor] = rank
    front_rank = ranks[core_level, first_anchor]
    back_rank = ranks[core_level, last_anchor - (1 << core_level)]
    key = arrays.mix_hash64(
        arrays.mix_hash64(arrays.mix_hash64(front_rank) + back_rank.view(np.uint64))
        + n_phrases.view(np.uint64)
    )
    return key, (front_rank != _UNIQUE_RANK) & (back_rank != _UNIQUE_RANK)


def _find_duplicate_strings(
    block: pa.RecordBatch, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate substrings that share a core within a block. Hash matches are verified byte for byte."""
    texts = TextBuffer.of(block["content"])
    key, n_windows = columns(block, "key", "n_windows")
    row = arrays.parent_indices(n_windows)
    start = arrays.concat_ranges(0, n_windows)
    hashes = np.concatenate(
        [_string_hashes(chunk, threshold) for chunk in batches.small_batches([block])]
    )
    _, group, group_sizes = np.unique(
        hashes + key[row].view(np.uint64), return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group] > 1)
    candidates = candidates[np.argsort(group[candidates])]

    is_duplicate = np.zeros(len(row), bool)
    substrings = np.lib.stride_tricks.sliding_window_view(texts.data, threshold)
    group_offsets = arrays.run_offsets(group[candidates])
    for chunk in np.split(
        candidates,
        group_offsets[
            np.searchsorted(group_offsets, np.arange(0, len(candidates), 1 << 14))
        ],
    )[1:]:
        records = np.hstack(
            [
                key[row[chunk], None].view(np.uint8),
                substrings[texts.offsets[row[chunk]] + start[chunk]],
            ]
        )
        column = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(records.shape[1]), len(chunk), [None, pa.py_buffer(records)]
        )
        codes = pc.dictionary_encode(column).indices.to_numpy()
        is_duplicate[chunk] = np.bincount(codes)[codes] > 1
    return row[is_duplicate], start[is_duplicate], start[is_duplicate] + threshold


def _string_hashes(passages: pa.RecordBatch, threshold: int) -> np.ndarray:
    """Compute a rolling hash of each ``threshold``-byte substring by summing the hashes of its eight-byte blocks."""
    texts = TextBuffer.of(passages["content"])
    starts = arrays.concat_ranges(texts.offsets[:-1], *columns(passages, "n_windows"))
    prefix_sums = np.zeros(len(texts.blocks) + 1, np.uint64)
    np.cumsum(arrays.mix_hash64(texts.blocks), out=prefix_sums[1:])
    return prefix_sums[starts + threshold - 7] - prefix_sums[starts]


def _remove_bytes(batch: pa.RecordBatch) -> KernelOutput:
    texts = TextBuffer.of(batch["text"])
    rows, starts, ends = arrays.merge_row_spans(*batches.unnest(batch["spans"]))
    is_removed = arrays.span_mask(
        texts.offsets[rows] + starts, texts.offsets[rows] + ends, len(texts.data)
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = arrays.segment_sums(
        ends - starts, np.searchsorted(rows, np.arange(len(batch) + 1))
    )
    deduplicated = TextBuffer(
        texts.data[~is_removed], arrays.counts_to_offsets(n_bytes - n_removed)
    )
    yield batch["doc_id"], n_bytes, n_removed, nest(
        rows, len(batch), start=starts, end=ends
    ), deduplicated.to_arrow()
