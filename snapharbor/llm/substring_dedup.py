"""Remove repeated word sequences by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference and is partitioned into blocks, each with a suffix array. Text is parsed greedily
into *factors*: the longest word sequences that also start elsewhere in a block. A factor at least one window long is a
duplicate span. A greedy parse can split a duplicate in two, so windows that cross a factor boundary are also checked.

Parsing every document against every block would be quadratic, so blocks are keyed by minimizer: each passage is
assigned to the block for the minimum seed hash of its windows. No other block can contain a long factor for it, so one
parse is equivalent to parsing against all blocks. Passages with a unique seed are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from snapharbor.llm import arrays
from snapharbor.llm.batches import (
    KernelOutput,
    columns,
    keys,
    map_batches,
    nest,
    unnest,
)
from snapharbor.llm.corpus import DOC_KEY_SCHEMA, keyed_bytes, total
from snapharbor.llm.passages import (
    MAX_PASSAGES_PER_KEY,
    as_words,
    find_repeated_spans,
    with_spans,
)
from snapharbor.llm.sieve import make_duplicate_predicate, filter_by_hash
from snapharbor.llm.texts import split_on_whitespace

_SEED_WORDS = 8

# Approximate cap on windows per segment, so that long runs of the same seed are still split.
_SEGMENT_WINDOWS = 64


def remove_repeated_words(
    docs: DataFrame, window: int = 35, max_passages: int = MAX_PASSAGES_PER_KEY
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, including in the same text.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first, so no tie-breaking is needed and duplicate rows end up empty. Nothing is removed from null, empty or short
    texts.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets,
    and ``kept_text``: the remaining words joined by single spaces. ``max_passages`` limits memory use per task and does
    not affect the result.
    """
    schema = f"key long, {DOC_KEY_SCHEMA}, first int, n_windows int, n_seeds int"
    # A word and its space take at least two bytes, and the minimum of n seeds changes about twice every n windows.
    estimated_segments = total(docs, octet_length("text")) // max(
        window - _SEED_WORDS, 1
    )
    emit_segments = partial(_emit_minimizer_segments, window=window)
    candidates = filter_by_hash(
        keyed_bytes(docs),
        emit_segments,
        schema,
        estimated_segments,
        make_duplicate_predicate("n_seeds"),
    )
    spans = find_repeated_spans(
        docs, candidates, window, as_words, _find_long_factors, max_passages
    )

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start int, end int>>, kept_text binary"
    deduplicated = map_batches(with_spans(docs, spans), _remove_words, schema)
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


class ReferenceBlock:
    """A word-level suffix array over a block of passages. Passage ``i`` begins at position ``starts[i]``."""

    def __init__(self, passages: pa.Array):
        words = pc.split_pattern(passages, " ")
        word_counts = pc.list_value_length(words).to_numpy()
        self.starts = arrays.counts_to_offsets(word_counts + 1)
        size = self.starts[-1]
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        rank = np.arange(size, 2 * size)
        rank[arrays.concat_ranges(self.starts[:-1], word_counts)] = (
            words.flatten().dictionary_encode().indices.to_numpy()
        )

        # Two positions have equal ``_ranks[level]`` if and only if their next 2 ** level words match.
        self._ranks = []
        while True:
            rank_pairs = rank * 2 * size + np.roll(rank, -(1 << len(self._ranks)))
            self._ranks.append(rank.astype(np.int32))
            self._suffixes = np.argsort(rank_pairs)
            group_sizes = np.diff(arrays.run_offsets(rank_pairs[self._suffixes]))
            rank[self._suffixes] = arrays.parent_indices(group_sizes)
            if len(group_sizes) == size:
                break
        self._place = rank

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest match between each position and any other position."""
        neighbours = (
            self._suffixes.take(self._place[positions] + step, mode="wrap")
            for step in (-1, 1)
        )
        return np.maximum(
            *(self._common_length(positions, neighbour) for neighbour in neighbours)
        )

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        return length


def _emit_minimizer_segments(batch: pa.RecordBatch, window: int) -> KernelOutput:
    """Yield segments of consecutive windows that share a minimizer, with the number of seed positions selected."""
    words = split_on_whitespace(batch["text"])
    seed_length = min(_SEED_WORDS, window)
    seed_hashes = arrays.window_hashes(words.hashes(), seed_length)
    runs = arrays.minimizers(
        lambda chunk: seed_hashes[chunk], words.offsets, seed_length, window
    )
    first_window = runs.first - words.offsets[runs.row]
    key = seed_hashes[runs.anchor]
    segment_offsets = arrays.run_offsets(
        runs.row, key, first_window // _SEGMENT_WINDOWS
    )
    first_run = segment_offsets[:-1]
    n_windows = arrays.segment_sums(runs.stop - runs.first, segment_offsets)
    yield key[first_run], *keys(batch, runs.row[first_run]), first_window[
        first_run
    ], n_windows, np.diff(segment_offsets)


def _find_long_factors(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find matches of at least ``window`` words in a block. Each iteration parses one factor of every passage."""
    reference = ReferenceBlock(block["content"])
    (n_windows,) = columns(block, "n_windows")
    stops = reference.starts[:-1] + n_windows

    factors = []
    row = np.arange(len(block))
    start = reference.starts[:-1]
    while len(row):
        end = start + reference.longest_match(start)
        factors.append((row, start, end))
        next_start = np.maximum(end, start + 1)
        has_window = next_start < stops[row]
        row = row[has_window]
        start = next_start[has_window]
    row, start, end = map(np.concatenate, zip(*factors))

    first_crossing = np.maximum(start, end - window) + 1
    n_crossing = np.maximum(np.minimum(end, stops[row]) - first_crossing, 0)
    crossing_starts = arrays.concat_ranges(first_crossing, n_crossing)
    row = np.append(row, np.repeat(row, n_crossing))
    start = np.append(start, crossing_starts)
    end = np.append(end, crossing_starts + reference.longest_match(crossing_starts))

    is_long = end - start >= window
    passage_start = reference.starts[row[is_long]]
    return row[is_long], start[is_long] - passage_start, end[is_long] - passage_start


def _remove_words(batch: pa.RecordBatch) -> KernelOutput:
    words = split_on_whitespace(batch["text"])
    rows, starts, ends = arrays.merge_row_spans(*unnest(batch["spans"]))
    is_removed = arrays.span_mask(
        words.offsets[rows] + starts, words.offsets[rows] + ends, words.offsets[-1]
    )
    yield (
        batch["doc_id"],
        np.diff(words.offsets),
        arrays.segment_sums(is_removed, words.offsets),
        nest(rows, len(batch), start=starts, end=ends),
        words.joined(~is_removed).texts.to_arrow(),
    )
