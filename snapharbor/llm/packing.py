"""Pack document chunks into training sequences using non-negative least squares (Krell et al., 2021).

The packing plan depends only on the histogram of chunk lengths, so planning cost is independent of corpus size:

1. Enumerate the patterns of up to three lengths that fill a sequence exactly.
2. Fit a repeat count for each pattern so that their combined length counts match the histogram.
3. Round the repeat counts down and pack the remaining chunks with best-fit decreasing.

Spark then numbers the chunks within each length and range-joins them to their slots on that number.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from snapharbor.llm import arrays
from snapharbor.llm.corpus import store
from snapharbor.operators.running import with_position

# The number of patterns grows as roughly max_tokens ** 2 / 12.
MAX_SEQUENCE_TOKENS = 8192

_MAX_SWEEPS, _STEPS_PER_SWEEP = 200, 50
_TOLERANCE = 0.01

_SLOT_COLUMNS = (
    "slot_length",
    "first_number",
    "stop_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``contents`` lists each one's chunks as ``(length, count)`` pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def pack_pieces(chunks: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in a contiguous sequence of at most ``max_tokens``.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``; any other length raises
    ``ValueError``. Input columns are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Chunks of
    equal length are assigned slots in ``doc_id``, ``piece`` order, and duplicate rows each get their own slot. Slot
    assignment uses only the three required columns, so large columns such as the token ids are shuffled only once.
    """
    if not 0 < max_tokens <= MAX_SEQUENCE_TOKENS:
        raise ValueError(f"a sequence holds from 1 to {MAX_SEQUENCE_TOKENS} tokens")
    row_structs = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows = store(row_structs.withColumn("row_no", monotonically_increasing_id()))
    length = when(
        col("row.length").between(1, max_tokens), col("row.length")
    ).otherwise(0)
    chunk_lengths = rows.select(
        "row_no", "row.doc_id", "row.piece", length.alias("length")
    )

    histogram = np.zeros(max_tokens + 1, np.int64)
    for chunk_length, count in chunk_lengths.groupBy("length").count().collect():
        histogram[chunk_length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {max_tokens}")

    # Safe to broadcast: the plan has only a few slots per length, regardless of the number of chunks.
    slots = broadcast(
        chunks.sparkSession.createDataFrame(_build_slot_table(plan_layouts(histogram)))
    )
    numbered = with_position(
        chunk_lengths, "number", ["length"], ["doc_id", "piece", "row_no"]
    )
    joined = numbered.join(
        slots,
        expr(
            "length = slot_length AND number >= first_number AND number < stop_number"
        ),
    )
    assignments = joined.selectExpr(
        "row_no",
        "first_sequence + (number - first_number) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )
    return rows.join(assignments.hint("shuffle_hash"), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, with ``doc_ids`` and ``offsets`` for building attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    sequences = grouped.withColumn(
        "ids", aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def plan_layouts(histogram: np.ndarray) -> list[SequenceLayout]:
    """Plan layouts holding exactly ``histogram[length]`` chunks of each length. The last index is the capacity."""
    patterns = find_exact_patterns(histogram)
    repeats = (fit_repeats(patterns, histogram) + _TOLERANCE).astype(np.int64)
    remaining, layouts = histogram.tolist(), []
    # Long chunks fit the fewest patterns, so their patterns take priority when the fit over-allocates a length.
    for idx in np.flatnonzero(repeats)[::-1]:
        contents = Counter(length for length in patterns[idx].tolist() if length)
        n_sequences = min(
            int(repeats[idx]),
            *(remaining[length] // count for length, count in contents.items()),
        )
        if n_sequences:
            layouts.append(SequenceLayout(n_sequences, tuple(contents.items())))
            for length, count in contents.items():
                remaining[length] -= n_sequences * count
    return layouts + best_fit_decreasing(remaining)


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the descending triples of observed lengths that fill a sequence exactly.

    Rows are sorted by their first length. A length of 0 means no chunk.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    longest = np.flatnonzero(histogram)
    min_second = (capacity - longest + 1) // 2
    counts = np.maximum(np.minimum(longest, capacity - longest) - min_second + 1, 0)
    first = np.repeat(longest, counts)
    second = arrays.concat_ranges(min_second, counts)
    patterns = np.column_stack([first, second, capacity - first - second])
    return patterns[is_present[patterns].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the squared error between the lengths used and ``histogram``.

    Uses an active-set method: for each longest length, a sweep adds the pattern that reduces the error fastest, then
    refits the active set. The solution stays sparse, so little is lost to rounding.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    group_offsets = arrays.run_offsets(patterns[:, 0])
    active = np.flatnonzero(patterns[:, 2] == 0)
    for _ in range(_MAX_SWEEPS):
        repeats[active] = _projected_gradient_descent(
            patterns[active], repeats[active], histogram
        )
        gain = sum(
            _compute_residuals(patterns[active], repeats[active], histogram)[patterns.T]
        )
        if max(gain.max(), -gain[repeats > 0].min(initial=0)) < _TOLERANCE:
            break
        is_best = gain == np.repeat(
            np.maximum.reduceat(gain, group_offsets[:-1]), np.diff(group_offsets)
        )
        best = np.flatnonzero(is_best & (gain > 0))
        active = np.union1d(
            np.flatnonzero(repeats), best[arrays.run_offsets(patterns[best, 0])[:-1]]
        )
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Pack each chunk, longest first, into the fullest sequence it fits. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    groups = [(capacity, sum(histogram), ())]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_tokens, repeats, contents = groups.pop(bisect_left(groups, (length,)))
            count = min(free_tokens // length, remaining)
            n_filled = min(repeats, remaining // count)
            insort(
                groups,
                (free_tokens - count * length, n_filled, (*contents, (length, count))),
            )
            if n_filled < repeats:
                insort(groups, (free_tokens, repeats - n_filled, contents))
            remaining -= n_filled * count
    return [
        SequenceLayout(repeats, contents) for _, repeats, contents in groups if contents
    ]


def _compute_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the number of unassigned chunks per length, negative where ``repeats`` over-allocates a length."""
    residuals = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
    )
    residuals[0] = 0
    return residuals


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum. A pattern's step shrinks as more patterns share its lengths."""
    overlap = -sum(
        _compute_residuals(patterns, np.ones(len(patterns)), np.zeros_like(histogram))[
            patterns.T
        ]
    )
    lookahead = repeats
    for step in range(_STEPS_PER_SWEEP):
        updated = np.maximum(
            lookahead
            + sum(_compute_residuals(patterns, lookahead, histogram)[patterns.T])
            / overlap,
            0,
        )
        lookahead = updated + (updated - repeats) * step / (step + 3)
        repeats = updated
    return repeats


def _build_slot_table(layouts: list[SequenceLayout]) -> pa.Table:
    """Build the lookup table that maps each length's chunk number ranges to sequences and offsets."""
    slots, n_placed, sequence_id = [], Counter(), 0
    for repeats, contents in layouts:
        offset = 0
        for length, count in contents:
            slots.append(
                (
                    length,
                    n_placed[length],
                    n_placed[length] + repeats * count,
                    sequence_id,
                    count,
                    offset,
                )
            )
            n_placed[length] += repeats * count
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
