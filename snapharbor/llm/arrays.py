"""Index arithmetic and hashing on the flat numpy arrays that tasks work with.

Many lists lie back to back in one array, and their ``offsets`` say where each begins, with the total at the end.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB

_POSITIONS_PER_PASS = 1 << 15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element, the number of the list that it belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]``, for each ``i`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of ``columns`` changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list. Unsigned values wrap around."""
    running = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > ends[:-1]
    return starts[is_break[:-1]], ends[is_break[1:]]


def merge_row_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """``merge_spans`` for each row on its own: rows, starts and ends, ordered by row."""
    starts, ends = merge_spans((rows << 32) + starts, (rows << 32) + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ordered, disjoint spans."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` consecutive values from each position. Values beyond the end count as zero."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= np.uint64(_GOLDEN)
        combined[:-step] += hashes[step:]
    return mix_hash64(combined)


class HashSet:
    """Distinct 64-bit hashes in ascending order, for look-ups of which most miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._shift = 64 - min(len(self.hashes).bit_length() + 6, 24)
        self._may_hold = np.zeros(1 << (64 - self._shift), bool)
        self._may_hold[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``hashes`` that hold a member, and each such member's number."""
        likely = np.flatnonzero(self._may_hold[(hashes >> self._shift).view(np.int64)])
        numbers = np.searchsorted(self.hashes, hashes[likely], "right") - 1
        is_member = self.hashes[numbers] == hashes[likely]
        return likely[is_member], numbers[is_member]


class Minimizers(NamedTuple):
    """Runs of windows, ``first`` up to but not including ``stop``, whose smallest seed starts at ``anchor``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def minimizers(
    seed_hashes: Callable[[slice], np.ndarray],
    offsets: np.ndarray,
    seed: int,
    window: int,
) -> Minimizers:
    """Pick in every ``window`` elements of a list the ``seed`` consecutive ones with the smallest hash, leftmost first.

    Equal windows pick the same seed at the same place, wherever they stand. ``seed_hashes`` gives the hashes of the
    seeds that start in a slice of positions, and is asked for a cache's worth at a time.
    """
    choices = window - seed + 1
    n_windows = offsets[-1] - window + 1
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    latest = -1
    for start in range(0, n_windows, _POSITIONS_PER_PASS):
        stop = min(start + _POSITIONS_PER_PASS, n_windows) + choices - 1
        best = seed_hashes(slice(start, stop)) >> 32 << 32 | np.arange(
            start, stop, dtype=np.uint64
        )
        seen = 1
        while seen < choices:
            step = min(seen, choices - seen)
            best = np.minimum(best[:-step], best[step:])
            seen = seen + step
        runs = run_offsets(best)[:-1]
        picked = (best[runs] & 0xFFFFFFFF).astype(np.int64)
        changes.append(start + runs[picked != latest])
        anchors.append(picked[picked != latest])
        latest = picked[-1]
    bounds = np.concatenate([*changes, [offsets[-1]]])
    row, run, first, stop = split_spans_at_bounds(
        bounds, offsets[:-1], offsets[1:] - window + 1
    )
    return Minimizers(row, first, stop, np.concatenate(anchors)[run])


def split_spans_at_bounds(
    bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Cut each span at the ascending ``bounds``. Gives each part's span number, run number, start and stop."""
    lowest = np.searchsorted(bounds, starts, "right") - 1
    counts = np.where(stops > starts, np.searchsorted(bounds, stops) - lowest, 0)
    span = parent_indices(counts)
    run = concat_ranges(lowest, counts)
    return (
        span,
        run,
        np.maximum(bounds[run], starts[span]),
        np.minimum(bounds[run + 1], stops[span]),
    )
