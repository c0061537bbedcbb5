"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Documents are matched to items on word n-grams, and hits on nearby diagonals form a candidate passage. Each candidate is
scored by Smith-Waterman alignment against the full item.

The benchmark is indexed in blocks of bounded size that are sent to the executors, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from snapharbor.llm import arrays
from snapharbor.llm.batches import KernelOutput, keys, map_batches
from snapharbor.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    keyed,
    keyed_rows,
    store,
    text,
)
from snapharbor.llm.texts import Words, split_normalized_words
from snapharbor.operators.keyed import broadcast_if_small
from snapharbor.session import empty_dataframe

MATCH, MISMATCH, GAP = 2, -1, -1

BLOCK_BYTES = 4 << 20

_MATCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, item_id long, score int, similarity double, start int, end int"
)

_CELLS_PER_PASS = 1 << 16

# N-grams that occur more often than this across the benchmark are boilerplate and do not identify a specific item. They
# are only used as seeds for items that are mostly boilerplate, but still count toward every alignment score.
_MAX_ITEMS_PER_SEED = 16


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a benchmark item.

    A passage is aligned if it shares two seeds of ``seed_words`` words with the item, or one if the item has at most
    four seeds. Corpus frequency is ignored, because an item may be frequent precisely because it leaked widely.
    The alignment must reach ``min_similarity`` times the score of an exact copy, or the score of ``min_words``
    consecutive matching words, so that partial copies are detected regardless of item length.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the documents that contain benchmark items.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id``,
    ``similarity``, ``start`` and ``end`` (word offsets in the document). Ties in similarity go to the smallest item id.
    The match columns are null for uncontaminated, null or empty texts.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Matching ignores case and punctuation. Items
    that are null or shorter than a seed never match, and duplicate items are counted once.
    """
    sort_key = struct(-col("similarity"), "item_id", "start", "end")
    best_match = min_by(struct("item_id", "similarity", "start", "end"), sort_key)
    matches_by_doc = _find_matches(docs, benchmark, leak, block_bytes).groupBy(*DOC_KEY)
    match_summary = matches_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"), best_match.alias("best")
    )
    return (
        keyed(docs, "doc_id")
        .join(match_summary, DOC_KEY, "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    contaminated_keys = broadcast_if_small(
        _find_matches(docs, benchmark, leak, block_bytes).select(*DOC_KEY)
    )
    return (
        keyed_rows(docs).join(contaminated_keys, DOC_KEY, "left_anti").select("row.*")
    )


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Locally align ``items`` with ``passages`` row by row. Return each best score and its passage start and end.

    Each cell packs its score into the high bits and its alignment start into the low bits. Horizontal gaps reduce to a
    cumulative maximum, so each matrix row is vectorized across all columns and pairs.
    """
    columns = np.arange(passages.shape[1] + 1)
    gap_penalties = columns * (GAP << 32)
    row = np.tile(columns, (len(items), 1))
    column_max = row.copy()
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH << 32, MISMATCH << 32
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP << 32)), columns[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(column_max, row, out=column_max)
    ends = (column_max >> 32).argmax(axis=1)
    best_cells = column_max[np.arange(len(items)), ends]
    return best_cells >> 32, best_cells & 0xFFFFFFFF, ends


class _ItemIndex:
    """Inverted n-gram index for one block of benchmark items.

    The postings for n-gram ``g`` are the slice ``offsets[g]:offsets[g + 1]`` of ``item`` (item index) and ``at`` (word
    position within the item).
    """

    def __init__(self, items: pa.Table, frequent_grams: pa.Table, seed_words: int):
        words = split_normalized_words(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.starts = words.offsets
        self.lengths = np.diff(words.offsets)
        gram_counts, item, position, hashes = _hash_ngrams(words, seed_words)
        self.grams = arrays.HashSet(hashes)

        gram = self.grams.find(hashes)[1]
        freq_by_gram = np.zeros(len(self.grams.hashes), np.int64)
        frequent_rows, gram_indices = self.grams.find(
            frequent_grams["gram"].to_numpy().view(np.uint64)
        )
        freq_by_gram[gram_indices] = frequent_grams["uses"].to_numpy()[frequent_rows]
        freq = freq_by_gram[gram]
        median_index = (
            arrays.counts_to_offsets(gram_counts)[item] + gram_counts[item] // 2
        )
        median_freq = freq[np.lexsort((freq, item))][median_index]
        postings = np.flatnonzero(freq <= np.maximum(median_freq, _MAX_ITEMS_PER_SEED))
        postings = postings[np.argsort(gram[postings])]
        self.item = item[postings]
        self.at = position[postings]
        self.n_seeds = np.bincount(self.item, minlength=len(items))
        self.offsets = arrays.counts_to_offsets(
            np.bincount(gram[postings], minlength=len(self.grams.hashes))
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, leak: ContaminationConfig, block_bytes: int
) -> DataFrame:
    """Return every passage that matches a benchmark item. Scans the corpus once per benchmark block."""
    texts = keyed(docs, make_valid_utf8(text()).alias("text"))
    match_dfs = [empty_dataframe(docs.sparkSession, _MATCH_SCHEMA)]
    for items, frequent_grams in _partition_benchmark(
        benchmark, leak.seed_words, block_bytes
    ):
        index = _ItemIndex(items, frequent_grams, leak.seed_words)
        match_dfs.append(
            store(
                map_batches(
                    texts, _align_passages, _MATCH_SCHEMA, index=index, leak=leak
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)


def _partition_benchmark(
    benchmark: DataFrame, seed_words: int, block_bytes: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Deduplicate the benchmark items and hash-partition them into blocks of roughly ``block_bytes``.

    Yields each block's items with its frequent n-grams (``gram``) and their benchmark-wide counts (``uses``).
    """
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8(text()).alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_blocks = -(-n_bytes // block_bytes)
    if not n_blocks:
        return
    items = items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks))
    grams = map_batches(
        items, _emit_ngrams, "block long, gram long", seed_words=seed_words
    )
    gram_stats = grams.groupBy("gram").agg(
        count("*").alias("uses"), collect_set("block").alias("blocks")
    )
    frequent_grams = store(gram_stats.filter(col("uses") > _MAX_ITEMS_PER_SEED))
    for block in range(n_blocks):
        block_items = items.filter(col("block") == block).toArrow()
        if len(block_items):
            yield block_items, frequent_grams.filter(
                array_contains("blocks", block)
            ).drop("blocks").toArrow()


def _hash_ngrams(words: Words, seed_words: int) -> tuple[np.ndarray, ...]:
    """Return the n-gram count of each text, and the row, word position and hash of each n-gram."""
    gram_counts = np.maximum(np.diff(words.offsets) - seed_words + 1, 0)
    row = arrays.parent_indices(gram_counts)
    position = arrays.concat_ranges(0, gram_counts)
    return (
        gram_counts,
        row,
        position,
        arrays.window_hashes(words.hashes(), seed_words)[words.offsets[row] + position],
    )


def _emit_ngrams(batch: pa.RecordBatch, seed_words: int) -> KernelOutput:
    _, row, _, hashes = _hash_ngrams(split_normalized_words(batch["text"]), seed_words)
    yield batch["block"].take(row), hashes


def _find_seed_hits(
    words: Words, hashes: np.ndarray, index: _ItemIndex, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, word position and n-gram index of each occurrence of an indexed n-gram."""
    position, gram = index.grams.find(arrays.window_hashes(hashes, seed_words))
    row = words.rows_of(position)
    in_bounds = position + seed_words <= words.offsets[row + 1]
    return row[in_bounds], position[in_bounds], gram[in_bounds]


def _find_candidate_passages(
    words: Words, hashes: np.ndarray, index: _ItemIndex, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, item, start position and length of each passage with enough seed hits."""
    row, position, gram = _find_seed_hits(words, hashes, index, seed_words)
    n_postings = np.diff(index.offsets)[gram]
    hit = arrays.parent_indices(n_postings)
    posting = arrays.concat_ranges(index.offsets[gram], n_postings)
    seeds = np.stack([row[hit], index.item[posting], position[hit] - index.at[posting]])
    row, item, diagonal = seeds[:, np.lexsort(seeds[2::-1])]

    # Chain seeds on nearby diagonals. Split long chains from back-to-back copies to bound the passage length.
    tolerance = index.lengths[item] // 2 + 2
    chain_offsets = arrays.run_offsets(
        row, item, np.cumsum(np.diff(diagonal, prepend=0) > tolerance)
    )
    chain = arrays.parent_indices(np.diff(chain_offsets))
    group_offsets = arrays.run_offsets(
        chain, (diagonal - diagonal[chain_offsets[chain]]) // (4 * tolerance)
    )
    has_enough_seeds = (np.diff(group_offsets) >= 2) | (
        index.n_seeds[item[group_offsets[:-1]]] <= 4
    )
    first = group_offsets[:-1][has_enough_seeds]
    last = group_offsets[1:][has_enough_seeds] - 1

    row, item = row[first], item[first]
    start = np.maximum(diagonal[first] - tolerance[first], words.offsets[row])
    stop = np.minimum(
        diagonal[last] + index.lengths[item] + tolerance[first], words.offsets[row + 1]
    )
    return row, item, start, stop - start


def _align_passages(
    batch: pa.RecordBatch, index: _ItemIndex, leak: ContaminationConfig
) -> KernelOutput:
    words = split_normalized_words(batch["text"])
    hashes = words.hashes()
    passages = np.stack(_find_candidate_passages(words, hashes, index, leak.seed_words))
    passages = passages[:, np.argsort(-passages[3])]
    while passages.size:
        (row, item, start, length), passages = np.hsplit(
            passages, [_CELLS_PER_PASS // passages[3, 0] + 1]
        )
        score, match_start, match_end = smith_waterman(
            _pad_sequences(index.words, index.starts[item], index.lengths[item], 0),
            _pad_sequences(hashes, start, length, 1),
        )
        similarity = score / (MATCH * index.lengths[item])
        matches = np.flatnonzero(
            (similarity >= leak.min_similarity) | (score >= MATCH * leak.min_words)
        )
        span = (start - words.offsets[row] + [match_start, match_end])[:, matches]
        yield *keys(batch, row[matches]), index.ids.take(item[matches]), score[
            matches
        ], similarity[matches], *span


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    columns = np.arange(lengths.max())
    return np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        np.uint64(pad_value),
    )
