"""Group candidate duplicate passages into blocks of bounded size.

A *stretch* is a run of consecutive windows in one document, with a blocking ``key`` shared by every occurrence of those
windows. Its *passage* is the text that the windows cover. Duplicate windows therefore always have the same key, so
blocks partitioned by key can be searched independently.

Positions are measured in units: words or bytes, depending on the caller's ``split`` function.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    struct,
    xxhash64,
)

from snapharbor.llm.arrays import merge_row_spans, parent_indices, concat_ranges
from snapharbor.llm.batches import (
    KernelOutput,
    columns,
    keys,
    map_batches,
    map_groups,
    unnest,
)
from snapharbor.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, keyed_bytes, store
from snapharbor.llm.texts import TextBuffer, split_on_whitespace
from snapharbor.operators.keyed import broadcast_if_small, skew_join

MAX_PASSAGES_PER_KEY = 20_000

_PASSAGE_KEY = ["key", "digest"]
_SPANS_PER_PASS = 1 << 13


class TextUnits(NamedTuple):
    """Texts split into units. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``; ``locate`` gives byte offsets."""

    texts: TextBuffer
    offsets: np.ndarray
    locate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


SplitFn = Callable[[pa.Array], TextUnits]

# Takes a block's distinct passages and the window size; returns the row, start and end of spans repeated in the block.
SearchFn = Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def as_bytes(column: pa.Array) -> TextUnits:
    texts = TextBuffer.of(column)
    return TextUnits(texts, texts.offsets, lambda first, stop: (first, stop))


def as_words(column: pa.Array) -> TextUnits:
    words = split_on_whitespace(column).joined()
    return TextUnits(
        words.texts,
        words.offsets,
        lambda first, stop: (words.starts[first], words.ends[stop - 1]),
    )


def find_repeated_spans(
    docs: DataFrame,
    stretches: DataFrame,
    window: int,
    split: SplitFn,
    search: SearchFn,
    max_passages: int,
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of the spans covered by repeated windows in ``stretches``.

    ``stretches`` must have the document key, ``first``, ``n_windows`` and ``key``. Identical passages are deduplicated
    before the shuffle. Hot keys with more than ``max_passages`` distinct passages bypass the block search: their
    windows are distributed individually and compared by content, so no matches are missed.
    """
    by_doc = stretches.groupBy(*DOC_KEY).agg(
        collect_set(struct("first", "n_windows", "key")).alias("stretches")
    )
    schema = f"{DOC_KEY_SCHEMA}, first int, n_windows int, key long, content binary"
    extracted = map_batches(
        keyed_bytes(docs).join(by_doc, DOC_KEY),
        _extract_passages,
        schema,
        window=window,
        split=split,
    )
    passages = store(extracted.withColumn("digest", xxhash64("content")))

    passage_counts = passages.groupBy("key").agg(
        count_distinct("digest").alias("n_passages")
    )
    hot_keys = store(
        passage_counts.filter(col("n_passages") > max_passages).select("key")
    )
    if hot_keys.isEmpty():
        spans = _search_blocks(passages, window, search)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        block_spans = _search_blocks(
            passages.join(hot_keys, "key", "left_anti"), window, search
        )
        spans = block_spans.unionByName(
            _compare_windows(passages.join(hot_keys, "key", "left_semi"), window, split)
        )

    doc_spans = skew_join(passages.drop("content"), spans, _PASSAGE_KEY, "inner")
    return doc_spans.select(
        *DOC_KEY,
        *((col("first") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` as bytes, and ``spans`` array (null if it has no spans)."""
    spans_by_doc = store(
        spans.groupBy(*DOC_KEY).agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return (
        keyed_bytes(docs, col("doc_id").cast("long"))
        .join(spans_by_doc, DOC_KEY, "left")
        .drop(*DOC_KEY)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*_PASSAGE_KEY, "n_windows", "content").agg(
        count("*").alias("copies")
    )


def _search_blocks(passages: DataFrame, window: int, search: SearchFn) -> DataFrame:
    schema = "key long, digest long, start int, end int"
    return map_groups(
        _deduplicate_passages(passages),
        ["key"],
        _search_block,
        schema,
        window=window,
        search=search,
    )


def _compare_windows(passages: DataFrame, window: int, split: SplitFn) -> DataFrame:
    schema = "key long, digest long, copies long, start int, content binary"
    extracted = map_batches(
        _deduplicate_passages(passages),
        _extract_windows,
        schema,
        window=window,
        split=split,
    )
    # Fingerprint each window with two independent hashes so its content can be dropped.
    fingerprint = {
        "low": xxhash64("key", "content"),
        "high": xxhash64("content", "key"),
    }
    windows = extracted.withColumns(fingerprint).drop("content")
    duplicate_hashes = (
        windows.groupBy(*fingerprint)
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicate_windows = skew_join(
        windows, duplicate_hashes, list(fingerprint), "left_semi"
    )
    return duplicate_windows.select(
        *_PASSAGE_KEY, "start", (col("start") + window).alias("end")
    )


def _extract_passages(
    batch: pa.RecordBatch, window: int, split: SplitFn
) -> KernelOutput:
    rows, first, n_windows, key = unnest(batch["stretches"])
    for span_slice, content in _iter_span_bytes(
        split(batch["text"]), rows, first, first + n_windows + window - 1
    ):
        yield *keys(batch, rows[span_slice]), first[span_slice], n_windows[
            span_slice
        ], key[span_slice], content


def _extract_windows(
    batch: pa.RecordBatch, window: int, split: SplitFn
) -> KernelOutput:
    n_windows, *passthrough_columns = columns(
        batch, "n_windows", *_PASSAGE_KEY, "copies"
    )
    rows = parent_indices(n_windows)
    start = concat_ranges(0, n_windows)
    for span_slice, content in _iter_span_bytes(
        split(batch["content"]), rows, start, start + window
    ):
        yield *(column[rows[span_slice]] for column in passthrough_columns), start[
            span_slice
        ], content


def _iter_span_bytes(
    units: TextUnits, rows: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> KernelOutput:
    """Yield the spans in batches of ``_SPANS_PER_PASS``, each as a slice into the inputs and a list of span bytes."""
    data = units.texts.data.tobytes()
    starts, ends = units.locate(units.offsets[rows] + first, units.offsets[rows] + stop)
    for offset in range(0, len(rows), _SPANS_PER_PASS):
        span_slice = slice(offset, offset + _SPANS_PER_PASS)
        yield span_slice, [
            data[start:end]
            for start, end in zip(
                starts[span_slice].tolist(), ends[span_slice].tolist()
            )
        ]


def _search_block(block: pa.RecordBatch, window: int, search: SearchFn) -> KernelOutput:
    key, digest, n_windows, copies = columns(
        block, *_PASSAGE_KEY, "n_windows", "copies"
    )
    duplicate_rows = np.flatnonzero(copies > 1)
    full_spans = (
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        n_windows[duplicate_rows] + window - 1,
    )
    rows, starts, ends = merge_row_spans(
        *map(np.concatenate, zip(full_spans, search(block, window)))
    )
    yield key[rows], digest[rows], starts, ends
