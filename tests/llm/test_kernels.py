"""Test the array helpers against pure-Python reference implementations."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from snapharbor.llm import arrays
from snapharbor.llm.texts import split_normalized_words, split_on_whitespace


def listed(words):
    tokens = [
        words.texts.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@given(st.lists(st.text("ab \t\n\x0b\x00é\u00a0", max_size=40), min_size=1, max_size=6))
def test_whitespace_tokens_are_split_hashed_and_joined_bytewise(texts):
    words = split_on_whitespace(pa.array(["left out", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert listed(words) == listed(words.joined()) == expected
    assert words.joined().texts.to_arrow().to_pylist() == [
        b" ".join(doc_tokens) for doc_tokens in expected
    ]
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_normalization_lowercases_and_strips_punctuation():
    (words,) = listed(
        split_normalized_words(pa.array(["«ÉTÉ»—It’s v2.0,\u00a0“한글”。"]))
    )
    assert [word.decode() for word in words] == ["été", "it", "s", "v2", "0", "한글"]


@given(
    st.lists(st.lists(st.integers(0, 4), max_size=30), min_size=1, max_size=4),
    st.integers(2, 9),
)
def test_minimizers_select_leftmost_minimum_per_window(sequences, window):
    values = np.array(sum(sequences, []), np.uint64) << 32
    offsets = arrays.counts_to_offsets(list(map(len, sequences)))
    with patch.object(arrays, "_POSITIONS_PER_PASS", 7):
        runs = arrays.minimizers(lambda chunk: values[chunk], offsets, 2, window)
    actual = [
        (row, pos, anchor)
        for row, start, stop, anchor in zip(*runs)
        for pos in range(start, stop)
    ]
    starts = [
        (row, pos)
        for row in range(len(sequences))
        for pos in range(offsets[row], offsets[row + 1] - window + 1)
    ]
    assert actual == [
        (row, pos, pos + values[pos : pos + window - 1].argmin()) for row, pos in starts
    ]
    assert (np.diff(runs.anchor) > 0).all()


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)), max_size=10))
def test_merged_spans_preserve_coverage_and_are_non_adjacent(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    starts, ends = arrays.merge_spans(starts, starts + lengths)
    covered_positions = {
        start + offset for start, length in spans for offset in range(length)
    }
    assert set(np.flatnonzero(arrays.span_mask(starts, ends, 40))) == covered_positions
    assert (starts[1:] > ends[:-1]).all()
