"""Word-level and byte-level substring deduplication match a brute-force count of every sliding window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapharbor.llm import queries
from snapharbor.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from snapharbor.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    run_reference_sql,
    create_corpus_df,
    generate_edge_case_corpus,
    generate_random_words,
    read_docs,
    split_words,
)


def brute_force_substring_dedup(sequences, window_size):
    """Yield each sequence's length, removed token count, removed spans and remaining tokens (words or bytes)."""
    window_counts = Counter(
        tokens[i : i + window_size]
        for tokens in sequences
        for i in range(len(tokens) - window_size + 1)
    )
    for tokens in sequences:
        keep_mask = [True] * len(tokens)
        for i in range(len(tokens) - window_size + 1):
            if window_counts[tokens[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = [False] * window_size
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(tokens)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield len(tokens), keep_mask.count(False), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), list(compress(tokens, keep_mask))


def collect_with_span_tuples(result_df):
    return [
        (*fields, tuple(tuple(span.values()) for span in spans), remaining)
        for *fields, spans, remaining in rows(result_df)
    ]


@pytest.mark.parametrize("window, max_passages", [(35, 20_000), (35, 2), (4, 20_000)])
def test_word_dedup_matches_brute_force(spark, window, max_passages):
    docs = generate_edge_case_corpus(window + max_passages)
    reference = brute_force_substring_dedup(
        [tuple(split_words(text)) for _, text in docs], window
    )
    expected = [
        (doc_id, *stats, " ".join(remaining))
        for (doc_id, _), (*stats, remaining) in zip(docs, reference)
    ]
    assert_same_rows(
        collect_with_span_tuples(
            remove_repeated_words(create_corpus_df(spark, docs), window, max_passages)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold, max_passages", [(200, 20_000), (45, 2)])
def test_byte_dedup_matches_brute_force(spark, threshold, max_passages):
    docs = generate_edge_case_corpus(threshold)
    reference = brute_force_substring_dedup(
        [(text or "").encode() for _, text in docs], threshold
    )
    expected = [
        (doc_id, *stats, bytes(remaining))
        for (doc_id, _), (*stats, remaining) in zip(docs, reference)
    ]
    assert_same_rows(
        collect_with_span_tuples(
            remove_repeated_bytes(
                create_corpus_df(spark, docs), threshold, max_passages
            )
        ),
        expected,
    )


def test_detects_duplicate_split_by_short_factor(spark):
    rng, texts = random.Random(0), []
    for _ in range(10):
        words = generate_random_words(rng, 37)
        texts += [
            words,
            words[:34] + generate_random_words(rng, 3),
            generate_random_words(rng, 2) + words[2:],
        ]
    result_df = remove_repeated_words(
        create_corpus_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [row.n_removed for row in result_df.orderBy("doc_id").collect()] == [
        35,
        0,
        35,
    ] * 10


def test_duplicate_must_meet_length_threshold_within_one_document(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    result_df = remove_repeated_bytes(
        create_corpus_df(spark, list(enumerate(texts))).orderBy("doc_id").coalesce(1)
    )
    assert [row.n_removed for row in result_df.orderBy("doc_id").collect()] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
    ]


@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_reference_block_finds_longest_match_at_another_position(passages):
    block = ReferenceBlock(pa.array([" ".join(words).encode() for words in passages]))
    suffixes = {
        block.starts[row] + offset: words[offset:]
        for row, words in enumerate(passages)
        for offset in range(len(words))
    }
    for position, current_suffix in suffixes.items():
        other_suffixes = [
            suffix
            for other_position, suffix in suffixes.items()
            if other_position != position
        ]
        expected_length = sum(
            any(current_suffix[:size] == other[:size] for other in other_suffixes)
            for size in range(1, len(current_suffix) + 1)
        )
        assert block.longest_match(np.array([position])) == expected_length


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_text(spark, operator, docs):
    assert_same_rows(
        operator(create_corpus_df(spark, docs)).select("doc_id", "n_removed"),
        [(doc_id, 0) for doc_id, _ in docs],
    )


def test_word_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_word_removal(spark, sample_dir),
        run_reference_sql(sample_dir, "repeated_word_removal"),
    )


def test_byte_query_matches_brute_force(spark, sample_dir):
    docs = read_docs(sample_dir)
    reference = brute_force_substring_dedup([text.encode() for _, text in docs], 200)
    expected = [
        (doc_id, size, n_removed, len(spans), sha256(bytes(remaining)).hexdigest())
        for (doc_id, _), (size, n_removed, spans, remaining) in zip(docs, reference)
    ]
    assert_same_rows(queries.repeated_byte_removal(spark, sample_dir), expected)
