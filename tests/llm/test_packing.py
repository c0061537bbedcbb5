"""Sequence packing preserves every document's tokens and leaves little unused capacity."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapharbor.llm import packing, queries
from snapharbor.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    find_exact_patterns,
    fit_repeats,
    pack_pieces,
    plan_layouts,
)
from snapharbor.llm.tokenization import ID_TYPE, tokenize_documents
from snapharbor.operators.running import with_position
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import create_corpus_df, generate_random_words, read_docs


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(docs, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        end_offsets = range(len(ids), 0, -max_tokens)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [" ", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\x85", "\x1f"]
    fragments += ["the", "'s", "'", "12", "é", "한", "🙂", ".", "<|endoftext|>"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for doc_id in range(1500)
    ]
    docs += [
        (None, None),
        (1, "twin"),
        (1, "twin"),
        (2, " ".join(generate_random_words(rng, 80_000))),
    ]
    chunks_df = tokenize_documents(
        create_corpus_df(spark, docs), get_tokenizer_path(name), 2, 16
    )
    assert_same_rows(
        chunks_df, list(reference_token_chunks(docs, get_tokenizer_path(name), 16))
    )


def test_chunks_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(generate_random_words(rng, rng.randint(0, 40))))
        for doc_id in range(300)
    ] + [(None, None)] * 100
    packed_df = pack_pieces(
        tokenize_documents(create_corpus_df(spark, docs), get_tokenizer_path(), 2, 64),
        64,
    )
    assert max(get_sequence_lengths(packed_df)) == 64
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    unpacked = [
        (
            *chunk_fields,
            length,
            sequences[sequence_id][4 * offset : 4 * (offset + length)],
        )
        for *chunk_fields, length, _, sequence_id, offset in rows(packed_df)
    ]
    assert_same_rows(
        unpacked, list(reference_token_chunks(docs, get_tokenizer_path(), 64))
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=20)
)
def test_packing_plan_has_one_slot_per_chunk(counts):
    slots_by_length = Counter()
    for repeats, contents in plan_layouts(np.array([0, *counts])):
        assert repeats > 0 and sum(length * count for length, count in contents) <= len(
            counts
        )
        for length, count in contents:
            slots_by_length[length] += repeats * count
    assert [slots_by_length[length] for length in range(1, len(counts) + 1)] == counts


def test_fit_repeats_reaches_least_squares_optimum():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 40))
    patterns = find_exact_patterns(histogram)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, histogram)
    gradient = pattern_matrix @ (repeats @ pattern_matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.02
        and abs(gradient[repeats > 0]).max() < 0.02
    )


def test_pattern_packing_uses_fewer_sequences_when_best_fit_is_suboptimal():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert sum(layout.repeats for layout in plan_layouts(histogram)) == 100
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram.tolist())) == 117
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, 5 AS length, 'a' AS number, 'b' AS row, 'c' AS offset"
    )
    assert rows(pack_pieces(chunks_df, 8)) == [(1, 0, 5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(chunks_df, 4)
    assert queries.packing_manifest(create_corpus_df(spark, [])).count() == 0


def test_query_packs_all_documents_with_high_utilization(spark, sample_dir):
    packed_df = queries.packed_documents(spark, sample_dir)
    chunks = reference_token_chunks(read_docs(sample_dir), get_tokenizer_path(), 1024)
    expected = [(*chunk_fields, zlib.crc32(ids)) for *chunk_fields, ids in chunks]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)


def test_chunk_numbering_excludes_token_ids(spark, monkeypatch):
    input_schemas = []

    def spy(chunks_df, *order_by):
        input_schemas.append(chunks_df.schema.simpleString())
        return with_position(chunks_df, *order_by)

    monkeypatch.setattr(packing, "with_position", spy)
    chunks = [
        (1, 0, 3, b"a"),
        (1, 0, 3, b"a"),
        (1, 0, 3, b"b"),
        (None, 0, 5, b"c"),
        (None, 0, 2, b"d"),
    ]
    packed_df = pack_pieces(
        spark.createDataFrame(
            chunks, "doc_id long, piece int, length long, ids binary"
        ),
        8,
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks)
    assert get_sequence_lengths(packed_df) == [8, 8]
    assert len(input_schemas) == 1 and "binary" not in input_schemas[0]
