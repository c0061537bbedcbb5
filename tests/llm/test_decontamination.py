"""Test that decontamination detects exact and edited copies of benchmark items and preserves clean documents."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapharbor.llm import queries
from snapharbor.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    generate_random_words,
    read_docs,
)


def reference_alignment(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=20)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    (score,), (start,), (end,) = smith_waterman(np.array([item]), np.array([passage]))
    assert (
        score
        == reference_alignment(item, passage)
        == reference_alignment(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_seeded_search_matches_brute_force_alignment(spark, block_bytes):
    rng = random.Random(0)
    items = [generate_random_words(rng, rng.randint(14, 45)) for _ in range(20)]
    copies = [
        apply_random_edits(rng, item, len(item) * percent // 100)
        for item in items
        for percent in (0, 10, 20)
    ]
    texts = [
        generate_random_words(rng, 15) + copy + generate_random_words(rng, 15)
        for copy in copies
    ]
    texts += [
        generate_random_words(rng, 20) + item[:5] + generate_random_words(rng, 20)
        for item in items
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        scores = [
            reference_alignment(item, words) / (MATCH * len(item)) for item in items
        ]
        similarity = max(scores)
        item_id = scores.index(max(scores))
        expected.append(
            (doc_id, item_id, similarity) if similarity >= 0.5 else (doc_id, None, None)
        )
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    result_df = find_contamination(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, benchmark, "item_id"),
        block_bytes=block_bytes,
    )
    assert_same_rows(result_df.select("doc_id", "item_id", "similarity"), expected)


def test_detects_widely_leaked_item_but_ignores_common_phrase(spark):
    rng = random.Random(1)
    prefix = generate_random_words(rng, 6)
    items = [prefix + generate_random_words(rng, 30) for _ in range(40)]
    docs = [
        (
            i,
            " ".join(
                generate_random_words(rng, 10)
                + (items[7] if i % 2 else prefix)
                + generate_random_words(rng, 10)
            ),
        )
        for i in range(200)
    ]
    clean_df = drop_contaminated(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, list(enumerate(map(" ".join, items))), "item_id"),
    )
    assert_same_rows(clean_df, create_corpus_df(spark, docs[::2]))


def test_detects_edited_and_partial_copies_regardless_of_leak_frequency(spark):
    rng = random.Random(3)
    short_item = generate_random_words(rng, 41)
    long_item = generate_random_words(rng, 120)
    edited_item = [
        generate_random_words(rng, 1)[0] if i % 4 == 3 else word
        for i, word in enumerate(short_item)
    ]
    copies = [short_item, long_item] * 10 + [
        edited_item,
        long_item[40:65],
        long_item[:8],
    ]
    docs = [
        (
            i,
            " ".join(
                generate_random_words(rng, 10) + copy + generate_random_words(rng, 10)
            ),
        )
        for i, copy in enumerate([long_item[:7], *copies])
    ]
    clean_df = drop_contaminated(
        create_corpus_df(spark, docs),
        create_corpus_df(
            spark, [(1, " ".join(short_item)), (2, " ".join(long_item))], "item_id"
        ),
    )
    assert_same_rows(clean_df.select("doc_id", "text"), docs[:1])


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_common_phrase_handling_is_independent_of_block_size(spark, block_bytes):
    rng = random.Random(4)
    prefix = generate_random_words(rng, 10)
    items = [prefix + generate_random_words(rng, 12) for _ in range(20)] + [
        prefix[:5] + generate_random_words(rng, 4)
    ]
    edited_item = [
        generate_random_words(rng, 1)[0] if i in (12, 15, 18, 21) else word
        for i, word in enumerate(items[7])
    ]
    texts = [
        generate_random_words(rng, 10) + copy + generate_random_words(rng, 10)
        for copy in (prefix, edited_item, items[20][:6])
    ]
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    result_df = find_contamination(
        create_corpus_df(spark, docs),
        create_corpus_df(spark, benchmark, "item_id"),
        block_bytes=block_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "item_id"), [(0, None), (1, 7), (2, 20)]
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item, null_id_item, long_text = (
        " ".join(generate_random_words(rng, size)).replace("ß", "s")
        for size in (20, 20, 100_000)
    )
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, null_id_item),
        (6, None),
        (7, "too short"),
    ]
    contaminated_docs = [
        (None, item.upper().replace(" ", "!\n")),
        (5, f"{long_text} {item}"),
        (6, null_id_item),
        (6, null_id_item),
    ]
    docs_df = create_corpus_df(
        spark, [(1, None), (2, ""), (3, "too short"), *contaminated_docs]
    )
    benchmark_df = create_corpus_df(spark, items, "item_id")
    expected = [(doc_id, False, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    expected += [(None, True, 2, 4, 1.0, 0, 20), (5, True, 2, 4, 1.0, 100_000, 100_020)]
    expected += [(6, True, 1, None, 1.0, 0, 20)] * 2
    assert_same_rows(find_contamination(docs_df, benchmark_df), expected)
    assert find_contamination(create_corpus_df(spark, []), benchmark_df).count() == 0
    for empty_benchmark in ([], [(1, None)]):
        assert_same_rows(
            drop_contaminated(
                docs_df, create_corpus_df(spark, empty_benchmark, "item_id")
            ),
            docs_df,
        )


def test_query_flags_all_verbatim_copies_and_only_overlapping_documents(
    spark, sample_dir
):
    flagged = dict(
        rows(
            queries.benchmark_leaks(spark, sample_dir)
            .filter("contaminated")
            .select("doc_id", "item_id")
        )
    )
    docs = dict(read_docs(sample_dir))
    items = dict(read_docs(sample_dir, "benchmark"))
    verbatim_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(item in text for item in items.values())
    }
    assert verbatim_ids and verbatim_ids <= flagged.keys()
    for doc_id, item_id in flagged.items():
        words = items[item_id].lower().replace(".", "").replace(",", "").split()
        assert sum(word in docs[doc_id].lower() for word in words) >= min(
            len(words) / 2, 25
        )
