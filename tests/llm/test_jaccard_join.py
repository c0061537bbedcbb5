"""Test that the partition-based Jaccard join finds exactly the same pairs as a brute-force comparison."""

import random
from itertools import combinations

import pytest

from snapharbor.llm import queries
from snapharbor.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_texts,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    components,
    create_corpus_df,
    apply_random_edits,
    generate_edge_case_corpus,
    generate_random_words,
    read_docs,
)


def build_shingle_sets(docs, shingle_size):
    word_lists = [tuple((text or "").encode().lower().split()) for _, text in docs]
    return [
        frozenset(
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        )
        for words in word_lists
    ]


def meets_jaccard_threshold(left, right, threshold_pct):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_clusters(docs, similarity):
    shingle_sets = build_shingle_sets(docs, similarity.shingle_words)
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], similarity.percent)
    ]
    for (doc_id, _), shingles, cluster in zip(
        docs, shingle_sets, components(len(docs), edges)
    ):
        yield doc_id, len(shingles), min(
            {docs[member][0] for member in cluster} - {None}, default=None
        ), len(cluster)


def generate_borderline_corpus():
    """Generate pairs of varying length just above, at and below the threshold, plus many edits of an omitted text."""
    rng, texts = random.Random(5), []
    for size in range(1, 130):
        words = generate_random_words(rng, size + 4)
        texts += [
            words,
            words[: 4 + size * 4 // 5 + size % 2],
            apply_random_edits(rng, words, 1 + size // 45),
        ]
    base_words = generate_random_words(rng, 120)
    texts += [
        apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(400)
    ]
    return list(enumerate(map(" ".join, texts), 1000))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(percent=50, shingle_words=2)]
)
def test_clusters_match_brute_force(spark, similarity):
    docs = generate_edge_case_corpus(3) + generate_borderline_corpus()
    expected = list(brute_force_clusters(docs, similarity))
    assert_same_rows(
        near_duplicate_groups(create_corpus_df(spark, docs), similarity), expected
    )


def test_join_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    docs = [*generate_borderline_corpus(), (1, None)]
    shingle_sets = build_shingle_sets(docs, 5)
    canonical_ids = {
        shingles: doc_id
        for (doc_id, _), shingles in reversed(list(zip(docs, shingle_sets)))
        if shingles
    }
    result = find_similar_texts(create_corpus_df(spark, docs))
    assert_same_rows(
        result.membership,
        [
            (doc_id, canonical_ids.get(shingles))
            for (doc_id, _), shingles in zip(docs, shingle_sets)
        ],
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b, 80)
    ]
    assert_same_rows(
        result.links,
        [
            (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b), len(a | b))
            for a, b in similar_pairs
        ],
    )


def test_deduplication_keeps_one_unchanged_document_per_cluster(spark):
    words = generate_random_words(random.Random(2), 200)
    text = " ".join(words[:100])
    near_duplicate = " ".join(words[:98])
    unrelated = " ".join(words[100:])
    docs_df = create_corpus_df(
        spark,
        [
            (3, text),
            (2, near_duplicate),
            (4, text),
            (5, unrelated),
            (5, unrelated),
            (6, None),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, docs_df.filter("doc_id NOT IN (3, 4)").distinct())


def test_empty_corpus_has_no_clusters(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = list(brute_force_clusters(read_docs(sample_dir), SimilarityConfig()))
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
