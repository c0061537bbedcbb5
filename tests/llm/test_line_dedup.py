"""Fuzzy line deduplication matches a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from snapharbor.llm import line_dedup
from snapharbor.llm.corpus import store
from snapharbor.llm.line_dedup import (
    hash_lines,
    is_within_edit_distance,
    deduplicate_lines,
)
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    components,
    create_corpus_df,
    apply_random_edits,
    generate_random_words,
)


def normalised(line):
    return re.findall(r"[^\W_]+", line.lower())


def word_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_word != right_word),
                )
            )
    return costs[-1]


def brute_force_line_dedup(docs):
    line_records = [
        (doc_id, line_no, normalised(line))
        for doc_id, text in docs
        for line_no, line in enumerate(text.split("\n"))
    ]

    def is_near_duplicate(a, b):
        left = line_records[a][2]
        right = line_records[b][2]
        return not set(left).isdisjoint(right) and 5 * word_edit_distance(
            left, right
        ) <= max(len(left), len(right))

    clusters = components(
        len(line_records),
        [
            pair
            for pair in combinations(range(len(line_records)), 2)
            if is_near_duplicate(*pair)
        ],
    )
    first_occurrences = {line_records[min(cluster)][:2] for cluster in clusters}
    deduped_docs = [
        (
            doc_id,
            [
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) in first_occurrences
            ],
        )
        for doc_id, text in docs
    ]
    return [(doc_id, "\n".join(lines)) for doc_id, lines in deduped_docs if lines]


@pytest.mark.parametrize("has_hot_cells", [False, True])
def test_line_dedup_matches_brute_force(spark, monkeypatch, has_hot_cells):
    if has_hot_cells:
        monkeypatch.setattr(
            line_dedup, "find_hot_keys", lambda df, key: col("bucket") % 2 == 0
        )
        monkeypatch.setattr(line_dedup, "_KEYS_PER_PASS", 2_000)
    rng = random.Random(4)
    base_lines = [
        generate_random_words(rng, size) for size in (2, 6, 15, 30, 50, 50, 80)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3)) or ["word"]
        for _ in range(240)
    ]
    lines += [rng.sample(base_lines[3], 30) for _ in range(10)] + [
        generate_random_words(rng, 20) for _ in range(50)
    ]
    rng.shuffle(lines)
    docs = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::100]))) for doc_id in range(100)
    ]
    expected = brute_force_line_dedup(docs)
    assert (
        sum(text.count("\n") + 1 for _, text in expected)
        < len(set(map(tuple, lines))) - 40
    )
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        expected,
    )


def test_line_dedup_handles_edge_cases(spark):
    long_line = generate_random_words(random.Random(1), 12_000)
    cases = [
        (1, "Accept all cookies!\n\n---\nfirst", "Accept all cookies!\n\n---\nfirst"),
        (2, "  ACCEPT all, cookies\r\n\n---\nsecond\nSecond.", "\n---\nsecond"),
        (4, None, None),
        (5, "", ""),
        (6, "twin\nfirst", "twin"),
        (6, "twin\nfirst", "twin"),
        (None, "no id\nshared", "no id\nshared"),
        (7, "shared\nsame id", "same id"),
        (7, "other text\nfirst", "other text"),
        (8, " ".join(long_line), " ".join(long_line)),
        (9, " ".join(["changed", *long_line[1:]]) + "\nlast", "last"),
    ]
    docs_df = create_corpus_df(
        spark, [*((doc_id, text) for doc_id, text, _ in cases), (3, "first\n***")]
    )
    result_df = deduplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df,
        create_corpus_df(spark, [(doc_id, text) for doc_id, _, text in cases]),
    )


def test_removes_lines_at_edit_threshold_and_keeps_lines_above_it(spark):
    rng = random.Random(5)
    base_lines = [
        generate_random_words(rng, size) for size in (5, 6, 10, 15, 24, 50, 100, 400)
    ]

    def replace_words(words, *extra_positions):
        return [
            (
                generate_random_words(rng, 1)[0]
                if i % 5 == 4 or i in extra_positions
                else word
            )
            for i, word in enumerate(words)
        ]

    versions = [
        base_lines,
        [replace_words(words) for words in base_lines],
        [replace_words(words, 0) for words in base_lines],
    ]
    docs = [
        (doc_id, "\n".join(map(" ".join, lines)))
        for doc_id, lines in enumerate(versions)
    ]
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        docs[::2],
    )


def test_edit_distance_fast_paths_match_reference(spark):
    rng = random.Random(2)
    # These words share leading or trailing bytes, so a common prefix or suffix can end mid-word or mid-character.
    fragments = ["a", "ab", "é", "è", "ĩ", "B", " ", " ", " ", ","]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    pairs = [
        (prefix + generate_text() + suffix, prefix + generate_text() + suffix)
        for prefix, suffix in ((generate_text(), generate_text()) for _ in range(800))
    ]
    cases = [
        (*pair, max_edits, word_edit_distance(*map(normalised, pair)) <= max_edits)
        for pair in pairs
        for max_edits in range(5)
    ]
    cases_df = spark.createDataFrame(
        cases, "one string, other string, allowed int, expected boolean"
    )
    is_match = is_within_edit_distance(col("one"), col("other"), col("allowed"))
    assert cases_df.filter(~is_match.eqNullSafe(col("expected"))).collect() == []


@pytest.mark.parametrize("percent", [30, 50, 67, 80, 90, 100])
def test_similar_lines_share_a_join_key(spark, percent):
    rng = random.Random(percent)
    base_lines = [
        rng.choices(
            generate_random_words(rng, rng.choice([2, 5, 50])), k=rng.randint(1, 25)
        )
        for _ in range(2_000)
    ]
    pairs = [
        (
            words,
            apply_random_edits(
                rng, words, rng.randint(0, len(words) * (100 - percent) // 70 + 1)
            ),
        )
        for words in base_lines
    ]
    similar_pairs = [
        pair
        for pair in pairs
        if 100 * word_edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
    ]
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, "\n".join(map(" ".join, pair)))
            for doc_id, pair in enumerate(similar_pairs)
        ],
    )
    buckets = {
        (row.doc, row.line_no): set(row.buckets)
        for row in hash_lines(docs_df, percent / 100).collect()
    }
    assert len(similar_pairs) > 500
    assert [
        pair
        for doc_id, pair in enumerate(similar_pairs)
        if not buckets[doc_id, 0] & buckets[doc_id, 1]
    ] == []


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(create_corpus_df(spark, [])).count() == 0


def test_join_keys_are_shuffled_once_per_distinct_line(spark, monkeypatch):
    passes, original_fn = [], line_dedup._with_company

    def spy(members_df, *args):
        result_df = original_fn(members_df, *args)
        passes.append(
            (
                members_df.count(),
                get_final_plan(result_df).partition("== Initial Plan ==")[0],
            )
        )
        return result_df

    monkeypatch.setattr(line_dedup, "_with_company", spy)
    words = generate_random_words(random.Random(6), 20)
    docs = list(enumerate([" ".join(words)] * 50 + [" ".join(words[1:])]))
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        docs[:1],
    )
    ((n_keys, plan),) = passes
    assert n_keys < 2 * len(words)
    assert len(re.findall(r"- Exchange", plan)) == plan.count("ReusedExchange") == 1


def test_long_lines_sharing_only_a_phrase_are_pruned_before_text_join(
    spark, monkeypatch
):
    text_join_counts = []
    original_fn = line_dedup._with_ends

    def spy(pairs_df, nodes_df):
        text_join_counts.extend(
            [pairs_df.count()] if "letters" in nodes_df.columns else []
        )
        return original_fn(pairs_df, nodes_df)

    monkeypatch.setattr(line_dedup, "_with_ends", spy)
    rng = random.Random(7)
    phrase = generate_random_words(rng, 40)
    lines = [
        phrase + generate_random_words(rng, size - 40)
        for size in (128, 2_048)
        for _ in range(8)
    ]
    # Make the near-duplicates longer than their originals so that they get wider sketches.
    near_duplicates = [
        lines[0] + generate_random_words(rng, 32),
        lines[-1] + generate_random_words(rng, 512),
    ]
    docs = list(enumerate(map(" ".join, lines + near_duplicates)))
    monkeypatch.setattr(
        line_dedup, "_commonness", lambda _: [0] * line_dedup._WORD_COUNTERS
    )
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        docs[: len(lines)],
    )
    assert sum(text_join_counts) == len(near_duplicates)


def test_multi_pass_verification_covers_all_candidate_pairs(spark):
    rng = random.Random(8)
    base_line = generate_random_words(rng, 20)
    lines = [
        apply_random_edits(rng, base_line, n_edits) for n_edits in (0, 1, 2, 3, 4, 6, 9)
    ]
    nodes = [(node, len(words), " ".join(words)) for node, words in enumerate(lines)]
    encoded_df = line_dedup._with_encoded_words(
        spark.createDataFrame(nodes, "node long, n_words int, line string")
    )
    pairs = {
        (a, b): (lines[a], lines[b]) for a, b in combinations(range(len(lines)), 2)
    }
    similar_pairs = [
        pair
        for pair, pair_lines in pairs.items()
        if 5 * word_edit_distance(*pair_lines) <= max(map(len, pair_lines))
    ]
    candidates_df = spark.createDataFrame(list(pairs), "low long, high long")
    assert 3 <= len(similar_pairs) < len(pairs)
    assert_same_rows(
        line_dedup._verify(
            encoded_df,
            line_dedup._build_fine_sketches(encoded_df),
            0.8,
            50,
            candidates_df,
        ),
        similar_pairs,
    )


def test_removes_near_duplicate_of_line_in_duplicate_rows(spark):
    words = generate_random_words(random.Random(9), 30)
    docs = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, " ".join(["changed", *words[1:]])),
    ]
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        docs[:2],
    )


def test_shared_passage_just_below_similarity_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts, original_fn = [], line_dedup._verify

    def spy(*args):
        pair_counts.append(args[-1].count())
        return original_fn(*args)

    monkeypatch.setattr(line_dedup, "_verify", spy)
    rng = random.Random(10)
    passage = generate_random_words(rng, 20)
    # A 26-word line allows five edits, so one more shared word at the same position makes two lines near-duplicates.
    prefixes = [generate_random_words(rng, 6) for _ in range(200)] + [
        [*generate_random_words(rng, 5), passage[9]]
    ]
    matching_prefixes = [
        [
            *generate_random_words(rng, i),
            prefixes[i][i],
            *generate_random_words(rng, 5 - i),
        ]
        for i in range(6)
    ]
    matching_prefixes.append([*generate_random_words(rng, 5), passage[9]])
    docs = [
        (doc_id, " ".join(prefix + passage))
        for doc_id, prefix in enumerate(prefixes + matching_prefixes)
    ]
    assert_same_rows(
        deduplicate_lines(create_corpus_df(spark, docs)).select("doc_id", "text"),
        docs[: len(prefixes)],
    )
    assert sum(pair_counts) < 5 * len(docs)


def test_each_pass_reads_only_its_own_join_keys(spark, monkeypatch):
    passes = []

    def record_pass(members_df, _):
        passes.append(members_df.select("bucket", "node"))
        return passes[-1]

    monkeypatch.setattr(line_dedup, "_with_company", record_pass)
    monkeypatch.setattr(line_dedup, "_KEYS_PER_PASS", 12)
    # Cover the minimum and maximum keys, plus the keys on and adjacent to each shard boundary.
    boundary_keys = [
        (shard << 32) // 10 - (1 << 31) + offset
        for shard in range(11)
        for offset in (-1, 0, 1)
    ][1:-2]
    lines_df = spark.createDataFrame(
        [(1, boundary_keys[::-1]), (2, [7])], "node long, buckets array<int>"
    )
    stored_df = store(
        line_dedup._shard_buckets(
            lines_df.withColumns(dict.fromkeys(line_dedup._SUMMARY_COLUMNS, lit(0)))
        )
    )
    result_df = line_dedup._find_bucket_members(stored_df, 0.8).select("bucket", "node")
    assert_same_rows(result_df, [*((bucket, 1) for bucket in boundary_keys), (7, 2)])
    read_schemas = [
        re.search(r"ReadSchema: (.*)", get_final_plan(members_df))[1]
        for members_df in passes
    ]
    assert len(passes) > 2
    assert (
        re.findall(r"buckets\d*", ",".join(read_schemas))
        == line_dedup._BUCKET_SHARD_COLUMNS
    )
