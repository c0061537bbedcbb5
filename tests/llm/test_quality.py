"""Tests for quality metrics, rule ordering by measured cost and selectivity, and short-circuiting on rejection."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col, raise_error, repeat, sha2, when

from snapharbor.llm import queries
from snapharbor.llm.quality import (
    RULES,
    QualityRule,
    RuleEstimate,
    estimate_rules,
    is_rejected,
    filter_by_quality,
    order_rules,
    build_quality_report,
)
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.corpora import (
    run_reference_sql,
    create_corpus_df,
    generate_edge_case_corpus,
    generate_random_words,
    split_words,
)


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        "a\n \n \na\na \na\r\n<b>|&",
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
    ]
    docs = generate_edge_case_corpus(1) + list(enumerate(texts, 500))
    report_df = build_quality_report(create_corpus_df(spark, docs))
    assert_same_rows(
        report_df.drop("kept"), [(doc_id, *counts(text)) for doc_id, text in docs]
    )
    assert report_df.filter("base_failed AND kept").count() == 0


def test_filters_out_documents_violating_each_rule(spark):
    words = generate_random_words(random.Random(0), 100)
    valid_texts = [" ".join(words[:50]), " ".join(words[:75] + words[:25])]
    low_quality_texts = [
        " ".join(words[:49]),
        " ".join(words[:74] + words[:25]),
        "$$ ".join(words),
        " ".join(words) + "".join(f"\n{line}" for line in "abacbcabbccaa"),
        " ".join(word * 6 for word in words),
        " ".join(words).upper(),
        None,
        "",
    ]
    valid_docs = [(1, valid_texts[0]), (1, valid_texts[0]), (None, valid_texts[1])]
    assert_same_rows(
        filter_by_quality(
            create_corpus_df(spark, valid_docs + list(enumerate(low_quality_texts, 2)))
        ),
        create_corpus_df(spark, valid_docs),
    )
    assert (
        filter_by_quality(create_corpus_df(spark, [])).count()
        == build_quality_report(create_corpus_df(spark, [])).count()
        == 0
    )


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    slow_rule = QualityRule(
        "slow",
        lambda doc: (sha2(repeat(doc.text, 500_000), 512) != "") & (doc.n_words > 1),
    )
    fast_rule = QualityRule("quick", lambda doc: doc.n_words > 1)
    estimates = estimate_rules(
        create_corpus_df(
            spark, list(enumerate(["one", "one", "one", "two words"] * 10))
        ),
        [slow_rule, fast_rule],
    )
    assert [estimate.rejected_share for estimate in estimates] == [0.25, 0.25]
    assert order_rules(estimates) == [fast_rule, slow_rule]


def test_rules_are_ordered_by_rejections_per_cost():
    estimates = [
        RuleEstimate(*fields)
        for fields in zip(RULES, (0.0, 0.5, 0.1, 0.0), (9, 100, 10, 1))
    ]
    assert order_rules(estimates) == [RULES[i] for i in (2, 1, 3, 0)]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        QualityRule("first", lambda _: col("id") >= 0),
        QualityRule("second", lambda _: raise_error("reached").isNull()),
    ]
    assert spark.range(3).filter(is_rejected(None, rules)).count() == 3


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    report_df = queries.document_quality(spark, sample_dir)
    assert_same_rows(report_df, run_reference_sql(sample_dir, "document_quality"))
    assert not any(
        operator in get_final_plan(report_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = queries.document_quality(spark, sample_dir).join(labels_df, "doc_id")
    pass_rate = avg(when(~col("base_failed"), col("kept").cast("int")))
    pass_rate_by_label = dict(labelled_df.groupBy("quality").agg(pass_rate).collect())
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05
