"""Filter out low-quality documents with a short-circuiting rule cascade, using only DataFrame functions.

A document is dropped at the first rule that rejects it, so rule order affects the cost but never the result. The
cheapest order is by descending rejection rate per unit of cost. Both are measured on a sample of the corpus.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    avg,
    col,
    explode,
    flatten,
    inline,
    java_method,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from snapharbor.llm.corpus import let, text

SAMPLE_ROWS = 1_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMetrics(NamedTuple):
    """Column expressions for a text's metrics. Spark computes only those used by the rules it evaluates."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_lines: Column
    n_dup_lines: Column
    n_repeat_words: Column


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], Column]


class RuleEstimate(NamedTuple):
    rule: QualityRule
    rejected_share: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda doc: doc.n_words < 50),
    QualityRule(
        "repeated_words", lambda doc: 100 * doc.n_repeat_words > 50 * doc.n_words
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda doc: 10 * doc.n_symbols > doc.n_words),
    QualityRule("repeated_lines", lambda doc: 2 * doc.n_dup_lines > doc.n_lines),
    QualityRule(
        "word_length",
        lambda doc: ~doc.word_chars.between(2 * doc.n_words, 15 * doc.n_words),
    ),
    QualityRule(
        "capitals",
        lambda doc: 2 * _count_matched_chars(doc.text, r"\p{Lu}+") > doc.word_chars,
    ),
)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged.

    Rows are evaluated independently. Null or empty text counts as too short.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows))
    return docs.filter(
        ~_apply_to_metrics(lambda metrics: is_rejected(metrics, ordered_rules))
    )


def build_quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, and the ``base_failed`` and ``kept`` flags for each row.

    ``base_failed`` marks rows that fail any of the ``BASE_RULES``; ``kept`` marks rows that pass those and ``rules``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    the words covered by repeated trigrams. Null or empty text has all counts 0 and is rejected.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows))
    counts = _apply_to_metrics(
        lambda metrics: struct(
            *(getattr(metrics, name).alias(name) for name in COUNT_COLUMNS)
        )
    )
    with_counts = docs.select("doc_id", "text", inline(array(counts)))
    precomputed_metrics = _compute_metrics(_split_words())._replace(
        **{name: col(name) for name in COUNT_COLUMNS}
    )
    base_failed = is_rejected(precomputed_metrics, BASE_RULES)
    passes_rules = ~base_failed & ~is_rejected(precomputed_metrics, ordered_rules)
    return with_counts.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
    )


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate each rule's rejection rate and cost on about ``sample_rows`` random rows, timed on the executors."""

    def profile_rules(metrics: TextMetrics) -> Column:
        results = [lit(False), *(rule.rejects(metrics) for rule in rules)]
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        return array(
            *(
                struct(result.cast("int").alias("rejects"), clock.alias("at"))
                for result in results
            )
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    trials = sample.select(
        explode(array(_apply_to_metrics(profile_rules))).alias("trial")
    )
    intervals = [(col("trial")[i], col("trial")[i + 1]) for i in range(len(rules))]
    agg_exprs = [
        array(avg(after.rejects), avg(after.at - before.at))
        for before, after in intervals
    ]
    (rule_stats,) = trials.agg(array(*agg_exprs)).first()
    return [
        RuleEstimate(rule, rate or 0.0, cost or 0.0)
        for rule, (rate, cost) in zip(rules, rule_stats)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejection rate per unit of cost. Rules with no rejections go last, cheapest first."""
    ranked = sorted(
        estimates,
        key=lambda est: (
            -est.rejected_share / max(est.nanoseconds, 1),
            est.nanoseconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def is_rejected(metrics: TextMetrics, rules: Sequence[QualityRule]) -> Column:
    """Check whether any of ``rules`` rejects the text, short-circuiting at the first rejection."""
    cascade = lit(False)
    for rule in reversed(rules):
        cascade = when(rule.rejects(metrics), True).otherwise(cascade)
    return cascade


def _split_words() -> Column:
    return array_remove(split(text(), r"\s+"), "")


def _apply_to_metrics(func: Callable[[TextMetrics], Column]) -> Column:
    return let(_split_words(), lambda words: func(_compute_metrics(words)))


def _compute_metrics(words: Column) -> TextMetrics:
    lines = F.filter(split(text(), "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matched_chars(text(), "[#*$%&|<>]+"),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines,
            lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines)),
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return TextMetrics(
        text(), **{name: count.cast("long") for name, count in counts.items()}
    )


def _count_matched_chars(value: Column, pattern: str) -> Column:
    return (length(value) - length(regexp_replace(value, pattern, ""))).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n) with no shuffle."""
    n_windows = size(words) - 2
    trigrams = arrays_zip(*(F.slice(words, start, n_windows) for start in (1, 2, 3)))
    windows = transform(
        trigrams,
        lambda trigram, i: struct(xxhash64(trigram).alias("hash"), i.alias("at")),
    )

    def count_covered_words(ordered: Column) -> Column:
        duplicates = F.filter(
            sequence(lit(1), n_windows - 1),
            lambda i: ordered[i].hash == ordered[i - 1].hash,
        )
        offsets = [(lag, shift) for lag in (0, 1) for shift in (0, 1, 2)]
        positions = transform(
            duplicates,
            lambda i: array(*(ordered[i - lag].at + shift for lag, shift in offsets)),
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(windows), count_covered_words)
