"""PII detection matches a plain regex reference implementation. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from snapharbor.llm import queries
from snapharbor.llm.personal_data import find_pii, redact_pii
from tests.helpers import assert_same_rows, get_final_plan, rows
from tests.llm.corpora import create_corpus_df, read_docs


def is_card(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def detect_pii_spans(spark, texts):
    return [
        spans
        for _, spans in sorted(
            rows(find_pii(create_corpus_df(spark, list(enumerate(texts)))))
        )
    ]


def test_context_independent_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = ["a@b.cd", "_x", "@", ".", " ", "-", "+", "1.2.3.4", "0" * 12, "256"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 555-0100", "🙂", "é", "\n"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(1500)
    ]
    docs += [
        (None, "a@b.cd_e@f.gh"),
        (1, None),
        (2, "1.2.3.99999999999"),
        (2, "1.2.3.99999999999"),
    ]
    actual = [
        (
            doc_id,
            tuple(
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] in REFERENCE_DETECTORS
            ),
        )
        for doc_id, spans in rows(find_pii(create_corpus_df(spark, docs)))
    ]
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in docs]
    )


def test_checksums_and_context_determine_pii_type_and_score(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 90)],
        "pay GB83 WEST 1234 5698 7654 32 NOW": [],
        "SSN: 123-45-6789": [("ssn", 75)],
        "123-45-6789": [],
        "SSN: 666-45-6789": [],
        "call me on (555) 555-0100.": [("local_phone", 65)],
        "call about order 555-555-0100": [],
        "call +1 (555) 555-0100": [("phone", 100)],
        "visa 4111111111111111": [("card", 100)],
        "invoice 4111111111111111": [("card", 35)],
        "visa 4111111111111112": [],
    }
    spans_per_doc = detect_pii_spans(spark, list(cases))
    assert [
        [(span["kind"], span["score"]) for span in spans] for spans in spans_per_doc
    ] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.cd" * 10_000,
    ]
    spans_per_doc = detect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 1, 10_000]
    assert spans_per_doc[-1][-1]["end"] == len(texts[-1])


def test_redaction_replaces_only_pii_spans(spark):
    cases = [
        ("🙂 a@b.cd\ufeffé 1.2.3.4", "🙂 [EMAIL]\ufeffé [IP]"),
        ("x1.2.3.4@b.cd, then 5.6.7.8!", "[EMAIL], then [IP]!"),
        ("+1 555 555 0100@b.cd end", "[PHONE][EMAIL] end"),
        ("nothing", "nothing"),
        ("", ""),
        (None, None),
    ]
    input_df, expected_df = (
        create_corpus_df(spark, list(enumerate(texts))) for texts in zip(*cases)
    )
    assert_same_rows(redact_pii(input_df), expected_df)
    assert redact_pii(create_corpus_df(spark, [])).count() == 0


def test_query_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    expected = []
    for doc_id, text in read_docs(sample_dir):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, REFERENCE_DETECTORS),
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert not any(
        operator in get_final_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
