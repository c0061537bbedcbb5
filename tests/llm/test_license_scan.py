"""Test that the scan identifies licenses, including edited ones, without matching unrelated text."""

import random

from hypothesis import given
from hypothesis import strategies as st

from snapharbor.llm import queries
from snapharbor.llm.license_scan import patience_align, scan_licenses
from snapharbor.llm.license_templates import TEMPLATES
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import create_corpus_df, generate_random_words, read_docs


def run_license_scan(spark, docs):
    return [
        (doc_id, ",".join(licenses), terms)
        for doc_id, licenses, terms, _ in rows(
            scan_licenses(create_corpus_df(spark, docs))
        )
    ]


@given(st.permutations(range(9)))
def test_unique_words_align_as_longest_increasing_subsequence(words):
    lis_lengths = []
    for i, word in enumerate(words):
        lis_lengths.append(
            1 + max((lis_lengths[j] for j in range(i) if words[j] < word), default=0)
        )
    assert len(patience_align(words, list(range(9)))) == max(lis_lengths)


@given(st.text("abcd", max_size=15), st.text("abcd", max_size=15))
def test_alignment_pairs_equal_words_in_order(passage, template):
    pairs = patience_align(passage, template)
    assert all(passage[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )
    assert len(patience_align(template, template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    pairs = patience_align("x the cat y the z dog".split(), "the cat the dog".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (6, 3)]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(0)
    docs = [
        (
            i,
            " ".join(
                [
                    *generate_random_words(rng, 30),
                    template.text.upper(),
                    *generate_random_words(rng, 30),
                ]
            ),
        )
        for i, template in enumerate(TEMPLATES)
    ]
    assert_same_rows(
        run_license_scan(spark, docs),
        [(i, template.license, template.terms) for i, template in enumerate(TEMPLATES)],
    )


def test_edited_license_text_has_lower_coverage(spark):
    edited_text = (
        TEMPLATES[0]
        .text.replace("this software", "the Widget toolkit")
        .replace("free of charge, ", "")
    )
    ((_, _, _, [match]),) = rows(
        scan_licenses(create_corpus_df(spark, [(1, f"one two\n# {edited_text}")]))
    )
    assert (match["license"], match["start"]) == ("MIT", 2)
    assert 0.9 < match["coverage"] < 0.96


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 100_000))
    cases = [
        (1, None, "", None),
        (None, "", "", None),
        (
            2,
            "Er kam mit dem Zug under the bridge; the license was reserved for all.",
            "",
            None,
        ),
        (3, f"{long_text} Released under the MIT License.", "MIT", "permissive"),
        (
            4,
            "All rights reserved. " * 2000,
            "LicenseRef-All-Rights-Reserved",
            "reserved",
        ),
        *[
            (
                5,
                "Code under the MIT License, text CC BY-NC 4.0",
                "CC-BY-NC-4.0,MIT",
                "restricted",
            )
        ]
        * 2,
    ]
    assert_same_rows(
        run_license_scan(spark, [case[:2] for case in cases]),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert run_license_scan(spark, []) == []


def test_query_agrees_with_substring_search_for_notices(spark, sample_dir):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    licenses_by_doc = dict(
        rows(queries.document_licenses(spark, sample_dir).select("doc_id", "licenses"))
    )
    for doc_id, text in read_docs(sample_dir):
        assert all(
            name in licenses_by_doc[doc_id]
            for name, notice in notices.items()
            if notice in text
        )
        assert not licenses_by_doc[doc_id] or any(
            word in text.lower() for word in ("license", "reserved", "by-nc")
        )
