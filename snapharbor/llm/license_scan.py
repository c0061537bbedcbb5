"""Detect license text in documents by aligning them with templates using the patience diff algorithm.

Words that occur exactly once in both a passage and a template are anchors. The longest subsequence of anchors that
increases on both sides is aligned, and the gaps between them are aligned in the same way, since a word that is common
overall is often unique within a gap. Coverage is the fraction of the template's words that are aligned.

The templates are serialized with each task and documents are scanned within their partition, so there is no shuffle.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    make_valid_utf8,
    sort_array,
    when,
)

from snapharbor.llm import arrays
from snapharbor.llm.batches import KernelOutput, map_batches
from snapharbor.llm.corpus import text
from snapharbor.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from snapharbor.llm.texts import split_normalized_words

AlignedPairs = list[tuple[int, int]]


class _Match(NamedTuple):
    n_aligned: int
    coverage: float
    start: int
    end: int
    template: LicenseTemplate


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive category (``terms``) and all ``matches``.

    Each match has ``license``, ``terms``, ``coverage``, and ``start`` and ``end`` word offsets; case and punctuation
    are ignored. A match must reach ``min_coverage``, align all of its template's required keywords, and span at most
    twice as many words as it aligns. Overlaps are resolved by most aligned words, then highest coverage, then shortest
    span, then template order. Null, empty or unlicensed text yields empty lists and null ``terms``.
    """
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text()).alias("text")
    )
    schema = "doc_id long, matches array<struct<license string, terms string, coverage double, start int, end int>>"
    scanned = map_batches(
        texts,
        _match_templates,
        schema,
        index=_TemplateIndex(templates),
        min_coverage=min_coverage,
    )
    strictest_category = coalesce(
        *(
            when(array_contains("matches.terms", category), category)
            for category in reversed(LICENSE_CATEGORIES)
        )
    )
    licenses = sort_array(array_distinct("matches.license"))
    return scanned.select(
        "doc_id",
        licenses.alias("licenses"),
        strictest_category.alias("terms"),
        "matches",
    )


def patience_align(
    passage: Sequence[Hashable], template: Sequence[Hashable]
) -> AlignedPairs:
    """Return index pairs of matching words, increasing on both sides. Gaps without anchors align on equal endpoints."""
    aligned = []
    gaps = [(range(len(passage)), range(len(template)))]
    while gaps:
        passage_span, template_span = gaps.pop()
        if not (passage_span and template_span):
            continue
        passage_unique, template_unique = _unique_words(
            passage, passage_span
        ), _unique_words(template, template_span)
        anchors = [
            (pos, template_unique[word])
            for word, pos in passage_unique.items()
            if word in template_unique
        ]
        # Try the endpoint next to an aligned word first, so the match does not extend into the surrounding text.
        endpoints = [
            (passage_span[side], template_span[side])
            for side in ((-1, 0) if passage_span.start == 0 else (0, -1))
        ]
        new_pairs = (
            _longest_increasing_subsequence(anchors)
            or [(i, j) for i, j in endpoints if passage[i] == template[j]][:1]
        )
        if new_pairs:
            aligned += new_pairs
            bounds = [
                (passage_span.start - 1, template_span.start - 1),
                *new_pairs,
                (passage_span.stop, template_span.stop),
            ]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def _unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _longest_increasing_subsequence(anchors: AlignedPairs) -> AlignedPairs:
    """Return the longest subsequence of anchors with increasing template positions, using patience sorting."""
    pile_tops, predecessors = [], {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        predecessors[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


class _TemplateIndex:
    """Template words and required keywords, encoded as token IDs in a shared vocabulary."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self.templates = templates
        words = split_normalized_words(
            pa.array(
                [
                    part
                    for template in templates
                    for part in (template.text, template.marks)
                ],
                pa.string(),
            )
        )
        self.vocabulary = arrays.HashSet(words.hashes())
        token_ids = np.split(
            self.vocabulary.find(words.hashes())[1], words.offsets[1:-1]
        )
        self.words = token_ids[::2]
        self.marks = [np.unique(keyword_ids) for keyword_ids in token_ids[1::2]]
        if not all(
            len(keyword_ids) and np.isin(keyword_ids, word_ids).all()
            for word_ids, keyword_ids in zip(self.words, self.marks)
        ):
            raise ValueError(
                "every template needs marks, and they must be words of its text"
            )


def _match_templates(
    batch: pa.RecordBatch, index: _TemplateIndex, min_coverage: float
) -> KernelOutput:
    words = split_normalized_words(batch["text"])
    known_positions, known_ids = index.vocabulary.find(words.hashes())
    token_ids = np.full(words.offsets[-1], -1)
    token_ids[known_positions] = known_ids
    token_counts = np.bincount(known_ids, minlength=len(index.vocabulary.hashes))

    matches_by_row = [[] for _ in range(len(batch))]
    for template, template_words, keyword_ids in zip(
        index.templates, index.words, index.marks
    ):
        if not token_counts[keyword_ids].all():
            continue
        rarest_keyword = keyword_ids[token_counts[keyword_ids].argmin()]
        keyword_positions = known_positions[known_ids == rarest_keyword]
        for row, pos in zip(words.rows_of(keyword_positions), keyword_positions):
            start, stop = words.offsets[row : row + 2]
            matches = _align_around_keyword(
                token_ids[start:stop],
                pos - start,
                template_words.tolist(),
                set(keyword_ids),
                min_coverage,
            )
            matches_by_row[row] += (_Match(*match, template) for match in matches)

    yield batch["doc_id"], pa.array(
        [
            [_match_to_dict(match) for match in _best(matches)]
            for matches in matches_by_row
        ]
    )


def _align_around_keyword(
    words: np.ndarray,
    keyword_pos: int,
    template_words: list[int],
    keyword_ids: set[int],
    min_coverage: float,
) -> Iterator[tuple[int, float, int, int]]:
    """Yield ``(n_aligned, coverage, start, end)`` for each template match around the keyword at ``keyword_pos``."""
    max_margin = len(template_words) // 2 + 1
    min_aligned = min_coverage * len(template_words) - 1e-9
    for template_pos in (
        pos for pos, word in enumerate(template_words) if word == words[keyword_pos]
    ):
        # Also try without a margin: a notice repeated back to back has no unique words in the wider window.
        for margin in (max_margin, 0):
            start = max(keyword_pos - template_pos - margin, 0)
            passage = words[
                start : keyword_pos - template_pos + len(template_words) + margin
            ].tolist()
            if (
                not keyword_ids.issubset(passage)
                or (Counter(passage) & Counter(template_words)).total() < min_aligned
            ):
                break
            pairs = patience_align(passage, template_words)
            is_covered = len(pairs) >= min_aligned and keyword_ids <= {
                template_words[pos] for _, pos in pairs
            }
            if is_covered and pairs[-1][0] - pairs[0][0] < 2 * len(pairs):
                yield len(pairs), len(pairs) / len(template_words), start + pairs[0][
                    0
                ], start + pairs[-1][0] + 1


def _best(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.n_aligned, -m.coverage, m.end - m.start)
    ):
        insert_pos = bisect_left(selected, match.end, key=lambda m: m.start)
        if insert_pos == 0 or selected[insert_pos - 1].end <= match.start:
            selected.insert(insert_pos, match)
    return selected


def _match_to_dict(match: _Match) -> dict:
    license_name, category, *_ = match.template
    return {
        "license": license_name,
        "terms": category,
        "coverage": match.coverage,
        "start": match.start,
        "end": match.end,
    }
