"""Detect and redact personally identifiable information (PII) using only DataFrame functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words adjust their
score. The patterns run in linear time and constant stack space, even on a megabyte of digits.
"""

from codecs import BOM_UTF32_BE
from collections import defaultdict
from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    floor,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from snapharbor.llm.corpus import let, text

CONTEXT_CHARS = 40
CONTEXT_SCORE_WEIGHT = 35

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "ticket",
    "tracking",
    "version",
)

# Space-separated country codes, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


class Recognizer(NamedTuple):
    """A detector for one kind of PII. Valid matches have a base ``score`` out of 100.

    If ``certain`` is set, valid matches are reported regardless of context. ``cue`` is a much cheaper prefilter pattern
    that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context_words: tuple[str, ...]
    certain: bool = False
    cue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            weighted, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN of uppercase letters, digits and spaces has valid mod-97 check digits."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_IBAN_FORMATS = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN_PATTERN = rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_FORMATS})\b"
_SSN_PATTERN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
# An area code and up to four digit groups. The lookbehinds prevent matching the tail of another number.
_LOCAL_PHONE_PATTERN = (
    r"(?=[(0-9])(?<![\w+)-])(?<![0-9)][ .])"
    r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3}+\b"
)

_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        isnotnull,
        85,
        ("contact", "correo", "email", "mail"),
        certain=True,
        cue="@",
    ),
    Recognizer(
        "ip", _IP_PATTERN, _is_ip, 60, ("address", "client", "host", "ip"), certain=True
    ),
    Recognizer("card", _CARD_PATTERN, _is_card, 70, _CARD_CONTEXT_WORDS, certain=True),
    Recognizer(
        "phone", _PHONE_PATTERN, _is_phone, 65, _PHONE_CONTEXT_WORDS, certain=True
    ),
    Recognizer(
        "iban", _IBAN_PATTERN, passes_mod_97, 90, ("account", "bank", "iban", "konto")
    ),
    Recognizer("ssn", _SSN_PATTERN, _is_issuable_ssn, 40, ("social security", "ssn")),
    Recognizer(
        "local_phone", _LOCAL_PHONE_PATTERN, _is_phone, 30, _PHONE_CONTEXT_WORDS
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, each with ``start``, ``end``, ``kind`` and ``score``.

    Offsets are zero-based code points with an exclusive end. Each recognizer takes the leftmost non-overlapping
    matches, and invalid matches are dropped without rescanning. Spans of different kinds may overlap. Spans are sorted
    by start, with ties broken by the order of ``recognizers``. Null or empty text yields an empty array.
    """
    return docs.select("doc_id", _find_spans(recognizers, min_score).alias("spans"))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a ``[KIND]`` placeholder. Null text stays null.

    A span contained in an earlier one gets no placeholder of its own.
    """
    redacted = let(
        _find_spans(recognizers, min_score),
        lambda spans: when(size(spans) > 0, _redact_spans(spans)).otherwise(
            col("text")
        ),
    )
    return docs.withColumn("text", redacted)


def _find_spans(recognizers: Sequence[Recognizer], min_score: int) -> Column:
    by_cue = defaultdict(list)
    for order, recognizer in enumerate(recognizers):
        by_cue[recognizer.cue].append(_apply_recognizer(recognizer, order, min_score))
    spans = concat(
        *(
            when(text().rlike(cue), concat(*cols)).otherwise(array())
            for cue, cols in by_cue.items()
        )
    )
    return transform(sort_array(spans), lambda span: span.dropFields("order"))


def _apply_recognizer(recognizer: Recognizer, order: int, min_score: int) -> Column:
    """Return one recognizer's spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(
            _prefix_scan(lengths, add),
            lambda end, i: when(
                recognizer.is_valid(matches[i]),
                struct(
                    (end - F.length(matches[i])).alias("start"),
                    lit(order).alias("order"),
                    end.alias("end"),
                    lit(recognizer.kind).alias("kind"),
                    _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                ),
            ),
        )

    def get_accepted_spans(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text(), recognizer.pattern))
        spans = let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))
        return F.filter(
            spans, lambda span: span.score >= (0 if recognizer.certain else min_score)
        )

    return let(
        regexp_extract_all(text(), lit(recognizer.pattern), 0), get_accepted_spans
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )

    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = recognizer.score + CONTEXT_SCORE_WEIGHT * (
        has_any(recognizer.context_words) - has_any(NEGATIVE_CONTEXT_WORDS)
    )
    return greatest(least(score, lit(100)), lit(0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return let(values, run_scan)


def _redact_spans(spans: Column) -> Column:
    """Replace spans with placeholders. Slicing UTF-32 (four bytes per code point) avoids a rescan for each span."""

    def redact(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            sliced_bytes = substring(utf32_text, 4 * start + 1, 4 * (stop - start))
            return decode(concat(lit(BOM_UTF32_BE), sliced_bytes), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.end > prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(array_max(max_ends), F.length(text()))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    ends = _prefix_scan(transform(spans, lambda span: span.end), greatest)
    return let(
        encode(text(), "UTF-32"),
        lambda utf32_text: let(ends, lambda max_ends: redact(utf32_text, max_ends)),
    )
