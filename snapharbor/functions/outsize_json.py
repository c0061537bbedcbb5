"""Fallback parser for the few documents that Spark's JSON parser rejects for size rather than syntax.

Spark limits strings to 20 million characters, keys to 50,000, numbers to 1,000 digits and nesting to 1,000 levels.
Python's parser has no such limits but is slow, so jobs only use it on rejected documents that match
``may_exceed_parser_limits``.
"""

import json
import json.scanner
import re
import sys
from collections.abc import Callable
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.errors import PySparkValueError
from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, regexp_count, rtrim, udf
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_KEY_PATTERN = re.compile(r'\s*\{\s*"(?:[^"\\]++|\\.)*+"\s*:', re.DOTALL)
_MAX_VARIANT_BYTES = 128 << 20

# Spark traverses variants recursively, so much deeper nesting would overflow a task's stack and fail the job.
_MAX_VARIANT_DEPTH = 2_000


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder with wider offsets. PySpark's three-byte offsets allow only an eighth of Spark's maximum size."""

    _depth = 0

    def _process_parsed_json(self, parsed: object) -> None:
        if self._depth > _MAX_VARIANT_DEPTH:
            raise RecursionError("too deep for one Spark value")
        self._depth += 1
        super()._process_parsed_json(parsed)
        self._depth -= 1

    def _get_integer_size(self, value: int) -> int:
        return max(-(-value.bit_length() // 8), 1)


def may_exceed_parser_limits(text: Column) -> Column:
    """Flag all valid JSON that reaches one of Spark's parser limits, with few false positives."""
    n_containers = regexp_count(text, lit(r"[\[{]"))
    is_truncated = text.startswith("[") & ~rtrim(text, lit(" \t\r\n")).endswith("]")
    is_large = (
        (octet_length(text) >= 50_000)
        | (n_containers >= 999)
        | text.rlike("(?<![0-9])[0-9]{333}")
    )
    return ~is_truncated & is_large


def unwrap_if_valid(text: Column) -> Column:
    """Unwrap valid JSON of any size like ``json_text.unwrap_envelope``. Return null for malformed input."""
    return udf(_unwrap_if_valid, "string", useArrow=True)(text)


def parse_oversized_json(text: Column) -> Column:
    """Parse JSON into a variant with no string length limit. Return null if malformed, too large or too deep."""
    return udf(_parse_variant, VariantType(), useArrow=False)(text)


def _unwrap_if_valid(text: str | None) -> str | None:
    if text is None:
        return None
    # The C scanner would overflow its stack on deep nesting. ``int`` rejects NaN and Infinity.
    decoder = json.JSONDecoder(
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=int,
        object_pairs_hook=tuple,
    )
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    try:
        value = _parse_with_raised_recursion_limit(decoder.decode, text)
    except ValueError:
        return None
    is_envelope = (
        isinstance(value, tuple) and len(value) == 1 and isinstance(value[0][1], list)
    )
    return (
        text[_FIRST_KEY_PATTERN.match(text).end() : text.rindex("}")]
        if is_envelope
        else text
    )


def _parse_number(spelling: str) -> Decimal:
    """Parse a numeric literal, rejecting non-ASCII digits, which the pure-Python scanner accepts but JSON does not."""
    return Decimal(spelling.encode("ascii").decode())


def _parse_variant(text: str | None) -> VariantVal | None:
    try:
        return _unwrap_if_valid(text) and VariantVal(
            *_parse_with_raised_recursion_limit(
                _LargeVariantBuilder(_MAX_VARIANT_BYTES).build, text
            )
        )
    except (PySparkValueError, ValueError, OverflowError, RecursionError):
        return None


def _parse_with_raised_recursion_limit(
    parse: Callable[[str], object], text: str
) -> object:
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return parse(text)
    finally:
        sys.setrecursionlimit(original_limit)
