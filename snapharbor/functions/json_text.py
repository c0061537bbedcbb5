"""Column expressions for strings already validated as JSON."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    json_array_length,
    json_object_keys,
    lit,
    ltrim,
    nullif,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    to_json,
    transform,
    trim,
    when,
)

# Spark's JSON parser rejects strings over 20 million characters, so long text is split into chunks with this pattern.
TEXT_CHUNK_PATTERN = r"(?s).{1,1000000}+"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ARRAY_ENVELOPE_PATTERN = rf"(?s)\A\s*\{{\s*{_STRING_PATTERN}\s*:\s*(\[.*\])\s*\}}\s*\z"

# Group 1 captures the start of a non-ASCII escape. Group 2 captures the backslashes of any other escape.
_ESCAPE_PATTERN = r"(?i)(\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f]))|(\\\\?)"

# Matches Spark's serialization of a double where it differs from plain decimal notation.
_DOUBLE_LITERAL_PATTERN = r"-?\d+\.(?:0|\d+E-?\d+)"
_DOUBLE_DECIMALS = 340

# Spark parses a number with an exponent or over 38 digits as a double. Group 1 is the text up to the next such number.
_INEXACT_NUMBER_PATTERN = r"-?(?:[\d.]++[eE][-+]?\d++|[\d.]{39,}+)"
_NEXT_INEXACT_NUMBER_PATTERN = rf'(?s)\G((?:{_STRING_PATTERN}|[^-\d"]++|(?!{_INEXACT_NUMBER_PATTERN})[-\d.]++)*+)({_INEXACT_NUMBER_PATTERN})'
_NUMBER_TAG = secrets.token_hex(8)

# Group 1 is the text up to the next string value (skipping keys), or up to the next integer of at most 18 digits.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)
_NEXT_SHORT_INTEGER_PATTERN = (
    rf'\G((?:[^-\d"]++|{_STRING_PATTERN}|-?\d++[.eE][-+\deE]++|-?\d{{19,}}+)*+)-?\d++'
)


def to_schema_skeleton(text: Column) -> Column:
    """Replace string values with empty strings and integers with 0, except integers that may overflow a bigint.

    Keys and types are preserved, so the distinct skeletons yield the same inferred schema as the original documents.
    """
    return regexp_replace(
        regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_SHORT_INTEGER_PATTERN,
        "$1 0",
    )


def record_count(text: Column) -> Column:
    """Return the length of a JSON array, or 1 for any other JSON value."""
    return when(text.isNotNull(), coalesce(json_array_length(text), lit(1))).cast(
        "bigint"
    )


def unwrap_envelope(text: Column) -> Column:
    """Extract the array from a single-key wrapper object. Return any other JSON unchanged.

    The array is extracted as a substring rather than reserialized, so ``7.0`` does not become the integer 7.
    """
    array_text = nullif(regexp_extract(text, _ARRAY_ENVELOPE_PATTERN, 1), lit(""))
    return coalesce(when(size(json_object_keys(text)) == 1, array_text), text)


def prepend_fields(fields: Column, text: Column) -> Column:
    """Prepend the non-null fields of the struct ``fields`` to the JSON object ``text``. Keys must not overlap."""
    prefix = rtrim(to_json(fields, {"ignoreNullFields": "true"}), lit("}"))
    needs_comma = (prefix != "{") & text.contains('"')
    return concat(
        prefix, when(needs_comma, ",").otherwise(""), ltrim(text, lit("{ \t\r\n"))
    )


def to_single_line(text: Column) -> Column:
    """Remove line breaks, tabs and indentation. In valid JSON these only occur between tokens."""
    return trim(regexp_replace(text, r"[\r\n\t]\s*", ""))


def unescape_non_ascii(text: Column) -> Column:
    """Unescape non-ASCII characters in ``to_single_line`` output, leaving everything else unchanged.

    Quotes and all other escape sequences are escaped, then the text is decoded as a single JSON string. Long text is
    decoded in chunks that end before a comma, so an escape sequence is never split.
    """

    def decode_chunk(chunk: Column) -> Column:
        escaped = replace(
            regexp_replace(chunk, _ESCAPE_PATTERN, "$1$2$2"), lit('"'), lit('\\"')
        )
        return parse_json(concat(lit('"'), escaped, lit('"'))).cast("string")

    chunks = regexp_extract_all(text, lit(f"{TEXT_CHUNK_PATTERN}[^,]*+"), 0)
    return when(
        text.contains("\\u"), array_join(transform(chunks, decode_chunk), "")
    ).otherwise(text)


def quote_inexact_numbers(text: Column) -> Column:
    """Replace numbers that would lose precision when parsed with tagged strings. Return null if there are none."""
    return when(
        text.rlike(_NEXT_INEXACT_NUMBER_PATTERN),
        regexp_replace(text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'),
    )


def unquote_inexact_numbers(serialized: Column) -> Column:
    """Restore the original numeric literals tagged by ``quote_inexact_numbers``."""
    return regexp_replace(serialized, f'"{_NUMBER_TAG}([^"]*)"', "$1")


def normalize_numbers(serialized: Column) -> Column:
    """Normalize numbers in ``to_json`` output, so that ``1e2``, ``100.0`` and ``100`` all become ``100``.

    Spark has already sorted the keys and normalized whitespace, escapes and decimals. Only numbers written in
    scientific notation remain, so most documents skip the token-by-token pass.
    """

    def normalize_token(token: Column) -> Column:
        decimal_text = format_string(
            f"%.{_DOUBLE_DECIMALS}f", token.try_cast("double") + 0.0
        )
        is_double = token.rlike(rf"\A{_DOUBLE_LITERAL_PATTERN}\z")
        return when(is_double, regexp_replace(decimal_text, r"\.?0+\z", "")).otherwise(
            token
        )

    tokens = regexp_extract_all(
        serialized, lit(rf'{_STRING_PATTERN}|[-\d][-\d.E]*+|[^-\d"]++'), 0
    )
    may_contain_double = serialized.rlike(r"\.(?:0|\d+E-?\d+)(?:[,\]}]|\z)")
    return when(
        may_contain_double, array_join(transform(tokens, normalize_token), "")
    ).otherwise(serialized)
