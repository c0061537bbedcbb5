"""Strict JSON parsing and typed access to the parsed values.

Spark's parser stops after the first value, so it accepts ``{} junk``, and its casts coerce ``"7"`` to 7. Here the input
must be exactly one JSON value, and a field of the wrong type reads as null without affecting other fields.
"""

import secrets
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    create_map,
    lit,
    map_keys,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

# The input is parsed as the middle element of an array, between two identical sentinels. Unless it is exactly one
# value, parsing fails or the third element is not the sentinel. The sentinel is a hash of the input with this secret
# salt, so the input cannot forge it.
_SENTINEL_SALT = secrets.randbits(63)

# Maps Spark's variant type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_with_sentinels(text: Column) -> Column:
    """Parse ``text`` wrapped in an array between two sentinels. Use ``strip_sentinels`` to extract the value."""
    sentinel = _make_sentinel(text)
    return try_parse_json(
        concat(lit('["'), sentinel, lit('",'), text, lit(',"'), sentinel, lit('"]'))
    )


def strip_sentinels(wrapped: Column) -> Column:
    """Return the parsed value, or null if the input was not exactly one JSON value."""
    return when(_sentinels_match(wrapped), try_variant_get(wrapped, "$[1]", "variant"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never null."""
    return try_variant_get(parse_with_sentinels(text), "$[2]", "string").eqNullSafe(
        _make_sentinel(text)
    )


def _make_sentinel(text: Column) -> Column:
    return xxhash64(lit(_SENTINEL_SALT), text).cast("string")


def _sentinels_match(wrapped: Column) -> Column:
    return try_variant_get(wrapped, "$[2]", "string") == try_variant_get(
        wrapped, "$[0]", "string"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of ``value``: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(
        create_map(*map(lit, chain(*_JSON_TYPES.items()))), spark_type
    )


def is_object(value: Column) -> Column:
    """Check whether ``value`` is a JSON object. Never null."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def value_at(value: Column, path: str) -> Column:
    """Return the variant at ``path``. A JSON null is preserved; only a missing field returns SQL null."""
    return try_variant_get(value, path, "variant")


def string_at(value: Column, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null. Any value casts to string, but only strings cast to binary."""
    return try_variant_get(value, path, "binary").cast("string")


def bigint_at(value: Column, path: str = "$") -> Column:
    """Return the JSON integer at ``path``, or null."""
    return when(
        schema_of_variant(value_at(value, path)) == "BIGINT",
        try_variant_get(value, path, "bigint"),
    )


def double_at(value: Column, path: str = "$") -> Column:
    """Return the JSON number at ``path`` as a double, or null."""
    return when(
        json_type(value_at(value, path)) == "number",
        try_variant_get(value, path, "double"),
    )


def array_at(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``, or null."""
    return try_variant_get(value, path, "array<variant>")


def map_at(value: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map, or null."""
    return try_variant_get(value, path, "map<string,variant>")


def object_keys(value: Column) -> Column:
    """Return the keys of a JSON object, or null. Values are read as empty structs to avoid copying them."""
    return map_keys(try_variant_get(value, "$", "map<string,struct<>>"))


def array_length_at(value: Column, path: str) -> Column:
    """Return the length of the JSON array at ``path``, or 0. As in ``object_keys``, no element is copied."""
    return zeroifnull(array_size(try_variant_get(value, path, "array<struct<>>")))


def get_typed_field(value: Column, name: str, data_type: str) -> Column:
    """Return the top-level field ``name`` if it matches ``data_type`` ('string', 'bigint' or 'double'), or null."""
    getter = {"string": string_at, "bigint": bigint_at, "double": double_at}[data_type]
    return getter(value, f"$.{name}").alias(name)


def as_record_array(value: Column) -> Column:
    """Return a JSON array's elements, or wrap any other value in a single-element array. SQL null stays null."""
    return when(value.isNotNull(), coalesce(array_at(value), array(value)))
