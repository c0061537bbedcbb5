"""Filter and deduplicate character-level API responses and parse them into documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    get,
    is_variant_null,
    isnull,
    map_filter,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    when,
)

from snapharbor.domain import REQUEST_KEY
from snapharbor.functions.calls import HTTP_OK, INVALID_JSON, is_valid_response
from snapharbor.functions.dates import format_api_date, seoul_date
from snapharbor.functions.json_text import (
    prepend_fields,
    quote_inexact_numbers,
    unquote_inexact_numbers,
)
from snapharbor.functions.json_values import (
    is_object,
    object_keys,
    map_at,
    as_record_array,
    string_at,
    value_at,
)
from snapharbor.functions.naming import table_name
from snapharbor.functions.outsize_json import (
    may_exceed_parser_limits,
    parse_oversized_json,
    unwrap_if_valid,
)
from snapharbor.operators.json_rows import once, with_parsed_json
from snapharbor.operators.keyed import latest_per_key

# Responses are ordered by time. Call IDs are not chronological and only break ties.
REPLY_ORDER = ("called_at", "call_id")

TOO_LARGE_ERROR = "valid JSON, but too large for one value"

_LEADING_NULL_DATE = r'\A\s*\{\s*"date"\s*:\s*null\s*,?'


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body of a response with status 200 and valid JSON, otherwise null."""
    return with_parsed_json(responses, when(col("http_status") == HTTP_OK, col("body")))


def oversized_body(has_failed: Column) -> Column:
    """Return the body where ``has_failed`` is true and parser size limits may be the cause, otherwise null."""
    return when(
        has_failed
        & (col("http_status") == HTTP_OK)
        & may_exceed_parser_limits(col("body")),
        col("body"),
    )


def reparse_oversized(oversized: DataFrame) -> DataFrame:
    """Reparse the few responses with an ``oversized_body`` using the slow parser. Sets ``document`` or ``failure``."""
    body = col("body")
    parsed = oversized.withColumn(
        "document", parse_oversized_json(coalesce(quote_inexact_numbers(body), body))
    )
    is_valid = unwrap_if_valid(body).isNotNull()
    failure = when(~is_valid, INVALID_JSON).when(isnull("document"), TOO_LARGE_ERROR)
    return parsed.withColumn("failure", failure).withColumn(
        "document", when(isnull("failure"), col("document"))
    )


def valid_replies(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200 and valid JSON, adding their parsed ``document``."""
    parsed = with_parsed_json(
        responses.filter(col("http_status") == HTTP_OK), col("body")
    )
    return parsed.filter(col("document").isNotNull())


def character_object_replies(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the valid responses from ``endpoints`` that have an ``ocid`` and a JSON object body."""
    filtered = responses.filter(
        col("data_nm").isin(*endpoints) & col("ocid").isNotNull()
    )
    return valid_replies(filtered).filter(is_object(col("document")))


def latest_daily_documents(
    responses: DataFrame, endpoint: str, fields: Sequence[Column]
) -> DataFrame:
    """Return ``fields`` of the latest JSON object from ``endpoint`` for each character and request date.

    The fields are extracted from ``document`` first to avoid shuffling response bodies.
    """
    key = ("ocid", "request_date")
    return latest_per_key(
        character_object_replies(responses, endpoint).select(
            *key, *REPLY_ORDER, *fields
        ),
        key,
        REPLY_ORDER,
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate per request: the ``replies`` count, ``first_success_at``, ``last_called_at`` and ``last_status``."""
    checked = responses.withColumn(
        "succeeded_at", when(is_valid_response(), col("called_at"))
    )
    return checked.groupBy(*REQUEST_KEY).agg(
        count("*").alias("replies"),
        F.min("succeeded_at").alias("first_success_at"),
        F.max("called_at").alias("last_called_at"),
        max_by("http_status", struct(*REPLY_ORDER)).alias("last_status"),
    )


def enriched_documents(responses: DataFrame) -> DataFrame:
    """Explode each response's parsed ``document`` into records and enrich each object with its ocid and date.

    The API omits the ID from its documents and returns a null date for the current day. The ocid is therefore set from
    the request, and a null date is replaced with the call date; a missing date is not added. Each row gets
    ``record_no``, ``table_nm``, the record as a JSON string in ``document``, and the record's ``doc_ocid``,
    ``doc_date`` and ``fields`` count. A response without a document produces one row with a null record.
    """
    record = col("_record")
    is_object_record = col("_keys").isNotNull()
    new_ocid = col("_set.ocid")
    new_date = col("_set.date")
    overrides = struct(
        when(is_object_record, col("ocid")).alias("ocid"),
        when(
            is_variant_null(value_at(record, "$.date")),
            format_api_date(seoul_date("called_at")),
        ).alias("date"),
    )
    adds_ocid = new_ocid.isNotNull() & ~array_contains("_keys", "ocid")
    enriched = prepend_fields(col("_set"), col("_kept"))
    columns = {
        "record_no": col("record_no").cast("bigint") + 1,
        "table_nm": table_name("data_nm"),
        "doc_ocid": coalesce(new_ocid, string_at(record, "$.ocid")),
        "doc_date": coalesce(new_date, string_at(record, "$.date")),
        "fields": array_size("_keys") + adds_ocid.cast("bigint"),
        "document": when(is_object_record, enriched).otherwise(
            unquote_inexact_numbers(to_json(_lossless_record()))
        ),
    }
    document = col("document")
    return (
        responses.withColumn("_text", when(is_object(document), col("body")))
        .withColumn(
            "_exact",
            when(
                isnull("_text") & document.isNotNull(),
                as_record_array(_parse_json_lossless(col("body"))),
            ),
        )
        .select(
            "*",
            posexplode(coalesce(as_record_array(document), array(document))).alias(
                "record_no", "_record"
            ),
        )
        .withColumn("_exact", get("_exact", "record_no"))
        .withColumn("_keys", once(object_keys(record)))
        .withColumn("_set", once(overrides))
        .withColumn("_kept", _retained_fields_json())
        .withColumns(columns)
        .drop("body", "_text", "_exact", "_record", "_keys", "_set", "_kept")
    )


def _parse_json_lossless(text: Column) -> Column:
    return try_parse_json(quote_inexact_numbers(text))


def _lossless_record() -> Column:
    """Return ``_record`` in a form that serializes losslessly. Only bodies with inexact numbers are reparsed."""
    return coalesce("_exact", _parse_json_lossless(col("_text")), "_record")


def _retained_fields_json() -> Column:
    """Return the ``_record`` object as a JSON string, excluding the keys that are non-null in ``_set``.

    Serializing costs several times as much as parsing, so the original ``_text`` is reused when it is available and
    at most a leading null date needs removing. This covers nearly all records.
    """
    text = col("_text")
    sets_ocid = col("_set.ocid").isNotNull()
    sets_date = col("_set.date").isNotNull()
    needs_serialization = (
        text.isNull()
        | sets_ocid & array_contains("_keys", "ocid")
        | sets_date & ~text.rlike(_LEADING_NULL_DATE)
    )
    retained_fields = map_filter(
        map_at(_lossless_record()),
        lambda key, _: ~(sets_ocid & (key == "ocid") | sets_date & (key == "date")),
    )
    return (
        when(needs_serialization, unquote_inexact_numbers(to_json(retained_fields)))
        .when(sets_date, regexp_replace(text, _LEADING_NULL_DATE, "{"))
        .otherwise(text)
    )
