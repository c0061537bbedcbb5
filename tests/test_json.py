"""Tests for JSON handling, using Python's parser as the reference. Malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from snapharbor.functions import json_text, json_values
from snapharbor.operators.json_rows import flatten_json, with_parsed_json
from snapharbor.operators.replies import enriched_documents, valid_replies
from tests.helpers import assert_same_rows, create_df, rows

JSON_STRINGS = st.text('ab"\\u00e9/~{}[],: \n\té별😀', max_size=8)
JSON_KEYS = JSON_STRINGS | st.sampled_from(["date", "ocid"])
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**53), 2**53)
    | st.floats(-1e30, 1e30)
    | JSON_STRINGS
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(JSON_KEYS, inner),
    max_leaves=8,
)
SERIALIZATION_OPTIONS = [
    {"ensure_ascii": False},
    {"indent": "\t"},
    {"separators": (",", ":"), "sort_keys": True},
]

given_json_values = given(values=st.lists(JSON_VALUES, min_size=30, max_size=40))
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, texts, expression):
    """Evaluate ``expression`` for each text, in input order. It may reference the ``text`` and ``document`` columns."""
    indexed_df = create_df(spark, "number int, text string", list(enumerate(texts)))
    result = with_parsed_json(indexed_df, col("text")).select("number", expression)
    return [value for _, value in sorted(rows(result))]


def spellings(values):
    return [
        json.dumps(value, **options)
        for value in values
        for options in SERIALIZATION_OPTIONS
    ]


def test_valid_json_requires_exactly_one_value(spark):
    valid = [
        "null",
        " 1 ",
        '"a"',
        "{}\r\n",
        "[1e2,-0]",
        '{"a":1,"a":2}',
        "[" * 500 + "]" * 500,
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "1 2",
        "1,2",
        "1,0]",
        "1],[2",
        "[1]]",
        "[1,]",
        '{"a":1,}',
        "NaN",
        "01",
    ]
    invalid += ["{'a':1}", '"a\tb"', '"open', "\ufeff{}", "/**/1", "tru", '"a","b":1']
    invalid += ['[1],"end",[2]', '1,"end"]', "1,null", '1,"0"] junk']
    expected = [True] * len(valid) + [False] * len(invalid)
    assert (
        evaluate(spark, valid + invalid, json_values.is_json(col("text"))) == expected
    )
    assert evaluate(spark, valid + invalid, col("document").isNotNull()) == expected


def test_get_typed_field_returns_null_on_type_mismatch(spark):
    texts = [
        f'{{"x":{value}}}'
        for value in ("7", '"7"', "7.0", "7e0", "true", "null", "[7]", "1" + "0" * 19)
    ] + ["7"]

    def read_field(data_type):
        return evaluate(
            spark, texts, json_values.get_typed_field(col("document"), "x", data_type)
        )

    assert read_field("bigint") == [7, None, None, None, None, None, None, None, None]
    assert read_field("string") == [None, "7", None, None, None, None, None, None, None]
    assert read_field("double") == [7.0, None, 7.0, 7.0, None, None, None, 1e19, None]


def test_unwrap_envelope_requires_single_key_with_array_value(spark):
    unwrapped = {
        '{"k":[{"a":7.0}]}': '[{"a":7.0}]',
        ' {\n"\\"[": [] } ': "[]",
        '{"":[[1]]}': "[[1]]",
    }
    unchanged = [
        "{}",
        '{"a":[1],"b":[2]}',
        '{"k":{"x":[1]}}',
        '{"k":"[1]"}',
        '{"k":null}',
        "[1]",
        '"{\\"k\\":[]}"',
    ]
    result = evaluate(
        spark, [*unwrapped, *unchanged], json_text.unwrap_envelope(col("text"))
    )
    assert result == [*unwrapped.values(), *unchanged]


@fast_settings
@given_json_values
def test_landed_json_is_single_line_unescaped_and_equivalent(spark, values):
    texts = spellings(values)
    landed = evaluate(
        spark,
        texts,
        json_text.unescape_non_ascii(json_text.to_single_line(col("text"))),
    )
    for original, actual in zip(texts, landed, strict=True):
        expected = json.dumps(json.loads(original), ensure_ascii=False)
        assert json.dumps(json.loads(actual), ensure_ascii=False) == expected
        assert actual.replace(" ", "") == expected.replace(" ", "")


def test_unpaired_surrogate_stays_escaped(spark):
    text = '["\\ud83d\\u00E9","\\\\u00e9"]'
    assert evaluate(spark, [text], json_text.unescape_non_ascii(col("text"))) == [
        '["\\ud83dé","\\\\u00e9"]'
    ]


def test_multi_chunk_text_is_fully_unescaped(spark):
    names = ["별😀\\u"] * 150_000
    (landed,) = evaluate(
        spark, [json.dumps(names)], json_text.unescape_non_ascii(col("text"))
    )
    assert set(landed[1:-1].split(", ")) == {'"별😀\\\\u"'} and len(
        json.loads(landed)
    ) == len(names)


def test_equal_numbers_normalize_to_same_representation(spark):
    texts = [
        '[100,0,0.0000001,"1.0",1' + "0" * 30 + "]",
        '[1e2,-0e0,1E-7,"1.0",1e30]',
        '[100.0,-0.0,1e-7,"1.0",1E30]',
    ]
    assert (
        evaluate(spark, texts, json_text.normalize_numbers(to_json("document")))
        == [texts[0]] * 3
    )


@fast_settings
@given_json_values
def test_flatten_json_matches_recursive_traversal(spark, values):
    def iter_leaves(value, path):
        children = (
            value.items()
            if isinstance(value, dict)
            else enumerate(value) if isinstance(value, list) else ()
        )
        for key, child in (children := list(children)):
            yield from iter_leaves(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
        if not children:
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value) if isinstance(value, bool) else None
            )
            yield path, text, float(value) if type(value) in (int, float) else None

    documents = create_df(
        spark, "number int, body string", list(enumerate(map(json.dumps, values)))
    )
    expected = [
        (index, *leaf)
        for index, value in enumerate(values)
        for leaf in iter_leaves(value, "")
    ]
    assert_same_rows(flatten_json(documents, "body").drop("json_type"), expected)


@fast_settings
@given_json_values
def test_enrichment_only_sets_ocid_and_fills_null_date(spark, values):
    def enrich(record, ocid):
        if not isinstance(record, dict):
            return record
        new_date = (
            {"date": "2024-03-01T00:00+09:00"} if record.get("date", "") is None else {}
        )
        return {**record, **new_date, **({} if ocid is None else {"ocid": ocid})}

    objects = [
        {},
        {"date": None},
        {"date": None, "a": {"date": None}},
        {"a": "}", "date": None},
        {"ocid": None},
    ]
    seoul_midnight = datetime(2024, 2, 29, 15, tzinfo=UTC)
    calls = [
        (body, ocid)
        for body in spellings([*values, *objects, objects])
        for ocid in ('o"별', None)
    ]
    replies = create_df(
        spark,
        "call_id bigint, body string, ocid string, data_nm string, called_at timestamp, http_status int",
        [
            (call_id, *call, "a/b-c", seoul_midnight, 200)
            for call_id, call in enumerate(calls)
        ],
    )
    enriched = enriched_documents(valid_replies(replies)).select(
        "call_id", "record_no", "document"
    )
    expected = {
        (call_id, record_no): enrich(record, ocid)
        for call_id, (body, ocid) in enumerate(calls)
        for record_no, record in enumerate(
            json.loads(body if body.startswith("[") else f"[{body}]"), start=1
        )
    }
    assert {
        (call_id, record_no): json.loads(text)
        for call_id, record_no, text in rows(enriched)
    } == expected


def test_enrichment_preserves_numbers_not_representable_as_double(spark):
    numbers = f'"a":[1e999,-{"1" * 45},true,-2.5,"1e5"]'
    replies = create_df(
        spark,
        "body string, ocid string, data_nm string, called_at timestamp, http_status int",
        [
            (body, "o", "a/b", None, 200)
            for body in (f'{{"ocid":1e2,{numbers}}}', f"[{{{numbers}}},1E-999]")
        ],
    )
    enriched = enriched_documents(valid_replies(replies)).select("document")
    assert_same_rows(enriched, [(f'{{"ocid":"o",{numbers}}}',)] * 2 + [("1E-999",)])
