"""The hash filter keeps exactly the records with duplicate hashes, regardless of sort batches and hash ranges."""

from collections import Counter

import pytest

from snapharbor.llm import arrays, sieve
from snapharbor.llm.batches import columns
from tests.helpers import assert_same_rows, rows


@pytest.mark.parametrize("distinct", [False, True])
def test_keeps_records_with_duplicate_hashes(spark, monkeypatch, distinct):
    def hash_in_chunks(batch):
        values, owners = columns(batch, "value", "owner")
        for start in range(0, len(batch), 50):
            yield arrays.mix_hash64(values[start : start + 50]), values[
                start : start + 50
            ], owners[start : start + 50]

    monkeypatch.setattr(sieve, "SORT_BYTES", 3000)
    value_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE pmod(hash(id), 2000) END AS value"
    records_df = spark.range(6000, numPartitions=3).selectExpr(
        value_expr, "if(id % 4 = 0, 0, id % 3) AS owner"
    )
    input_rows = rows(records_df)
    value_counts = Counter(
        value for value, _ in (set(input_rows) if distinct else input_rows)
    )
    filtered_df = sieve.filter_by_hash(
        records_df,
        hash_in_chunks,
        "hash long, value long, owner long",
        6000,
        sieve.has_company,
        distinct,
    )
    actual = rows(filtered_df.drop("hash"))
    expected = [record for record in input_rows if value_counts[record[0]] > 1]
    assert_same_rows(
        *(list(set(records)) if distinct else records for records in (actual, expected))
    )
