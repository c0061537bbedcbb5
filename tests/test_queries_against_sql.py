"""Tests that deterministic queries match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapharbor.plain_sql import has_plain_sql, plain_sql
from snapharbor.registry import all_queries
from tests.helpers import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, since a single small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(folders[tables], plain_sql(name))
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
