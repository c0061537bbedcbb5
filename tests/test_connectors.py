"""Tests for the live API client and the database connector. All keys and passwords are dummy values."""

import io
import sys
import time
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import requests
from pyspark import cloudpickle
from snapharbor.plans.monitoring.health import rate_limit_audit
from snapharbor.sources.database import Database
from tests.helpers import assert_same_rows, rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "https://api.invalid/"
API_KEY = "made-up-key"
TODAY = date(2024, 3, 1)


def fake_api(url, headers):
    if "ocid=unreachable" in url:
        raise requests.ConnectionError(f"no route with {headers}")
    if "ocid=refused" in url or headers != {"x-api-key": API_KEY}:
        return 403, f"bad key {API_KEY}"
    return 200, '{"accounts":[{"account_id":"a","character_list":[{"ocid":"별"}]}]}'


def test_nested_columns_are_written_to_database_as_json(spark):
    database = Database.of_session(spark)
    database.append(
        spark.sql("SELECT 1 AS id, named_struct('tier', array(2)) AS badge"),
        '"hyper-stat"',
    )
    assert_same_rows(
        database.read(spark, '"hyper-stat"', split_on="id"), [(1, '{"tier":[2]}')]
    )
