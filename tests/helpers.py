"""Test helpers for building small DataFrames, running SQL in DuckDB and comparing results."""

import io
from collections import Counter
from contextlib import closing, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from snapharbor.sources import files
from snapharbor.sources.warehouse import Warehouse
from tests.awkward_tables import SCHEMAS, to_arrow_table


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of primitive columns. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with closing(duckdb.connect()) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect ``result`` as tuples of Python values, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_row_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as a multiset. Doubles are rounded to 12 significant digits, since sums are order-dependent."""
    result_rows = result if isinstance(result, list) else rows(result)
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in result_rows
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def list_commit_markers(warehouse: Warehouse) -> set[Path]:
    """Return the paths of all commit markers in the warehouse."""
    return set(Path(warehouse.folder).glob("*/_commits/*"))


def crash_before_commit(table: str):
    """Inject and expect a failure after the enclosed job writes a table's files but before it commits them."""
    return _crash_at_marker(f"/{table}/_commits/", create_first=False)


def crash_after_commit(table: str, version: int):
    """Inject and expect a failure right after the enclosed job commits ``version`` of a table."""
    return _crash_at_marker(f"/{table}/_commits/{version:010d}", create_first=True)


@contextmanager
def _crash_at_marker(marker: str, create_first: bool):
    original_publish = files.publish

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> bool:
        is_committed = (create_first or marker not in path) and original_publish(
            spark, path, text
        )
        if marker in path:
            raise RuntimeError("stopped by the test")
        return is_committed

    with patch.object(files, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
