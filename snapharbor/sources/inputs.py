"""Read the service's input tables from ``data_dir``.

``data_dir`` is either a folder with one ``<name>.parquet`` file or directory per table, or ``catalog:<database>`` for
the tables and views of a database in the session catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from snapharbor.session import configure_session
from snapharbor.sources import files

CATALOG_PREFIX = "catalog:"
MAX_CATALOG_ENDPOINTS = 10_000


def table_path(data_dir: str, name: str) -> str | None:
    """Return a table's Parquet path, or None for a catalog table."""
    return None if data_dir.startswith(CATALOG_PREFIX) else f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = table_path(data_dir, name)
    return (
        files.exists(spark, path)
        if path
        else spark.catalog.tableExists(_catalog_name(data_dir, name))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the required session settings and read an input table."""
    reader = configure_session(spark).read
    path = table_path(data_dir, name)
    return reader.parquet(path) if path else reader.table(_catalog_name(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_endpoints(spark: SparkSession, data_dir: str) -> list[str]:
    """Return endpoint names in catalog order. The catalog is configuration, so it is collected with a size limit."""
    catalog = (
        read_table(spark, data_dir, "endpoint_catalog")
        .orderBy("catalog_no")
        .take(MAX_CATALOG_ENDPOINTS + 1)
    )
    if len(catalog) > MAX_CATALOG_ENDPOINTS:
        raise ValueError(
            f"the endpoint catalog has more than {MAX_CATALOG_ENDPOINTS} rows"
        )
    return [endpoint.data_nm for endpoint in catalog]


def _catalog_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
