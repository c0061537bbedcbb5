"""Read and write tables of a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from snapharbor.session import runs_locally, scratch_folder
from snapharbor.sources import files

SETTINGS_PREFIX = "spark.snapharbor.jdbc."

# A string type that every database can compare. Some do not support comparisons on Spark's default JDBC string type.
ID_TYPE = "VARCHAR(1024)"

PARTITION_COLUMN = "slot"

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    The URL may also contain credentials, so both are omitted from the repr. ``connections`` caps concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by the ``spark.snapharbor.jdbc.*`` options, or None if ``url`` is unset."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the configured database. In local mode, fall back to a new embedded Derby database."""
        if database := cls.configured(spark):
            return database
        location = files.qualify_path(spark, scratch_folder(spark))
        if not runs_locally(spark) or not location.startswith("file:"):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:{location.removeprefix('file:')};create=true")

    def append(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Append ``df`` to ``table``, creating it if needed with ``column_types`` overriding the default types.

        Nested values are serialized as JSON. Each connection commits independently, so writes are at-least-once.
        """
        self._writer(df, table, column_types).mode("append").save()

    def create(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Like ``append``, but fail if ``table`` already exists."""
        self._writer(df, table, column_types).save()

    def read(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read ``table``, in parallel if ``split_on`` names a uniform numeric column such as ``PARTITION_COLUMN``.

        Filters and projections on the result are pushed down to the database.
        """
        reader = spark.read.format("jdbc").options(**self._options(dbtable=table))
        if split_on:
            query = f'SELECT MIN("{split_on}") AS low, MAX("{split_on}") AS high FROM {table}'
            bounds_df = (
                spark.read.format("jdbc")
                .options(**self._options(query=query))
                .load()
                .toDF("low", "high")
            )
            lower_bound, upper_bound = bounds_df.selectExpr(
                "CAST(low AS string)", "CAST(high AS string)"
            ).first()
            if lower_bound is not None:
                reader.options(
                    partitionColumn=split_on,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return reader.load(numPartitions=self.connections)

    def read_by_id(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on a non-null string ID. Ranges are balanced for hex IDs."""
        boundaries = [
            f"'{256 * index // self.connections:02x}'"
            for index in range(1, self.connections)
        ]
        bound_conditions = [
            "1 = 0",
            *(f'"{id_column}" < {boundary}' for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"NOT ({lower}) AND {upper}" for lower, upper in pairwise(bound_conditions)
        ]
        properties = {name: str(value) for name, value in self._options().items()}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark, table) as (_, options, connection):
            return _jdbc_class(spark, "JdbcUtils").tableExists(connection, options)

    def add_columns(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Add any columns in ``schema`` that are missing from ``table``."""
        existing_columns = self.read(spark, table).columns
        with self._connection(spark, table) as (dialect, _, connection), closing(
            connection.createStatement()
        ) as stmt:
            for column in (
                column for column in schema if column.name not in existing_columns
            ):
                spark_type = spark._jsparkSession.parseDataType(column.dataType.json())
                db_type = (
                    _jdbc_class(spark, "JdbcUtils")
                    .getJdbcType(spark_type, dialect)
                    .databaseTypeDefinition()
                )
                stmt.executeUpdate(
                    dialect.getAddColumnQuery(table, column.name, db_type)
                )

    def update(self, changes: DataFrame, table: str) -> None:
        """Update ``table`` in one statement. The first column of ``changes`` is a unique key; the rest are new values."""
        key, *value_columns = changes.columns
        match_clause = f'FROM {{uploaded}} given WHERE given."{key}" = {table}."{key}"'
        set_clause = ", ".join(
            f'"{name}" = (SELECT given."{name}" {match_clause})'
            for name in value_columns
        )
        self._execute_with(
            changes,
            f"UPDATE {table} SET {set_clause} WHERE EXISTS (SELECT 1 {match_clause})",
        )

    def delete(self, ids: DataFrame, table: str) -> None:
        """Delete, in one statement, the rows whose key appears in the single-column DataFrame ``ids``."""
        (key,) = ids.columns
        self._execute_with(
            ids,
            f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {{uploaded}})',
        )

    def _execute_with(self, df: DataFrame, sql_template: str) -> None:
        """Write ``df`` from the executors to a temporary table, run ``sql_template`` against it, then drop it."""
        temp_table = f"uploaded_{uuid.uuid4().hex}"
        self.create(
            df,
            temp_table,
            ", ".join(
                f"{name} {ID_TYPE}" for name, dtype in df.dtypes if dtype == "string"
            ),
        )
        with self._connection(df.sparkSession, temp_table) as (*_, connection), closing(
            connection.createStatement()
        ) as stmt:
            try:
                stmt.executeUpdate(
                    f'CREATE INDEX {temp_table}_key ON {temp_table} ("{df.columns[0]}")'
                )
                stmt.executeUpdate(sql_template.format(uploaded=temp_table))
            finally:
                stmt.executeUpdate(f"DROP TABLE {temp_table}")

    @contextmanager
    def _connection(self, spark: SparkSession, table: str) -> Iterator[tuple]:
        """Yield Spark's JDBC dialect, options and connection, for SQL that the DataFrame writer does not support."""
        settings = {
            name: str(value) for name, value in self._options(dbtable=table).items()
        }
        options = _jdbc_class(spark, "JdbcOptionsInWrite")(
            spark._jvm.PythonUtils.toScalaMap(settings)
        )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            yield dialect, options, connection

    def _writer(
        self, df: DataFrame, table: str, column_types: str | None
    ) -> DataFrameWriter:
        nested_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, _NESTED_TYPES)
        ]
        writer = df.withColumns(
            {name: to_json(name) for name in nested_columns}
        ).write.format("jdbc")
        if column_types:
            writer.option("createTableColumnTypes", column_types)
        return writer.options(
            **self._options(dbtable=table, numPartitions=self.connections)
        )

    def _options(self, **overrides: object) -> dict[str, object]:
        defaults = {"batchsize": _JDBC_BATCH_SIZE, "fetchsize": _JDBC_BATCH_SIZE}
        return {"url": self.url, **defaults, **self.options, **overrides}


def with_partition_column(df: DataFrame) -> DataFrame:
    """Add ``PARTITION_COLUMN`` for parallel JDBC reads. It is uniformly distributed regardless of row contents."""
    return df.withColumn(
        PARTITION_COLUMN, pmod(F.hash(monotonically_increasing_id()), lit(1 << 16))
    )


def _jdbc_class(spark: SparkSession, name: str):
    return getattr(
        spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{name}"
    )
