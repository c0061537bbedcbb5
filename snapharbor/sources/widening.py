"""A typed table whose schema evolves as JSON records are appended."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_variant_object
from pyspark.sql.types import ArrayType, DataType, StructType

from snapharbor.operators.inference import stored_fields, typed_columns, widen
from snapharbor.sources import files
from snapharbor.sources.tables import Table, TableSpec

_SCHEMA_FILE = "_shape.json"


class SchemaEvolvingTable(Table):
    """A table of ``fixed_columns`` followed by one column per JSON key seen so far.

    Adding a field needs no rewrite, because it reads as null from older files. The table is rewritten only when an
    existing field's type is widened. Each write saves its inferred schema in a sidecar file.
    """

    def __init__(self, spark: SparkSession, path: str, fixed_columns: str):
        super().__init__(spark, path, TableSpec(path.rpartition("/")[2], fixed_columns))
        self._fixed = self.schema
        self._shape = StructType()
        if folders := self._note(self.version).folders:
            schema_json = files.read_file(spark, f"{path}/{folders[-1]}/{_SCHEMA_FILE}")
            self._widen_to(StructType.fromJson(json.loads(schema_json)))

    def append_records(self, records: DataFrame, inferred_schema: StructType) -> None:
        """Append records containing the fixed columns and a ``members`` column described by ``inferred_schema``."""
        version = self.version
        existing_df = self.read()
        old_schema = self.schema
        self._widen_to(inferred_schema)
        new_df = records.select(
            *self._fixed.names,
            *typed_columns(col("members"), self._shape, self._fixed.names),
        )
        if _is_additive_change(old_schema, self.schema):
            self.append(new_df)
        else:
            widened_df = existing_df.select(
                to_variant_object(struct("*")).try_cast(self.schema).alias("row")
            )
            self.replace(widened_df.select("row.*").union(new_df), based_on=version)

    def _widen_to(self, inferred_schema: StructType) -> None:
        self._shape = widen(self._shape, inferred_schema)
        self.schema = StructType(
            [*self._fixed, *stored_fields(self._shape, self._fixed.names)]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df

    def _write_files(self, df: DataFrame, folder: str) -> None:
        super()._write_files(df, folder)
        files.create_file(self.spark, f"{folder}/{_SCHEMA_FILE}", self._shape.json())


def _is_additive_change(old: DataType, new: DataType) -> bool:
    if isinstance(old, StructType) and isinstance(new, StructType):
        return all(
            _is_additive_change(field.dataType, new[field.name].dataType)
            for field in old
        )
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return _is_additive_change(old.elementType, new.elementType)
    return old == new
