"""Tests for table storage: atomic writes, idempotent labeled appends, upserts and schema evolution."""

import json

import pytest
from pyspark.sql.functions import lit
from snapharbor.operators.keyed import latest_per_key
from snapharbor.sources import files, tables
from snapharbor.sources.tables import Table, TableSpec, merge_into
from tests.helpers import assert_same_rows, create_df, crash_before_commit

SCHEMA = "key string, version int"
UNPARTITIONED_SPEC = TableSpec("plain", SCHEMA)
PARTITIONED_SPEC = TableSpec("keyed", SCHEMA, partition_by=("key",))


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        UNPARTITIONED_SPEC,
        initial=create_df(spark, SCHEMA, [("a", 1)]),
    )
    table.append(create_df(spark, SCHEMA, [("b", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("version", lit(2)))
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1)])
    assert_same_rows(table.read(), [("a", 2), ("b", 2)])


def test_interrupted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    for write in (table.append, table.replace):
        with crash_before_commit("plain"):
            write(create_df(spark, SCHEMA, [("b", 1)]))
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_based_on_stale_version_is_rejected(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    version, stale_df = table.version, table.read()
    table.append(create_df(spark, SCHEMA, [("b", 1)]))
    with pytest.raises(tables.ConcurrentWriteError):
        table.replace(stale_df, based_on=version)
    assert len(table.obsolete_folders()) == 1

    assert_same_rows(table.replace(table.read()), [("a", 1), ("b", 1)])
    assert len(table.obsolete_folders()) == 3
    assert not any(
        folder in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("other_write", [Table.append, Table.replace])
def test_concurrent_write_just_before_replace_commit_is_preserved(
    spark, warehouse, monkeypatch, other_write
):
    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        other_write(
            warehouse.table(UNPARTITIONED_SPEC), create_df(spark, SCHEMA, [("b", 1)])
        )
        return files.publish(*args)

    monkeypatch.setattr(files, "publish", publish_after_concurrent_write)
    with pytest.raises(tables.ConcurrentWriteError):
        warehouse.table(UNPARTITIONED_SPEC).replace(
            create_df(spark, SCHEMA, [("a", 1)])
        )
    assert_same_rows(warehouse.table(UNPARTITIONED_SPEC).read(), [("b", 1)])


@pytest.mark.parametrize("n_writes", [0, 1, 2, 7, 8, 100])
def test_opening_table_does_not_list_commit_log(spark, tmp_path, monkeypatch, n_writes):
    for version in range(1, n_writes + 1):
        files.publish(spark, f"{tmp_path}/_commits/{version:010d}", "{}")
    monkeypatch.delattr(files, "list_names")
    assert Table(spark, str(tmp_path), UNPARTITIONED_SPEC).version == n_writes


def test_labeled_append_is_idempotent(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(create_df(spark, SCHEMA, [("a", 1)]), label="batch-0")
    assert_same_rows(
        table.append(create_df(spark, SCHEMA, [("b", 1)]), label="batch-0"), [("a", 1)]
    )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(table.read())
    table.append(create_df(spark, SCHEMA, [("c", 1)]), label="batch-0")
    table.append(create_df(spark, SCHEMA, [("d", 1)]), label="batch-1")
    assert_same_rows(table.read(), [("a", 1), ("d", 1)])


def test_special_partition_values_round_trip(spark, warehouse):
    table = warehouse.table(
        TableSpec("parts", "key string NOT NULL, version int", partition_by=("key",))
    )
    records = [
        (key, 1) for key in ("", " a ", "a/b=c%20", "007", "별😀", "_hidden", "*[x]")
    ]
    assert_same_rows(table.append(create_df(spark, SCHEMA, records)), records)


def test_merge_upserts_by_key_without_rewriting_other_partitions(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        PARTITIONED_SPEC,
        initial=create_df(spark, SCHEMA, [("a/b", 2), ("old", 1)]),
    )

    def upsert(*records):
        merge_into(
            table,
            create_df(spark, SCHEMA, list(records)),
            lambda df: latest_per_key(df, ["key"], ["version"]),
        )
        return {file for file in table.read().inputFiles() if "key=c" in file}

    assert (
        upsert(("a/b", 1), (None, 1), ("c", 1))
        == upsert((None, 2), ("a/b", 0))
        != set()
    )
    assert_same_rows(table.read(), [("a/b", 2), ("old", 1), (None, 2), ("c", 1)])
