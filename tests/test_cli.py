"""End-to-end CLI tests, from warehouse import to document fetching."""

from pathlib import Path

import pytest

from snapharbor.cli import API_KEY_VARIABLE, main
from snapharbor.domain import ACHIEVEMENTS, CHARACTERS
from snapharbor.plain_sql import plain_sql
from tests import awkward_tables
from tests.helpers import assert_same_rows, rows, run_sql

DAY = awkward_tables.DAYS[0]
TIME = awkward_tables.SEOUL_MIDNIGHT


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "backlog")
    assert (
        main(
            [
                "query",
                "ledger_backlog",
                "--data-dir",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(sample_dir, plain_sql("ledger_backlog")),
    )


@pytest.fixture
def result_of(spark, warehouse, tmp_path_factory):
    """Return a function that runs ``query`` or ``sql`` against the warehouse and reads back its output."""

    def run(command, query):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert (
            main(
                [
                    command,
                    query,
                    "--warehouse",
                    warehouse.folder,
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    return run


def test_requeues_and_fetches_throttled_requests_but_not_permanent_failures(
    warehouse, tmp_path, result_of
):
    def create_reply(call_id, endpoint, status):
        return call_id, "o1", DAY, endpoint, None, "k", TIME, 5, status, "{}", None

    tables = {
        "target_characters": [
            ("a", "o1", "Ann", None, None, 1, "20240101", "u0", TIME)
        ],
        "detail_replies": [
            create_reply(1, "busy", 429),
            create_reply(2, "unknown", 404),
        ],
    }
    initial_dir = awkward_tables.write(tmp_path / "first", tables)
    retry_dir = awkward_tables.write(
        tmp_path / "later", {"detail_replies": [create_reply(3, "busy", 200)]}
    )
    backfill_args = [
        "--names",
        "Ann,Ann",
        "--from-date",
        str(DAY),
        "--to-date",
        str(DAY),
        "--endpoints",
        "busy,unknown",
    ]
    for command in (
        ["import", "--data-dir", initial_dir],
        [
            "backfill",
            *backfill_args,
            "--replies",
            f"{initial_dir}/detail_replies.parquet",
        ],
        ["requeue"],
        ["consume", "--replies", f"{retry_dir}/detail_replies.parquet"],
        ["requeue"],
    ):
        assert main([*command, "--warehouse", warehouse.folder]) == 0
    views = (
        "request_queue",
        "detail_replies",
        "consumer_documents",
        "dead_letters",
        "endpoint_catalog",
    )
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    assert rows(result_of("sql", f"SELECT {count_exprs}")) == [(5, 3, 1, 1, 22)]


def test_compact_archives_closed_loads_and_lists_only_obsolete_directories(
    spark, warehouse, tmp_path, capsys
):
    tables = {
        "load_ledger": [
            (uuid, CHARACTERS.endpoint, "20240101", uuid, "STAGING", "", TIME)
            for uuid in ("u0", "u1")
        ],
        "staged_characters": [
            ("a", "o1", "Ann", None, None, 1, "20240101", uuid, TIME)
            for uuid in ("u0", "u1")
        ],
        "status_changes": [(1, "u0", "DONE", TIME)],
    }
    data_dir = awkward_tables.write(tmp_path / "input", tables)
    changes_path = f"{data_dir}/status_changes.parquet"
    for command in (
        ["import", "--data-dir", data_dir],
        ["apply-changes", "--changes", changes_path],
        ["compact"],
    ):
        assert main([*command, "--warehouse", warehouse.folder]) == 0
    ledger_df = warehouse.ledger.current()
    staging_df = warehouse.staging(CHARACTERS).read()
    assert_same_rows(
        ledger_df.select("uuid", "status"), [("u0", "DONE"), ("u1", "STAGING")]
    )
    assert_same_rows(staging_df.select("load_id"), [("u1",)])
    obsolete_dirs = capsys.readouterr().out.splitlines()
    compacted_tables = [
        "load_ledger",
        "load_ledger",
        CHARACTERS.staging_table,
        ACHIEVEMENTS.staging_table,
    ]
    assert [
        Path(directory).parent.name
        for directory in obsolete_dirs
        if Path(directory).exists()
    ] == compacted_tables
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in ledger_df.inputFiles() + staging_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["stage-load"], "--load-id"),
        (["consume", "--base-url", "https://api.invalid/"], API_KEY_VARIABLE),
    ],
)
def test_exits_when_required_option_or_api_key_is_missing(
    options, complaint, monkeypatch, capsys
):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        main([*options, "--warehouse", "unused"])
    assert complaint in capsys.readouterr().err
