"""Collect, stage, promote and backfill game statistics with Spark. Each command is one job for a scheduler to run."""

import argparse
import logging
import os
import sys
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from snapharbor.domain import CHARACTERS, DATASETS
from snapharbor.plans.backfill.names import characters_in_database
from snapharbor.plans.backfill.retries import requeue_failures
from snapharbor.plans.backfill.specs import SPEC_SCHEMA, SpecError, publish_specs
from snapharbor.plans.collection.jobs import (
    collect_snapshots,
    collect_to_database,
    daily_replies,
    run_snapshot_flow,
)
from snapharbor.plans.ledger.jobs import apply_changes
from snapharbor.plans.promotion.jobs import promote, resume_promotion
from snapharbor.plans.promotion.rollback import roll_back
from snapharbor.plans.staging.jobs import (
    LoadError,
    stage_in_database,
    stage_load,
    stage_pending,
)
from snapharbor.plans.staging.upkeep import compact_warehouse
from snapharbor.registry import all_queries, parse_options
from snapharbor.session import build_session
from snapharbor.sources.api import RecordedApi
from snapharbor.sources.database import SETTINGS_PREFIX, Database
from snapharbor.sources.inputs import has_table
from snapharbor.sources.landing import ObjectFolder
from snapharbor.sources.live_api import LiveApi
from snapharbor.sources.queues import FileQueue, KafkaQueue, Queue
from snapharbor.sources.warehouse import ADOPTABLE_TABLES, Warehouse
from snapharbor.streaming.consumer import consume, received_replies
from snapharbor.views import create_views

API_KEY_VARIABLE = "SNAPHARBOR_API_KEY"

_SEOUL = timezone(timedelta(hours=9))

_DATA_DIR_HELP = (
    "a folder with one <table>.parquet per input table, or catalog:<database>"
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a load or backfill specification is rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "base_url", None) and not os.environ.get(API_KEY_VARIABLE):
        parser.error(
            f"--base-url needs the API key in the environment variable {API_KEY_VARIABLE}"
        )
    if args.run is _run_query:
        try:
            args.options = parse_options(all_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("snapharbor").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (LoadError, SpecError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_import(spark: SparkSession, args: Arguments) -> None:
    """Initialize a warehouse from an existing ledger, landed objects, staging tables and target tables."""
    existing_tables = [
        name for name in ADOPTABLE_TABLES if has_table(spark, args.data_dir, name)
    ]
    Warehouse.starting_from(
        spark, args.data_dir, *existing_tables, folder=args.warehouse
    ).import_initial_rows()


def _run_import_objects(spark: SparkSession, args: Arguments) -> None:
    """Copy a bucket with one JSON file per snapshot into the warehouse's landing zone."""
    Warehouse(spark, args.warehouse).landing.copy_from(
        ObjectFolder(spark, args.store).objects(args.bucket)
    )


def _run_collect(spark: SparkSession, args: Arguments) -> None:
    """Land the daily snapshots and record each attempt in the ledger."""
    warehouse = Warehouse(spark, args.warehouse)
    responses_df = _fetch_snapshot_responses(spark, args)
    if args.ledger_table:
        collect_to_database(
            warehouse, responses_df, _require_database(spark), args.ledger_table
        )
    else:
        collect_snapshots(warehouse, responses_df)


def _run_stage_load(spark: SparkSession, args: Arguments) -> None:
    """Stage a single load by ID."""
    warehouse = Warehouse(spark, args.warehouse)
    store = ObjectFolder(spark, args.store) if args.store else None
    if args.ledger_table:
        stage_in_database(
            warehouse.landing, _require_database(spark), args.ledger_table, args.load_id
        )
    else:
        stage_load(warehouse, args.load_id, store, database=Database.configured(spark))


def _run_stage(spark: SparkSession, args: Arguments) -> None:
    """Stage all READY loads."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.ledger_table:
        stage_in_database(
            warehouse.landing, _require_database(spark), args.ledger_table
        )
    else:
        stage_pending(
            warehouse, DATASETS.get(args.dataset), database=Database.configured(spark)
        )


def _run_promote(spark: SparkSession, args: Arguments) -> None:
    """Resume any interrupted promotion, then merge all STAGING loads into the target tables."""
    warehouse = Warehouse(spark, args.warehouse)
    resume_promotion(warehouse)
    promote(warehouse)


def _run_rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll back promoted loads and restore the target rows they replaced."""
    warehouse = Warehouse(spark, args.warehouse)
    rollback_loads_df = spark.read.parquet(args.loads)
    for dataset in DATASETS.values():
        roll_back(warehouse, dataset, rollback_loads_df)


def _run_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Collect, stage and promote in one run."""
    run_snapshot_flow(
        Warehouse(spark, args.warehouse), _fetch_snapshot_responses(spark, args)
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Expand backfill specifications into messages and publish them to the queue."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.specs:
        specs_df = spark.read.parquet(args.specs)
    else:
        spec_row = (
            args.run_id,
            args.names,
            args.from_date,
            args.to_date,
            args.endpoints,
            datetime.now(UTC),
        )
        specs_df = spark.createDataFrame([spec_row], SPEC_SCHEMA)
    if args.names_table:
        characters_df = characters_in_database(
            spark, _require_database(spark), args.names_table, args.split_on
        )
    else:
        characters_df = warehouse.target(CHARACTERS).read()
    publish_specs(
        warehouse,
        specs_df,
        characters_df,
        _create_queue(warehouse, args),
        strict=not args.specs,
    )


def _run_consume(spark: SparkSession, args: Arguments) -> None:
    """Fetch and store the documents for all queued messages, resuming where the last run stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    api = (
        RecordedApi(spark.read.parquet(args.replies))
        if args.replies
        else _create_api_client(args)
    )
    consume(warehouse, _create_queue(warehouse, args).stream(), api)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish and consume in one run."""
    _publish(spark, args)
    _run_consume(spark, args)


def _run_requeue(spark: SparkSession, args: Arguments) -> None:
    """Requeue the consumer's retryable failures and dead-letter the rest."""
    warehouse = Warehouse(spark, args.warehouse)
    requeue_failures(
        warehouse, received_replies(warehouse), _create_queue(warehouse, args)
    )


def _run_apply_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply a table of status changes to the ledger, for example to restage failed loads."""
    apply_changes(Warehouse(spark, args.warehouse), spark.read.parquet(args.changes))


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Archive promoted loads, compact small files, and print the folders that are no longer needed."""
    for folder in compact_warehouse(Warehouse(spark, args.warehouse)):
        print(folder)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a warehouse or on input tables, and show or write its result."""
    data_dir = args.data_dir or create_views(Warehouse(spark, args.warehouse))
    _write_or_show(all_queries()[args.name](spark, data_dir, **args.options), args)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query on the warehouse tables, and show or write its result."""
    create_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _fetch_snapshot_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.replies and not (args.collectors or args.date):
        responses_df = spark.read.parquet(args.replies)
        return (
            responses_df.filter(responses_df.data_name.isin(args.endpoint))
            if args.endpoint
            else responses_df
        )
    endpoints = args.endpoint or [dataset.endpoint for dataset in DATASETS.values()]
    if args.collectors:
        all_collectors_df = spark.read.parquet(args.collectors)
        collectors_df = all_collectors_df.filter(
            all_collectors_df.data_name.isin(endpoints)
        )
    else:
        collectors_df = spark.createDataFrame(
            [(args.bucket, name) for name in endpoints], ["bucket_name", "data_name"]
        )
    source = (
        spark.read.parquet(args.replies) if args.replies else _create_api_client(args)
    )
    return daily_replies(
        collectors_df, args.date or [datetime.now(_SEOUL).date()], source
    )


def _require_database(spark: SparkSession) -> Database:
    return Database.configured(spark) or sys.exit(
        f"error: a table in a database needs {SETTINGS_PREFIX}url"
    )


def _create_api_client(args: Arguments) -> LiveApi:
    return LiveApi(
        args.base_url, os.environ[API_KEY_VARIABLE], args.key_header, args.consumers
    )


def _create_queue(warehouse: Warehouse, args: Arguments) -> Queue:
    if args.kafka:
        return KafkaQueue(
            warehouse.spark, args.kafka, args.topic, args.partitions, args.batch_size
        )
    folder = args.queue or warehouse.queue().path
    return FileQueue(
        warehouse.spark, folder, messages_per_file=args.batch_size, files_per_batch=1
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapharbor", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, handler, option_groups in (
        ("import", _run_import, [_add_warehouse_option, _add_data_dir_option]),
        (
            "import-objects",
            _run_import_objects,
            [_add_warehouse_option, _add_bucket_options],
        ),
        (
            "collect",
            _run_collect,
            [
                _add_warehouse_option,
                _add_api_options,
                _add_collection_options,
                _add_ledger_option,
            ],
        ),
        ("stage-load", _run_stage_load, [_add_warehouse_option, _add_load_options]),
        ("stage", _run_stage, [_add_warehouse_option, _add_dataset_option]),
        ("promote", _run_promote, [_add_warehouse_option]),
        ("roll-back", _run_rollback, [_add_warehouse_option, _add_load_ids_option]),
        (
            "snapshots",
            _run_snapshots,
            [_add_warehouse_option, _add_api_options, _add_collection_options],
        ),
        (
            "publish",
            _publish,
            [_add_warehouse_option, _add_spec_options, _add_queue_options],
        ),
        (
            "consume",
            _run_consume,
            [_add_warehouse_option, _add_queue_options, _add_api_options],
        ),
        (
            "backfill",
            _run_backfill,
            [
                _add_warehouse_option,
                _add_spec_options,
                _add_queue_options,
                _add_api_options,
            ],
        ),
        ("requeue", _run_requeue, [_add_warehouse_option, _add_queue_options]),
        (
            "apply-changes",
            _run_apply_changes,
            [_add_warehouse_option, _add_changes_option],
        ),
        ("compact", _run_compact, [_add_warehouse_option]),
        ("query", _run_query, [_add_query_options, _add_output_option]),
        (
            "sql",
            _run_sql,
            [_add_warehouse_option, _add_statement_argument, _add_output_option],
        ),
    ):
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
    return parser


def _add_warehouse_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the ledger and all stored tables",
    )


def _add_data_dir_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--data-dir", required=True, help=_DATA_DIR_HELP)


def _add_changes_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--changes",
        required=True,
        help="a Parquet table of change_id, uuid, status and changed_at",
    )


def _add_bucket_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store",
        required=True,
        help="the root under which the bucket lies, such as s3a://",
    )
    command.add_argument("--bucket", required=True, help="the bucket's name")


def _add_dataset_option(command: argparse.ArgumentParser) -> None:
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--dataset", choices=DATASETS, help="stage only this dataset"
    )
    _add_ledger_option(scope_group)


def _add_ledger_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--ledger-table", help="use this table of the configured database as the ledger"
    )


def _add_load_ids_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--loads", required=True, help="a Parquet table with the uuid of each load"
    )


def _add_load_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--load-id", required=True, help="the load's uuid in the ledger"
    )
    storage_group = command.add_mutually_exclusive_group()
    storage_group.add_argument(
        "--store",
        help="the root of a store with one JSON file per path, such as s3a://",
    )
    _add_ledger_option(storage_group)


def _add_collection_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--endpoint",
        action="append",
        help="collect only this endpoint; may be repeated",
    )
    command.add_argument(
        "--bucket",
        default="snapshots",
        help="the collector's name, with which its paths begin",
    )
    command.add_argument(
        "--collectors",
        help="a Parquet table of bucket_name and data_name, in place of --bucket",
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="a logical day; today by default",
    )


def _add_api_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--base-url", help=f"call the live API, with the key in ${API_KEY_VARIABLE}"
    )
    source_group.add_argument(
        "--replies", help="use this Parquet table of recorded replies instead"
    )
    command.add_argument(
        "--key-header",
        default=LiveApi.key_header,
        help="the header that carries the API key",
    )
    command.add_argument(
        "--consumers",
        type=int,
        default=1,
        help="how many tasks call the API, each at its pace",
    )


def _add_spec_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--specs", help="a Parquet table of specifications")
    source_group.add_argument(
        "--names", help="the comma-separated character names of a single run"
    )
    command.add_argument(
        "--from-date", help="its first day as yyyy-MM-dd; today by default"
    )
    command.add_argument("--to-date", help="its last day; today by default")
    command.add_argument(
        "--endpoints", help="its comma-separated endpoints; all by default"
    )
    command.add_argument(
        "--run-id",
        default=f"manual-{uuid.uuid4()}",
        help="its id; a new one by default",
    )
    command.add_argument(
        "--names-table", help="look names up in this table of the configured database"
    )
    command.add_argument(
        "--split-on",
        help="an evenly spread number column of that table, to read it in parallel",
    )


def _add_queue_options(command: argparse.ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--queue",
        help="the folder of a file queue; by default the one in the warehouse",
    )
    backend_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use the Kafka cluster at these bootstrap servers",
    )
    command.add_argument(
        "--topic", default="character_requests", help="the Kafka topic"
    )
    command.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="the number of partitions of that topic",
    )
    command.add_argument(
        "--batch-size",
        type=int,
        default=10_000,
        help="the most messages per batch and queue file",
    )


def _add_query_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help=_DATA_DIR_HELP)
    source_group.add_argument(
        "--warehouse",
        help="read the tables of this warehouse instead, without changing them",
    )
    command.add_argument(
        "--set",
        action="append",
        default=[],
        help="an option of the query, such as today=2024-03-01",
    )


def _add_statement_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "statement",
        help="Spark SQL, such as 'SHOW VIEWS' or 'SELECT * FROM load_ledger'",
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else the first rows are shown",
    )
