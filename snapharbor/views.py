"""Expose warehouse tables as SQL views, so reports and ad-hoc SQL can query job output without an export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapharbor.domain import CHARACTER_ENDPOINTS, DATASETS
from snapharbor.plans.backfill.retries import DEAD_LETTERS
from snapharbor.plans.backfill.specs import REJECTED_SPECS
from snapharbor.plans.ledger.jobs import REFUSED_CHANGES
from snapharbor.plans.promotion.jobs import quarantine_table
from snapharbor.plans.staging.jobs import STAGING_LOG
from snapharbor.sources.inputs import CATALOG_PREFIX
from snapharbor.sources.warehouse import Warehouse
from snapharbor.streaming.consumer import (
    CONSUMER_CALLS,
    CONSUMER_DOCUMENTS,
    CONSUMER_REJECTS,
    received_replies,
)


def create_views(warehouse: Warehouse) -> str:
    """Register the current warehouse snapshot as global temp views and return a ``data_dir`` for querying them.

    Each table is also registered as a temp view in the warehouse's session, so SQL can use its unqualified name.
    """
    for name, df in (
        _read_input_tables(warehouse) | _read_outcome_tables(warehouse)
    ).items():
        df.createOrReplaceGlobalTempView(name)
        df.createOrReplaceTempView(name)
    return CATALOG_PREFIX + warehouse.spark.conf.get("spark.sql.globalTempDatabase")


def _read_input_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the query input tables available in the warehouse, keyed by table name."""
    endpoints_df = warehouse.spark.tvf.posexplode(lit(list(CHARACTER_ENDPOINTS)))
    tables = {
        "load_ledger": warehouse.ledger.current().drop("revision"),
        "landed_objects": warehouse.landing.objects().drop("reply_id"),
        "request_queue": warehouse.queue().read().drop("headers"),
        "detail_replies": received_replies(warehouse),
        "endpoint_catalog": endpoints_df.select("col", col("pos") + 1).toDF(
            "data_nm", "catalog_no"
        ),
    }
    for dataset in DATASETS.values():
        tables[f"staged_{dataset.subject}"] = (
            warehouse.staging(dataset).read().drop("copies")
        )
        tables[f"target_{dataset.subject}"] = warehouse.target(dataset).read()
    return tables


def _read_outcome_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the fetched documents, job logs and all rejected or quarantined records, keyed by table name."""
    reject_table_specs = (
        CONSUMER_REJECTS,
        REJECTED_SPECS,
        REFUSED_CHANGES,
        DEAD_LETTERS,
    )
    tables = (
        *map(
            warehouse.table,
            (CONSUMER_DOCUMENTS, CONSUMER_CALLS, STAGING_LOG, *reject_table_specs),
        ),
        *(quarantine_table(warehouse, dataset) for dataset in DATASETS.values()),
    )
    return {table.spec.name: table.read() for table in tables}
