"""Roll back the promotion of bad loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from snapharbor.domain import DONE, FAIL, Dataset
from snapharbor.operators.keyed import any_null, skew_join, split_skew_join
from snapharbor.operators.targets import newest_rows
from snapharbor.session import materialize
from snapharbor.sources.ledger import load_ids, filter_by_loads
from snapharbor.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn"


def roll_back(
    warehouse: Warehouse, dataset: Dataset, bad_loads: DataFrame
) -> DataFrame:
    """Remove the rows of ``bad_loads``, identified by ``uuid``, from the target, and then mark those loads FAIL.

    Each affected key falls back to its latest row among the remaining DONE loads that are still in staging. Returns
    each key of the old target with its ``action`` ('kept', 'restored' or 'removed') and its new row. The rollback is
    idempotent, so an interrupted run can be retried.
    """
    key = list(dataset.key)
    target = warehouse.target(dataset)
    ledger = warehouse.ledger
    bad_loads = materialize(bad_loads.select("uuid").distinct())
    version = target.version
    old_rows = warehouse.target_candidates(dataset).filter(~any_null(key))
    affected = materialize(filter_by_loads(old_rows, bad_loads).select(*key).distinct())

    if not affected.isEmpty():
        valid_loads = ledger.with_status(DONE).join(bad_loads, "uuid", "left_anti")
        staged = filter_by_loads(warehouse.staging(dataset).read(), valid_loads).drop(
            "copies"
        )
        retained = split_skew_join(
            old_rows, load_ids(bad_loads), ["load_id"], "left_anti"
        )
        target.replace(
            newest_rows(
                retained.union(skew_join(staged, affected, key, "left_semi")), dataset
            ),
            based_on=version,
        )
    loads_to_fail = (
        ledger.current()
        .filter(col("status") != FAIL)
        .join(bad_loads, "uuid", "left_semi")
    )
    if not loads_to_fail.isEmpty():
        ledger.set_status(loads_to_fail.withColumn("msg", lit(WITHDRAWN)), FAIL)

    old_keys = (
        old_rows.select(*key)
        .distinct()
        .join(affected.withColumn("is_affected", lit(True)), key, "left")
    )
    outcomes = old_keys.join(
        target.read().withColumn("has_row", lit(True)), key, "left"
    )
    action = (
        when(isnull("is_affected"), "kept")
        .when(col("has_row"), "restored")
        .otherwise("removed")
    )
    return outcomes.select(
        *key,
        action.alias("action"),
        *(name for name in target.schema.names if name not in key)
    )
