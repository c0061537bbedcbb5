"""Change detection for character promotions: a preview, a post-promotion audit and a merge with soft deletes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, lit, struct, when

from snapharbor.domain import CHARACTERS
from snapharbor.operators.keyed import skew_join
from snapharbor.operators.targets import newest_rows, dedup_order_columns
from snapharbor.sources.tables import TableSpec

SYNCED_CHARACTERS = TableSpec(
    "synced_characters", f"{CHARACTERS.schema}, deleted_on string, is_deleted boolean"
)


def change_feed(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each staged character as 'insert', 'update', 'unchanged' or 'stale' relative to ``target``."""

    def latest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return newest_rows(df, CHARACTERS).select(
            "ocid", struct(*dedup_order_columns(CHARACTERS)).alias(alias)
        )

    old, new = col("old"), col("new")
    old_values, new_values = (
        struct(*(row[name] for name in dedup_order_columns(CHARACTERS, recency=())))
        for row in (old, new)
    )
    change_type = (
        when(old.isNull(), "insert")
        .when(old > new, "stale")
        .when(old_values == new_values, "unchanged")
        .otherwise("update")
    )
    output_fields = {
        "name": "character_name",
        "level": "character_level",
        "date_info": "date_info",
    }
    diff_columns = [
        col(side)[name].alias(f"{side}_{label}")
        for label, name in output_fields.items()
        for side in ("old", "new")
    ]
    return (
        latest_as_struct(staged, "new")
        .join(latest_as_struct(target, "old"), "ocid", "left")
        .select("ocid", change_type.alias("change"), *diff_columns)
    )


def audit_target(target: DataFrame, promoted: DataFrame) -> DataFrame:
    """Reconcile ``target`` with the ``promoted`` rows, flagging characters that are missing, stale or duplicated.

    The tables are unioned into one aggregation, so each is pre-aggregated before a single shuffle, without a join.
    """
    combined = target.select("ocid", col("date_info").alias("target_day")).unionByName(
        promoted.select("ocid", col("date_info").alias("promoted_day")),
        allowMissingColumns=True,
    )
    latest_days = [F.max(name).alias(name) for name in ("target_day", "promoted_day")]
    characters = (
        combined.dropna(subset="ocid")
        .groupBy("ocid")
        .agg(count("target_day").alias("target_rows"), *latest_days)
    )
    finding = (
        when(col("target_rows") == 0, "missing")
        .when(col("target_day") < col("promoted_day"), "behind")
        .when(col("target_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return characters.withColumn("finding", finding)


def merge_with_deletes(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge full snapshots into ``target``, and soft-delete the characters that their account no longer lists.

    ``deleted_on`` is the account's first snapshot day after the character was last seen. A soft delete from an earlier
    merge is preserved until the character reappears.
    """
    incoming = staged.withColumn("deleted_on", lit(None).cast("string"))
    candidates = target.drop("is_deleted").unionByName(
        incoming, allowMissingColumns=True
    )

    days = (
        staged.dropna(subset=["account_id", "ocid"])
        .select("account_id", col("date_info").alias("day"))
        .distinct()
    )
    days = days.withColumn(
        "day_before",
        lag("day", default="").over(Window.partitionBy("account_id").orderBy("day")),
    )
    is_next_snapshot = (col("day_before") <= col("date_info")) & (
        col("date_info") < col("day")
    )

    merged = skew_join(
        newest_rows(candidates, CHARACTERS),
        days,
        ["account_id"],
        where=is_next_snapshot,
    )
    with_deleted_on = merged.withColumn("deleted_on", least("deleted_on", "day")).drop(
        "day", "day_before"
    )
    return with_deleted_on.withColumn("is_deleted", col("deleted_on").isNotNull())
