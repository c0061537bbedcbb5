"""Track character and roster changes across daily snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from snapharbor.functions.dates import parse_compact_date
from snapharbor.functions.json_values import bigint_at, string_at
from snapharbor.operators.keyed import any_null, latest_per_key, skew_join
from snapharbor.operators.replies import latest_daily_documents
from snapharbor.operators.timelines import with_version_no
from snapharbor.plans.details.profiles import BASIC_ENDPOINT

TRACKED_ATTRIBUTES = ("account_id", "character_name", "world_name", "character_class")


def character_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each character's ``TRACKED_ATTRIBUTES``. ``valid_to`` is exclusive."""
    day = parse_compact_date("date_info").alias("day")
    records = snapshots.filter(col("ocid").isNotNull()).select(
        "ocid", day, "loaded_at", *TRACKED_ATTRIBUTES
    )
    daily_records = latest_per_key(
        records, ["ocid", "day"], ["loaded_at", *TRACKED_ATTRIBUTES]
    )
    version_key = ("ocid", "version_no", *TRACKED_ATTRIBUTES)
    versioned = with_version_no(daily_records, ["ocid"], "day", TRACKED_ATTRIBUTES)
    versions = versioned.groupBy(*version_key).agg(
        F.min("day").alias("valid_from"), count("*").alias("days_seen")
    )
    valid_to = lead("valid_from").over(Window.partitionBy("ocid").orderBy("version_no"))
    return versions.select(
        *version_key, "valid_from", valid_to.alias("valid_to"), "days_seen"
    )


def diff_rosters(snapshots: DataFrame) -> DataFrame:
    """Return the characters added to or removed from each account between its consecutive snapshots.

    A character was added if its previous snapshot date differs from the account's, and is removed in the next snapshot
    if their next dates differ. This avoids collecting entire rosters.
    """
    memberships = snapshots.select(
        "account_id", "ocid", parse_compact_date("date_info").alias("day")
    )
    memberships = memberships.dropna(subset=["account_id", "ocid"])

    def with_adjacent_days(key: list[str], prefix: str) -> DataFrame:
        window = Window.partitionBy(*key).orderBy("day")
        adjacent_days = {
            f"{prefix}_before": lag("day").over(window),
            f"{prefix}_after": lead("day").over(window),
        }
        return memberships.select(*key, "day").distinct().withColumns(adjacent_days)

    def is_absent(side: str) -> Column:
        return col(f"account_{side}").isNotNull() & ~col(f"account_{side}").eqNullSafe(
            col(f"own_{side}")
        )

    def build_change(change_type: str, earlier: str, later: str) -> Column:
        return struct(
            col(later).alias("snapshot_date"),
            lit(change_type).alias("change"),
            col(earlier).alias("previous_date"),
        )

    character_days = with_adjacent_days(["account_id", "ocid"], "own")
    account_days = with_adjacent_days(["account_id"], "account")
    changes = array(
        when(
            is_absent("before"),
            build_change("added", earlier="account_before", later="day"),
        ),
        when(
            is_absent("after"),
            build_change("removed", earlier="day", later="account_after"),
        ),
    )
    return (
        skew_join(character_days, account_days, ["account_id", "day"])
        .select("account_id", "ocid", inline(changes))
        .filter(col("change").isNotNull())
        .select("account_id", "snapshot_date", "ocid", "change", "previous_date")
    )


def compare_with_details(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each basic document with the roster row for the same character and date, and classify mismatches."""
    key = ["ocid", "request_date"]
    document = col("document")
    detail_fields = [
        string_at(document, "$.character_name").alias("detail_name"),
        bigint_at(document, "$.character_level").alias("detail_level"),
    ]
    roster_records = snapshots.select(
        "ocid",
        parse_compact_date("date_info").alias("request_date"),
        "loaded_at",
        col("character_name").alias("roster_name"),
        col("character_level").alias("roster_level"),
    )
    roster = latest_per_key(
        roster_records, key, ["loaded_at", "roster_name", "roster_level"]
    )
    compared_columns = ["detail_name", "roster_name", "detail_level", "roster_level"]
    finding = (
        when(col("loaded_at").isNull(), "no_snapshot")
        .when(any_null(compared_columns), "incomplete")
        .when(col("detail_name") != col("roster_name"), "name_differs")
        .when(col("detail_level") != col("roster_level"), "level_differs")
        .otherwise("same")
    )
    details = latest_daily_documents(responses, BASIC_ENDPOINT, detail_fields)
    return details.join(roster, key, "left").select(
        *key, *compared_columns, finding.alias("finding")
    )
