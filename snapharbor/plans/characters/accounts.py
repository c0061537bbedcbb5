"""Account and achievement reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    lag,
    min_by,
    struct,
)

from snapharbor.domain import ACHIEVEMENTS
from snapharbor.functions.dates import parse_compact_date
from snapharbor.operators.keyed import latest_per_key, skew_join
from snapharbor.operators.running import with_position, with_preceding_sum
from snapharbor.session import materialize

SCORE_DECIMALS = 6


def overview(characters: DataFrame, achievements: DataFrame) -> DataFrame:
    """Summarize each account: character count, main character, achievement count and rank by total score."""
    accounts = _aggregate_rosters(characters).join(
        _aggregate_scores(achievements), "account_id", "full"
    )
    accounts = accounts.fillna(0, ["characters", "achievements", "total_score"])
    # Floating-point sums can differ slightly between evaluations, so materialize the totals before ranking.
    accounts = materialize(
        accounts.withColumn("score", F.round("total_score", SCORE_DECIMALS))
    )
    score_counts = with_preceding_sum(
        accounts.groupBy("score").count(), "ahead", col("count"), [], [desc("score")]
    )
    ranks = score_counts.select("score", (col("ahead") + 1).alias("score_rank"))
    return skew_join(accounts, ranks, ["score"]).drop("score")


def _aggregate_rosters(characters: DataFrame) -> DataFrame:
    order = ["date_info", "loaded_at", "account_id", "character_level"]
    latest = latest_per_key(
        characters.select("ocid", *order).dropna(subset="ocid"), ["ocid"], order
    )
    level = col("character_level")
    level_desc_order = struct(level.isNull(), bitwise_not(level), "ocid")
    return (
        latest.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            count("*").alias("characters"),
            min_by("ocid", level_desc_order).alias("main_ocid"),
            F.max(level).alias("main_level"),
        )
    )


def _aggregate_scores(achievements: DataFrame) -> DataFrame:
    key = ACHIEVEMENTS.key
    order = ["date_info", "loaded_at", "score"]
    latest = latest_per_key(
        achievements.select(*key, *order).dropna(subset=key), key, order
    )
    return latest.groupBy("account_id").agg(
        count("*").alias("achievements"), F.sum("score").alias("total_score")
    )


def unlock_events(snapshots: DataFrame) -> DataFrame:
    """Return when each account unlocked each achievement: after ``absent_on`` and no later than ``first_seen``."""
    unlocked = _daily_achievements(snapshots)
    spans = unlocked.groupBy(*ACHIEVEMENTS.key).agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen")
    )
    absent_on = (
        lag("day")
        .over(Window.partitionBy("account_id").orderBy("day"))
        .alias("absent_on")
    )
    days = (
        unlocked.select("account_id", "day")
        .distinct()
        .select("account_id", col("day").alias("first_seen"), absent_on)
    )
    indexed = with_position(
        spans, "position", group=["account_id"], order=["first_seen", "achievement_id"]
    )
    unlock_no = (col("position") + 1).alias("unlock_no")
    return skew_join(indexed, days, ["account_id", "first_seen"]).select(
        *spans.columns, "absent_on", unlock_no
    )


def daily_rarity(snapshots: DataFrame) -> DataFrame:
    """Return the daily share of accounts that hold each achievement, ranked rarest first.

    Only each day's distinct holder counts are ranked. The window stays small because n distinct counts require at
    least n^2/2 input rows.
    """
    unlocked = _daily_achievements(snapshots).withColumnRenamed("day", "snapshot_date")
    holders = unlocked.groupBy("achievement_id", "snapshot_date").agg(
        count_distinct("account_id").alias("holders")
    )
    holders = materialize(holders)
    accounts = unlocked.groupBy("snapshot_date").agg(
        count_distinct("account_id").alias("accounts")
    )
    rank_key = ["snapshot_date", "holders"]
    n_rarer = F.sum("count").over(
        Window.partitionBy("snapshot_date").orderBy("holders")
    ) - col("count")
    ranks = (
        holders.groupBy(*rank_key)
        .count()
        .withColumn("rarity_rank", n_rarer + 1)
        .join(accounts, "snapshot_date")
    )
    share = (col("holders") / col("accounts")).alias("share")
    return skew_join(holders, ranks, rank_key).select(
        *holders.columns, "accounts", share, "rarity_rank"
    )


def _daily_achievements(snapshots: DataFrame) -> DataFrame:
    day = parse_compact_date("date_info").alias("day")
    return snapshots.dropna(subset=ACHIEVEMENTS.key).select(*ACHIEVEMENTS.key, day)
