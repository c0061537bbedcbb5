"""Entry points that train a model and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapharbor.functions.dates import seoul_date
from snapharbor.plans.models.builds import cluster_builds, stat_shares
from snapharbor.plans.models.failure_risk import score_calls, with_failure_label
from snapharbor.plans.models.recommendations import (
    held_achievements,
    leave_one_out_split,
    recommend,
)
from snapharbor.sources.inputs import read_table

DEFAULT_FIRST_SCORED_DAY = date(2024, 2, 24)


def predict_call_failure(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = DEFAULT_FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on calls before ``first_scored_day`` and predict the failure probability of calls on or after it."""
    replies = read_table(spark, data_dir, "detail_replies")
    in_scoring_period = seoul_date("called_at") >= first_scored_day
    scored = score_calls(
        history=replies.filter(~in_scoring_period),
        calls=replies.filter(in_scoring_period),
    )
    return with_failure_label(scored).select("call_id", "failed", "probability")


def cluster_character_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster characters into four build types by their latest stat distribution."""
    return cluster_builds(stat_shares(read_table(spark, data_dir, "detail_replies")))


def recommend_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five achievements each account is most likely to unlock. ``is_hidden`` flags holdout hits."""
    train, holdout = leave_one_out_split(
        held_achievements(read_table(spark, data_dir, "staged_achievements"))
    )
    predictions = recommend(train).join(
        holdout.withColumn("is_hidden", lit(True)), holdout.columns, "left"
    )
    return predictions.fillna({"is_hidden": False}).select(
        "account_id", "place", "achievement_id", "affinity", "is_hidden"
    )
