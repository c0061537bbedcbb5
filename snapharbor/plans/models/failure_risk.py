"""Predict the probability that an API call fails, using features available before the call is made.

The model is naive Bayes in log-odds space: the prior log-odds of failure are adjusted for the call's endpoint and
grade, its hour of day, and the age of the requested date. Training uses integer counts from a single pass, so it is
fully deterministic.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from snapharbor.functions.calls import HTTP_OK
from snapharbor.functions.dates import seoul_date, seoul_hour
from snapharbor.operators.keyed import broadcast_if_small, skew_join
from snapharbor.session import materialize

FEATURE_GROUPS = (("data_nm", "skill_grade"), ("hour",), ("age_months",))

# Pseudocount used to smooth each feature value's failure rate towards the overall rate.
_PRIOR_CALLS = 30
_MAX_AGE_MONTHS = 12


def with_features(calls: DataFrame) -> DataFrame:
    """Add the ``hour`` and ``age_months`` features. Neither depends on the call's outcome."""
    age_months = floor(datediff(seoul_date("called_at"), "request_date") / 30)
    clamped_age = greatest(lit(-1), least(age_months, lit(_MAX_AGE_MONTHS)))
    return calls.withColumns(
        {"hour": seoul_hour("called_at"), "age_months": clamped_age}
    )


def with_failure_label(replies: DataFrame) -> DataFrame:
    """Add the ``failed`` label, which is true unless the HTTP status is 200."""
    return replies.withColumn("failed", ~col("http_status").eqNullSafe(HTTP_OK))


def score_calls(history: DataFrame, calls: DataFrame) -> DataFrame:
    """Train on ``history`` and add a failure ``probability`` to ``calls``. Unseen feature values have no effect."""
    features = [name for feature_group in FEATURE_GROUPS for name in feature_group]
    counts = with_features(with_failure_label(history)).groupBy(*features)
    counts = materialize(
        counts.agg(count("*").alias("calls"), count_if("failed").alias("failures"))
    )
    call_count = zeroifnull(F.sum("calls"))
    failure_count = zeroifnull(F.sum("failures"))
    (overall_rate,) = counts.agg((failure_count + 1) / (call_count + 2)).first()
    overall_log_odds = math.log(overall_rate / (1 - overall_rate))

    rate = (failure_count + _PRIOR_CALLS * overall_rate) / (call_count + _PRIOR_CALLS)
    scored = with_features(calls).withColumn("log_odds", lit(overall_log_odds))
    for feature_group in FEATURE_GROUPS:
        weights = counts.groupBy(*feature_group).agg(
            (log(rate / (1 - rate)) - overall_log_odds).alias("shift")
        )
        scored = skew_join(scored, broadcast_if_small(weights), feature_group)
        scored = scored.withColumn(
            "log_odds", col("log_odds") + zeroifnull("shift")
        ).drop("shift")
    return scored.select(
        *calls.columns, (1 / (1 + exp(-col("log_odds")))).alias("probability")
    )
