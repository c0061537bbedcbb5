"""Tests that estimates stay within their error bounds and models match or beat a baseline on held-out data."""

import hashlib
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from snapharbor.plain_sql import plain_sql
from snapharbor.plans.models import queries as models
from snapharbor.plans.models.builds import SHARES, cluster_builds
from snapharbor.plans.models.failure_risk import score_calls
from snapharbor.plans.models.recommendations import recommend
from snapharbor.plans.monitoring import queries as monitoring
from snapharbor.plans.monitoring.estimates import distinct_characters, hot_characters
from snapharbor.sources.inputs import read_table
from tests.helpers import assert_same_rows, create_df, rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def calls(data_dir, columns):
    return run_sql(data_dir, f"SELECT {columns} FROM ({plain_sql('parsed_replies')})")


def test_approx_distinct_characters_is_within_five_percent(spark, data_dir):
    ocids_by_key = defaultdict(list)
    for endpoint, day, ocid in rows(calls(data_dir, "data_nm, call_day, ocid")):
        ocids_by_key[endpoint, day].append(ocid)
    estimates = rows(monitoring.approx_distinct_characters(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(ocids)) for key, ocids in ocids_by_key.items()],
    )
    for endpoint, day, _, daily, weekly in estimates:
        for estimate, days in ((daily, 1), (weekly, 7)):
            ocids = {
                ocid
                for lag in range(days)
                for ocid in ocids_by_key[endpoint, day - timedelta(lag)]
            } - {None}
            assert abs(estimate - len(ocids)) <= max(2, 0.05 * len(ocids))


def test_latency_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    by_endpoint = (
        calls(data_dir, "data_nm, elapsed_ms, strlen(body) AS size")
        .to_pandas()
        .groupby("data_nm")
    )
    estimates = rows(monitoring.approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(by_endpoint)
    for endpoint, timed_calls, *percentiles in estimates:
        latencies, sizes = (
            sorted(by_endpoint.get_group(endpoint)[name].dropna())
            for name in ("elapsed_ms", "size")
        )
        assert timed_calls == len(latencies)
        for estimate, quantile, values in zip(
            percentiles, (0.5, 0.95, 0.99, 0.99), [latencies] * 3 + [sizes]
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def assert_hot_characters(estimates, ocids):
    counts = Counter(ocid for (ocid,) in ocids if ocid is not None)
    total = counts.total()
    assert {ocid for ocid in counts if counts[ocid] >= 0.01 * total} <= {
        ocid for ocid, _, _ in estimates
    }
    for ocid, estimate, total_calls in estimates:
        assert (
            counts[ocid] >= 0.008 * total
            and abs(estimate - counts[ocid]) <= 0.002 * total
            and total_calls == total
        )


def test_approx_hot_characters_finds_all_heavy_hitters(spark, data_dir):
    assert_hot_characters(
        rows(monitoring.approx_hot_characters(spark, data_dir)),
        rows(calls(data_dir, "ocid")),
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    ocid = (
        when(col("id") % 100 == 0, "hot")
        .when(col("id") % 127 == 1, "warm")
        .otherwise(F.hex("id"))
    )
    df = spark.range(300_000).withColumns(
        {"ocid": ocid, "data_nm": lit("e"), "called_at": current_timestamp()}
    )
    ocids = rows(df.select("ocid"))
    assert_hot_characters(rows(hot_characters(df)), ocids)
    assert distinct_characters(df).first().characters_7d == pytest.approx(
        len(set(ocids)), rel=0.05
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_failure_risk_auc_matches_or_beats_endpoint_and_hour_baseline(spark, large_dir):
    columns = "call_id, data_nm, hour(called_at) AS hour, http_status IS DISTINCT FROM 200 AS failed, call_day"
    calls_pdf = calls(large_dir, columns).to_pandas()
    train, holdout = (
        split
        for _, split in calls_pdf.groupby(
            calls_pdf.call_day >= models.DEFAULT_FIRST_SCORED_DAY
        )
    )
    scored = holdout.merge(
        models.predict_call_failure(spark, large_dir).toArrow().to_pandas(),
        validate="1:1",
    )
    assert len(scored) == len(holdout) and scored.probability.between(0, 1).all()
    baseline = sum(
        scored[name].map(train.groupby(name).failed.mean())
        for name in ("data_nm", "hour")
    )
    assert area_under_roc(scored.probability, scored.failed) >= area_under_roc(
        baseline, scored.failed
    )


def test_failure_risk_handles_empty_history_and_has_no_target_leakage(
    spark, awkward_dir
):
    replies = read_table(spark, awkward_dir, "detail_replies")
    assert_same_rows(
        score_calls(replies.limit(0), replies).select("probability").distinct(),
        [(0.5,)],
    )
    features = replies.select(
        "call_id", "data_nm", "skill_grade", "request_date", "called_at"
    )
    history = replies.where("data_nm != 'character/basic'")
    unlabeled, labeled = (
        score_calls(history, df).select("call_id", "probability")
        for df in (features, replies)
    )
    assert_same_rows(unlabeled, labeled.dropna())


def test_build_cluster_inertia_does_not_exceed_largest_share_baseline(spark, data_dir):
    builds = models.cluster_character_builds(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT ocid, strength / total, agility / total, intellect / total, luck / total
        FROM (SELECT *, strength + agility + intellect + luck AS total FROM ({plain_sql("character_stats_wide")})
            QUALIFY request_date = max(request_date) OVER (PARTITION BY ocid))
        WHERE total > 0"""
    assert_same_rows(builds.select(["ocid", *SHARES]), run_sql(data_dir, expected_sql))

    builds_pdf = builds.to_pandas()
    shares = builds_pdf[list(SHARES)]

    def compute_centroid_distances(labels):
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    assert len(builds_pdf) > 0 and builds_pdf.cluster.between(0, 3).all()
    assert np.allclose(
        builds_pdf.distance, compute_centroid_distances(builds_pdf.cluster)
    )
    assert (builds_pdf.distance**2).sum() <= (
        compute_centroid_distances(shares.idxmax(axis=1)) ** 2
    ).sum() + 1e-9


def test_mixed_build_is_reassigned_to_nearest_cluster(spark):
    points = [(1.0, 0.0)] * 3 + [(0.51, 0.49)] + [(0.45, 0.55)] * 3
    shares = create_df(
        spark,
        ", ".join(f"{name} double" for name in SHARES),
        [(*point, 0.0, 0.0) for point in points],
    )
    assert dict(rows(cluster_builds(shares).select("strength_share", "cluster"))) == {
        1.0: 0,
        0.51: 1,
        0.45: 1,
    }


def split_holdout(data_dir):
    """Return training achievements per account, and one held-out achievement per account with at least three."""
    achievements_by_account = defaultdict(set)
    pairs = run_sql(
        data_dir, "SELECT account_id, achievement_id FROM staged_achievements"
    ).drop_null()
    for account, achievement in rows(pairs):
        achievements_by_account[account].add(achievement)
    holdout = {
        account: min(
            earned,
            key=lambda achievement: hashlib.sha256(
                f"{account}:{achievement}".encode()
            ).digest(),
        )
        for account, earned in achievements_by_account.items()
        if len(earned) >= 3
    }
    return {
        account: earned - {holdout.get(account)}
        for account, earned in achievements_by_account.items()
    }, holdout


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    train, holdout = split_holdout(data_dir)
    popularity = Counter(
        achievement for earned in train.values() for achievement in earned
    )
    recs = defaultdict(list)
    for account, *rec in sorted(rows(models.recommend_achievements(spark, data_dir))):
        recs[account].append(rec)

    hits = baseline_hits = 0
    for account, earned in train.items():
        candidates = sorted(
            popularity.keys() - earned,
            key=lambda achievement: (-popularity[achievement], achievement),
        )
        ranks, achievements, affinities, hit_flags = (
            zip(*recs[account]) if recs[account] else ((),) * 4
        )
        assert ranks == tuple(range(1, len(candidates[:5]) + 1))
        assert len(set(achievements) & set(candidates)) == len(ranks)
        assert all(map(math.isfinite, affinities)) and list(affinities) == sorted(
            affinities, reverse=True
        )
        assert hit_flags == tuple(
            achievement == holdout.get(account) for achievement in achievements
        )
        hits += sum(hit_flags)
        baseline_hits += holdout.get(account) in candidates[:5]
    assert len(holdout) < 200 or hits > 1.5 * baseline_hits


def get_recommendations(spark, achievements_by_account):
    pairs = [
        (account, achievement)
        for account, earned in achievements_by_account.items()
        for achievement in earned
    ]
    recs = recommend(
        create_df(spark, "account_id string, achievement_id bigint", pairs)
    )
    return recs.select("account_id", "place", "achievement_id")


@pytest.mark.parametrize(
    ("held", "expected"),
    [({"a": [1]}, []), ({"a": [1], "b": [1], "c": [1, 2]}, [("a", 1, 2), ("b", 1, 2)])],
)
def test_recommendations_require_no_minimum_account_count(spark, held, expected):
    assert_same_rows(get_recommendations(spark, held), expected)


def test_recommends_missing_achievements_for_nearly_complete_account(spark):
    missing = [3, 4, 9_000, 9_006, 19_998, 19_999]
    earned = {"all": range(20_000), "nearly": set(range(20_000)) - set(missing)}
    assert_same_rows(
        get_recommendations(spark, earned),
        [("nearly", *rec) for rec in enumerate(missing[:5], start=1)],
    )


def test_recommendations_fall_back_to_popularity_for_uncorrelated_achievements(spark):
    rng = random.Random(1)
    achievements_by_account = {
        f"a{index}": {int(rng.random() ** 2 * 60) for _ in range(6)}
        for index in range(300)
    }
    popularity = Counter(
        achievement
        for earned in achievements_by_account.values()
        for achievement in earned
    )
    ranking = sorted(
        popularity, key=lambda achievement: (-popularity[achievement], achievement)
    )
    expected = [
        (account, rank, achievement)
        for account, earned in achievements_by_account.items()
        for rank, achievement in enumerate(
            [entry for entry in ranking if entry not in earned][:5], start=1
        )
    ]
    assert_same_rows(get_recommendations(spark, achievements_by_account), expected)
