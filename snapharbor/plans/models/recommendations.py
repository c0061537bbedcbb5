"""Recommend the achievements that an account is most likely to earn next.

Accounts are clustered into segments of similar players. An achievement's affinity is the share of the account's segment
that holds it, blended with its share among all accounts. Each segment has a ranking of all achievements by affinity.
This avoids pairwise joins of accounts or achievements, and never collects an account's full list of achievements.
"""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    when,
    xxhash64,
)

from snapharbor.domain import ACHIEVEMENTS
from snapharbor.operators.keyed import broadcast_if_small, skew_join
from snapharbor.operators.running import with_position
from snapharbor.session import materialize

log = logging.getLogger(__name__)

TOP_K = 5
NUM_SEGMENTS = 8
MIN_ACHIEVEMENTS_FOR_HOLDOUT = 3

# The global popularity ranking uses the first id after the real segments.
_POPULARITY_SEGMENT = NUM_SEGMENTS

_SEGMENT_WEIGHT = 0.75
_MAX_TERMS = 1 << 16
_SEED = 7


def held_achievements(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (account, achievement) pairs across all snapshots."""
    return snapshots.select(*ACHIEVEMENTS.key).dropna().distinct()


def leave_one_out_split(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``held`` into training and holdout sets.

    Each account with enough achievements has one held out, chosen deterministically by hash.
    """
    key_hash = sha2(concat_ws(":", *ACHIEVEMENTS.key), 256)
    candidates = held.groupBy("account_id").agg(
        count("*").alias("held"),
        min_by("achievement_id", key_hash).alias("achievement_id"),
    )
    holdout = materialize(
        candidates.filter(col("held") >= MIN_ACHIEVEMENTS_FOR_HOLDOUT).drop("held")
    )
    return held.join(holdout, list(ACHIEVEMENTS.key), "left_anti"), holdout


def recommend(held: DataFrame, n_features: int = 512, max_iter: int = 10) -> DataFrame:
    """Return each account's recommendations, one row per ``place`` with an ``achievement_id`` and its ``affinity``.

    The segment model is validated on a holdout set. Global popularity is used instead if the model does not beat it by
    two standard deviations, or if there are no more accounts than segments. The model is fitted on achievements hashed
    into ``n_features`` features, for up to ``max_iter`` iterations. Fallback and non-convergence are logged.
    """
    held = materialize(held)
    accounts = _account_features(held)
    if model := _fit_validated_segment_model(held, n_features, max_iter):
        accounts = model.transform(accounts)
    else:
        log.info("no segments beat plain popularity, which is used instead")
        accounts = accounts.withColumn("segment", lit(_POPULARITY_SEGMENT))
    segmented = _with_segment(held, accounts)
    return _top_k_recommendations(segmented, _rank_by_segment(segmented)).drop(
        "segment"
    )


def _account_features(held: DataFrame) -> DataFrame:
    """Return each account's achievement count and its achievement ids hashed into at most ``_MAX_TERMS`` ``terms``."""
    terms = collect_set(pmod(xxhash64("achievement_id"), lit(_MAX_TERMS)))
    return held.groupBy("account_id").agg(
        count("*").alias("held"), terms.alias("terms")
    )


def _fit_validated_segment_model(
    held: DataFrame, n_features: int, max_iter: int
) -> PipelineModel | None:
    train, holdout = leave_one_out_split(held)
    accounts = materialize(_account_features(train))
    if accounts.count() <= NUM_SEGMENTS:
        return None
    model = _fit_segment_model(accounts, n_features, max_iter)
    segmented = _with_segment(train, model.transform(accounts))
    with_baseline = segmented.withColumn(
        "segment", explode(array("segment", lit(_POPULARITY_SEGMENT)))
    )
    hits = _top_k_recommendations(with_baseline, _rank_by_segment(segmented)).join(
        holdout, list(ACHIEVEMENTS.key)
    )
    # As in McNemar's test, only discordant pairs count: accounts where exactly one of the two rankings scores a hit.
    vote = when(col("segment") == _POPULARITY_SEGMENT, -1).otherwise(1)
    votes = hits.groupBy("account_id").agg(F.sum(vote).alias("vote"))
    wins, losses = votes.agg(
        count_if(col("vote") > 0), count_if(col("vote") < 0)
    ).first()
    return model if wins - losses > 2 * math.sqrt(wins + losses) else None


def _fit_segment_model(
    accounts: DataFrame, n_features: int, max_iter: int
) -> PipelineModel:
    """Cluster accounts on normalized TF-IDF vectors, which down-weight achievements that nearly all accounts hold.

    Two similar accounts may share no achievement at all, which would leave k-means stuck at its initial centroids.
    It therefore runs on the principal components, where co-occurring achievements have similar loadings.
    """
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="direction"),
        PCA(inputCol="direction", outputCol="components", k=NUM_SEGMENTS),
        Normalizer(inputCol="components", outputCol="features"),
        # The block solver fails when there are fewer distinct feature vectors than segments.
        KMeans(
            k=NUM_SEGMENTS,
            maxIter=max_iter,
            seed=_SEED,
            solver="row",
            predictionCol="segment",
        ),
    ]
    model = Pipeline(stages=stages).fit(accounts)
    if model.stages[-1].summary.numIter >= max_iter:
        log.warning("the segments had not settled after %d steps", max_iter)
    return model


def _with_segment(held: DataFrame, accounts: DataFrame) -> DataFrame:
    return materialize(
        skew_join(
            held, accounts.select("account_id", "held", "segment"), ["account_id"]
        )
    )


def _rank_by_segment(segmented: DataFrame) -> DataFrame:
    """Return the ``affinity`` and 1-based ``rank`` of every known achievement, per segment and by global popularity."""
    sizes = dict(
        segmented.groupBy("segment").agg(count_distinct("account_id")).collect()
    )
    popularity = count("*") / max(sum(sizes.values()), 1)
    shares = (
        count_if(col("segment") == segment) / sizes.get(segment, 1)
        for segment in range(NUM_SEGMENTS)
    )
    blended = [
        _SEGMENT_WEIGHT * share + (1 - _SEGMENT_WEIGHT) * popularity for share in shares
    ]
    affinities = segmented.groupBy("achievement_id").agg(
        array(*blended, popularity).alias("affinities")
    )
    scores = affinities.select(
        "achievement_id", posexplode("affinities").alias("segment", "affinity")
    )
    ranked = with_position(
        scores, "rank", group=["segment"], order=[desc("affinity"), "achievement_id"]
    )
    return broadcast_if_small(materialize(ranked.withColumn("rank", col("rank") + 1)))


def _top_k_recommendations(segmented: DataFrame, rankings: DataFrame) -> DataFrame:
    """For each account, return the ``TOP_K`` highest-ranked achievements of its segment that it does not hold.

    Each of them is at most ``TOP_K`` ranks below the top or below an achievement that the account holds, so only
    those ranks are candidates. Spark keeps each task's top ``TOP_K`` candidates before the final shuffle.
    """
    account_key = ("account_id", "segment")
    rank = col("rank")
    ranked = skew_join(segmented, rankings, ["segment", "achievement_id"], "inner")
    anchor_rank = when(rank < col("held") + TOP_K, rank)
    anchors = (
        ranked.select(*account_key, explode(array(lit(0), anchor_rank)).alias("rank"))
        .dropna()
        .distinct()
    )
    offsets = anchors.withColumn("step", explode(sequence(lit(0), lit(TOP_K))))
    candidates = offsets.groupBy(*account_key, (rank + col("step")).alias("rank")).agg(
        (F.min("step") > 0).alias("is_lacking")
    )
    row_num = row_number().over(Window.partitionBy(*account_key).orderBy(rank))
    top_k = (
        candidates.filter("is_lacking")
        .select(*account_key, rank, row_num.alias("place"))
        .filter(col("place") <= TOP_K)
    )
    return skew_join(top_k, rankings, ["segment", "rank"], "inner").drop("rank")
