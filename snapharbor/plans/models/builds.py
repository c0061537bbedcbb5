"""Cluster characters into build types by their stat distribution."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from snapharbor.operators.keyed import latest_per_key
from snapharbor.operators.replies import REPLY_ORDER, character_object_replies
from snapharbor.plans.details.profiles import STAT_ENDPOINT, with_stats
from snapharbor.session import materialize

log = logging.getLogger(__name__)

BUILD_STATS = ("strength", "agility", "intellect", "luck")
SHARES = tuple(f"{stat}_share" for stat in BUILD_STATS)

_TOLERANCE = 1e-6

Centroids = dict[int, tuple[float, ...]]


def stat_shares(replies: DataFrame) -> DataFrame:
    """Normalize each character's latest ``BUILD_STATS`` to sum to 1, dropping rows with a null stat or a zero total."""
    order_cols = ("request_date", *REPLY_ORDER)
    stats = with_stats(character_object_replies(replies, STAT_ENDPOINT)).select(
        "ocid", *order_cols, *BUILD_STATS
    )
    total = sum(map(col, BUILD_STATS))
    shares = [
        (col(stat) / total).alias(share) for stat, share in zip(BUILD_STATS, SHARES)
    ]
    return (
        latest_per_key(stats, ["ocid"], order_cols)
        .filter(total > 0)
        .select("ocid", *shares)
    )


def cluster_builds(shares: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Add each character's ``cluster`` and its ``distance`` from the cluster centroid.

    Runs k-means, initialized by grouping characters by their largest share. Unlike MLlib's random initialization,
    this is deterministic, never fits worse than the initial grouping, and keeps cluster n close to the nth stat.
    Each iteration is one aggregation that collects at most four rows. If the fit does not converge within
    ``max_iterations``, a warning is logged and the last assignment is used.
    """
    points = materialize(shares)
    initial_cluster = array_position(array(*SHARES), greatest(*SHARES)).cast("int") - 1
    assignments = points.withColumn("cluster", initial_cluster)
    previous, centroids = {}, _compute_centroids(assignments)
    for _ in range(max_iterations):
        if all(
            cluster in previous
            and math.dist(centroids[cluster], previous[cluster]) < _TOLERANCE
            for cluster in centroids
        ):
            break
        assignments = points.withColumn("cluster", _nearest_centroid(centroids))
        previous, centroids = centroids, _compute_centroids(assignments)
    else:
        log.warning("the build types had not settled after %d steps", max_iterations)
    sq_distances = [
        when(col("cluster") == cluster, _squared_distance(centroid))
        for cluster, centroid in centroids.items()
    ]
    return assignments.withColumn("distance", sqrt(coalesce(*sq_distances, lit(0.0))))


def _compute_centroids(assignments: DataFrame) -> Centroids:
    return {
        cluster: tuple(mean)
        for cluster, *mean in assignments.groupBy("cluster").avg(*SHARES).collect()
    }


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        struct(_squared_distance(centroid), lit(cluster).alias("id"))
        for cluster, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["id"]


def _squared_distance(centroid: tuple[float, ...]) -> Column:
    return expr(
        " + ".join(
            f"pow({share} - {value!r}D, 2)" for share, value in zip(SHARES, centroid)
        )
    )
