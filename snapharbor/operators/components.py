"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations for a long
chain is roughly logarithmic in its length, and no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from snapharbor.operators.keyed import skew_join
from snapharbor.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    estimate_num_partitions,
    temporary_settings,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected node to the minimum node id in its component, as ``node`` and ``root``.

    ``input_edges`` must have two columns of non-null node ids. Root nodes get no row of their own. The partition count
    is based on the size of the edge set, and each iteration's shuffle files are cleaned up before the next begins.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter(col("high") != col("low")).distinct())
    n_partitions = estimate_num_partitions(edges)
    while True:
        with temporary_settings(input_edges.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            edges = materialize(
                _small_star(
                    _large_star(edges.coalesce(n_partitions), n_partitions),
                    n_partitions,
                )
            )
        if edges.filter("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    rewired = skew_join(edges, min_neighbours.coalesce(n_partitions), ["low"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )
    return rewired.coalesce(n_partitions)


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_rewiring = col("low") != col("smallest")
    rewired = skew_join(edges, min_neighbours.coalesce(n_partitions), ["high"]).select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return (
        rewired.coalesce(n_partitions)
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
        .coalesce(n_partitions)
    )
