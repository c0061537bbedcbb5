"""Connected components are exact, and large buckets generate few candidate pairs per node."""

from pyspark.sql.functions import lit

from snapharbor.llm.linking import PairMatcher, find_cluster_roots
from tests.helpers import assert_same_rows


def test_clusters_duplicates_without_all_pairs_when_bucket_leader_does_not_match(spark):
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("low >= 3 OR low = 1 AND high = 2")

    nodes_df = spark.range(500).toDF("node")
    members_df = nodes_df.withColumns(
        {"bucket": lit(0), "probes": lit(True), "listed": lit(True)}
    )
    matcher = PairMatcher(
        nodes_df.withColumn("outline", lit(0)),
        lambda left, right: left == right,
        verify,
    )
    assert_same_rows(
        find_cluster_roots(members_df, matcher),
        [(2, 1), *((node, 3) for node in range(4, 500))],
    )
    assert sum(pair_counts) < 30 * 500
