"""Detect character name collisions and resolve ocids that belong to the same character."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from snapharbor.functions.naming import normalize_nfc, normalize_name
from snapharbor.operators.components import connected_components
from snapharbor.operators.keyed import skew_join
from snapharbor.session import materialize


def name_collisions(characters: DataFrame) -> DataFrame:
    """Return names shared by multiple characters after NFC normalization, trimming and ASCII case folding."""
    names = characters.select("character_name", "ocid").dropna().distinct()
    names = materialize(
        names.withColumn("name_key", normalize_name(normalize_nfc("character_name")))
    )
    character_counts = names.groupBy("name_key").agg(
        count_distinct("ocid").alias("characters"), F.min("ocid").alias("first_ocid")
    )
    spelling_counts = (
        names.groupBy("name_key", "character_name")
        .count()
        .groupBy("name_key")
        .agg(
            count("*").alias("spellings"),
            (F.max("count") > 1).alias("collides_exactly"),
        )
    )
    collisions = character_counts.filter(col("characters") > 1).join(
        spelling_counts, "name_key"
    )
    return collisions.select(
        "name_key", "characters", "spellings", "first_ocid", "collides_exactly"
    )


def resolve_identities(characters: DataFrame) -> DataFrame:
    """Map each ocid to the minimum ocid in its connected component, linking ocids by account and name.

    Edges connect each ocid to the minimum ocid with the same account and name, rather than connecting every pair.
    """
    match_keys = ["account_id", "character_name"]
    records = materialize(
        characters.filter(col("ocid").isNotNull())
        .select("ocid", *match_keys)
        .distinct()
    )
    matchable = records.dropna()
    edges = skew_join(
        matchable,
        matchable.groupBy(*match_keys).agg(F.min("ocid").alias("first_ocid")),
        match_keys,
    )
    roots = connected_components(edges.select("ocid", "first_ocid")).withColumnRenamed(
        "node", "ocid"
    )

    def with_identity(*columns: str) -> DataFrame:
        joined = skew_join(records.select(*columns).distinct(), roots, ["ocid"])
        return joined.select(*columns, coalesce("root", "ocid").alias("identity_id"))

    members = with_identity("ocid")
    member_names = with_identity("ocid", "character_name")
    ocid_counts = members.groupBy("identity_id").agg(count("*").alias("ocids"))
    name_counts = member_names.groupBy("identity_id").agg(
        count_distinct("character_name").alias("names")
    )
    return skew_join(
        members, ocid_counts.join(name_counts, "identity_id"), ["identity_id"]
    )
