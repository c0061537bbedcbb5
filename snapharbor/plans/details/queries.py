"""Entry points for fetched documents. Any writes go to ``folder``, or a new shared folder by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.functions.naming import table_name
from snapharbor.plans.details import profiles, structure
from snapharbor.sources.inputs import read_endpoints, read_table
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse


def detail_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's fields to detect schema drift: additions, removals and type changes."""
    return structure.field_profile(_replies(spark, data_dir))


def flatten_document_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all current documents into one table of paths and values, regardless of schema or nesting depth."""
    return structure.document_leaves(_replies(spark, data_dir))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each character's consecutive unchanged daily documents into versions with a first and last date."""
    return structure.content_versions(_replies(spark, data_dir))


def character_daily_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return one typed row per character and day from the basic, popularity and dojang documents."""
    profile_df = profiles.daily_profiles(_replies(spark, data_dir))
    spec = TableSpec.like(
        profile_df,
        "character_daily_profile",
        partition_by=("request_date",),
        rebalance=True,
    )
    return Warehouse(spark, folder).table(spec).replace(profile_df)


def character_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the name-value pairs in the stat documents into one numeric column per stat."""
    return profiles.daily_stats(_replies(spark, data_dir))


def flatten_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested equipment documents into one row per item and bonus."""
    return profiles.equipment_rows(_replies(spark, data_dir))


def merge_skill_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate skills across all eleven grades per character and day, and list the missing grades."""
    return profiles.merged_skills(_replies(spark, data_dir))


def level_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily series of each character's level and experience, with daily and weekly gains."""
    return profiles.level_series(_replies(spark, data_dir))


def top_characters_per_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily leaderboard of the top ten characters in each world."""
    return profiles.daily_leaderboard(_replies(spark, data_dir))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_replies")
