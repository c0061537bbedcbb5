"""Entry points for the reports on characters, accounts and achievements."""

from pyspark.sql import DataFrame, SparkSession

from snapharbor.plans.characters import accounts, history, identity
from snapharbor.sources.inputs import read_table, read_tables
from snapharbor.sources.tables import TableSpec
from snapharbor.sources.warehouse import Warehouse


def character_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each character's account, name, world and class."""
    versions = history.character_versions(
        read_table(spark, data_dir, "staged_characters")
    )
    return (
        Warehouse(spark, folder)
        .table(TableSpec.like(versions, "character_history"))
        .replace(versions)
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the characters added and removed between each account's consecutive snapshots."""
    return history.diff_rosters(read_table(spark, data_dir, "staged_characters"))


def crosscheck_roster_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily character lists with the backfilled basic documents by character and day."""
    return history.compare_with_details(
        *read_tables(spark, data_dir, "staged_characters", "detail_replies")
    )


def colliding_character_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that match multiple characters, either exactly or under a lenient database collation."""
    return identity.name_collisions(read_table(spark, data_dir, "target_characters"))


def link_character_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities across renames and reissued IDs to keep each character's history linked."""
    staged, target = read_tables(
        spark, data_dir, "staged_characters", "target_characters"
    )
    return identity.resolve_identities(staged.unionByName(target))


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both target tables per account: characters, main character, achievements and rank by score."""
    return accounts.overview(
        *read_tables(spark, data_dir, "target_characters", "target_achievements")
    )


def achievement_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive unlock events from the cumulative daily achievement snapshots."""
    return accounts.unlock_events(read_table(spark, data_dir, "staged_achievements"))


def achievement_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of collected accounts that have each achievement."""
    return accounts.daily_rarity(read_table(spark, data_dir, "staged_achievements"))
