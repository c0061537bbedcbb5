"""Domain definitions: datasets, endpoints, load statuses and rate limits."""

from dataclasses import dataclass

# Ledger statuses. A successful load transitions through the first four in this order.
READY = "READY"
STAGING = "STAGING"
PROCESSING = "PROCESSING"
DONE = "DONE"
FAIL = "FAIL"
SUPERSEDED = "SUPERSEDED"
OPEN_STATUSES = (READY, STAGING, PROCESSING)

# The API's character-level endpoints, in backfill request order.
CHARACTER_ENDPOINTS = (
    "character/basic",
    "character/popularity",
    "character/stat",
    "character/hyper-stat",
    "character/propensity",
    "character/ability",
    "character/item-equipment",
    "character/cashitem-equipment",
    "character/symbol-equipment",
    "character/set-effect",
    "character/beauty-equipment",
    "character/android-equipment",
    "character/pet-equipment",
    "character/skill",
    "character/link-skill",
    "character/vmatrix",
    "character/hexamatrix",
    "character/hexamatrix-stat",
    "character/dojang",
    "character/other-stat",
    "character/ring-exchange-skill-equipment",
    "character/ring-reserve-skill-equipment",
)

# The skill endpoint returns one grade per request. Grades are listed in the order they are earned.
SKILL_ENDPOINT = "character/skill"
SKILL_GRADES = (
    "0",
    "1",
    "1.5",
    "2",
    "2.5",
    "3",
    "4",
    "hyperpassive",
    "hyperactive",
    "5",
    "6",
)

# Key columns that identify a queue message and an API request, respectively.
MESSAGE_KEY = ("ocid", "request_date", "data_nm")
REQUEST_KEY = (*MESSAGE_KEY, "skill_grade")

# API rate limit per consumer.
CALLS_PER_SECOND = 5


@dataclass(frozen=True)
class Dataset:
    """Definition of a daily account-level snapshot and its flattened table.

    Each account record in the snapshot has an array, ``list_field``, whose element schema is ``element_fields``, given
    as (name, type) pairs. ``key`` is the primary key of the target table, and ``subject`` is the suffix of the input
    table names ``staged_<subject>`` and ``target_<subject>``.
    """

    endpoint: str
    subject: str
    list_field: str
    element_fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.endpoint.replace("/", "_")

    @property
    def list_path(self) -> str:
        return f"$.{self.list_field}"

    @property
    def staging_table(self) -> str:
        return f"stg.stg_{self.name}"

    @property
    def value_columns(self) -> list[str]:
        """The columns extracted from the snapshot payload."""
        return ["account_id", *(name for name, _ in self.element_fields)]

    @property
    def schema(self) -> str:
        """The DDL schema of a staged or promoted row."""
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in self.element_fields
        )
        return f"account_id string, {fields}, date_info string, load_id string, loaded_at timestamp"


CHARACTERS = Dataset(
    endpoint="character/list",
    subject="characters",
    list_field="character_list",
    element_fields=(
        ("ocid", "string"),
        ("character_name", "string"),
        ("world_name", "string"),
        ("character_class", "string"),
        ("character_level", "bigint"),
    ),
    key=("ocid",),
)

ACHIEVEMENTS = Dataset(
    endpoint="user/achievement",
    subject="achievements",
    list_field="achievement_achieve",
    element_fields=(
        ("achievement_id", "bigint"),
        ("achievement_name", "string"),
        ("score", "double"),
    ),
    key=("account_id", "achievement_id"),
)

DATASETS = {dataset.name: dataset for dataset in (CHARACTERS, ACHIEVEMENTS)}
