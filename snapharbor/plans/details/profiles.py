"""Typed tables for endpoints with a known schema, built from the latest JSON object per character and request date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    get,
    getbit,
    inline_outer,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from snapharbor.domain import SKILL_ENDPOINT, SKILL_GRADES
from snapharbor.functions.calls import grade_bit
from snapharbor.functions.json_values import (
    bigint_at,
    is_object,
    array_at,
    string_at,
    get_typed_field,
)
from snapharbor.operators.keyed import latest_per_key
from snapharbor.operators.replies import (
    REPLY_ORDER,
    character_object_replies,
    latest_daily_documents,
    with_document,
)

BASIC_ENDPOINT = "character/basic"
STAT_ENDPOINT = "character/stat"
EQUIPMENT_ENDPOINT = "character/item-equipment"

# The flat fields that make up a daily profile, by endpoint.
PROFILE_FIELDS = {
    BASIC_ENDPOINT: {
        "character_name": "string",
        "world_name": "string",
        "character_class": "string",
        "guild_name": "string",
        "character_level": "bigint",
        "character_exp": "bigint",
    },
    "character/popularity": {"popularity": "bigint"},
    "character/dojang": {"best_floor": "bigint", "best_time": "bigint"},
}
STAT_NAMES = ("strength", "agility", "intellect", "luck", "power")
LEADERBOARD_PLACES = 10

_DAILY_KEY = ("ocid", "request_date")


def _profile_columns(endpoint: str, *names: str) -> list[Column]:
    field_types = PROFILE_FIELDS[endpoint]
    return [
        get_typed_field(col("document"), name, field_types[name])
        for name in names or field_types
    ]


def daily_profiles(replies: DataFrame) -> DataFrame:
    """Return one row per character and day with the ``PROFILE_FIELDS`` columns, using a single aggregation."""
    endpoint_structs = [
        when(
            col("data_nm") == endpoint,
            struct(*REPLY_ORDER, *_profile_columns(endpoint)),
        ).alias(endpoint)
        for endpoint in PROFILE_FIELDS
    ]
    grouped = (
        character_object_replies(replies, *PROFILE_FIELDS)
        .select(*_DAILY_KEY, *endpoint_structs)
        .groupBy(*_DAILY_KEY)
    )
    latest = grouped.agg(
        *(F.max(endpoint).alias(endpoint) for endpoint in PROFILE_FIELDS)
    )
    document_count = sum(
        col(endpoint).isNotNull().cast("int") for endpoint in PROFILE_FIELDS
    )
    fields = [
        col(endpoint)[name].alias(name)
        for endpoint, names in PROFILE_FIELDS.items()
        for name in names
    ]
    return latest.select(*_DAILY_KEY, document_count.alias("documents"), *fields)


def with_stats(stat_replies: DataFrame) -> DataFrame:
    """Add a bigint column for each of ``STAT_NAMES`` from its first matching entry, or null if not 1 to 18 digits."""
    pairs = transform(
        array_at(col("document"), "$.final_stat"),
        lambda stat: struct(
            get_typed_field(stat, "stat_name", "string"),
            get_typed_field(stat, "stat_value", "string"),
        ),
    )

    def parse_stat(name: str) -> Column:
        raw_value = get(
            "stats.stat_value",
            (array_position("stats.stat_name", name) - 1).cast("int"),
        )
        return when(raw_value.rlike(r"\A\d{1,18}\z"), raw_value.try_cast("bigint"))

    stat_cols = {name: parse_stat(name) for name in STAT_NAMES}
    return stat_replies.withColumn("stats", pairs).withColumns(stat_cols).drop("stats")


def daily_stats(replies: DataFrame) -> DataFrame:
    """Return one row per character and day with one numeric column per stat."""
    stats = with_stats(character_object_replies(replies, STAT_ENDPOINT)).select(
        *_DAILY_KEY, *REPLY_ORDER, *STAT_NAMES
    )
    return latest_per_key(stats, _DAILY_KEY, REPLY_ORDER).drop("called_at")


def equipment_rows(replies: DataFrame) -> DataFrame:
    """Explode equipment into one row per item and bonus. An item without bonuses yields one row with ``bonus_no`` 0."""

    def parse_item(item: Column) -> Column:
        return struct(
            get_typed_field(item, "slot", "string"),
            get_typed_field(item, "item_name", "string"),
            get_typed_field(item, "stars", "bigint"),
            bigint_at(item, "$.option.attack").alias("attack"),
            transform(
                array_at(item, "$.option.bonuses"), lambda bonus: string_at(bonus)
            ).alias("bonuses"),
        )

    items = transform(array_at(col("document"), "$.item_equipment"), parse_item).alias(
        "items"
    )
    bonuses = (
        latest_daily_documents(replies, EQUIPMENT_ENDPOINT, [items])
        .select(*_DAILY_KEY, posexplode("items").alias("item_no", "item"))
        .select("*", posexplode_outer("item.bonuses").alias("bonus_no", "bonus"))
    )
    positions = [
        zeroifnull(col(name).cast("bigint") + 1).alias(name)
        for name in ("item_no", "bonus_no")
    ]
    return bonuses.select(
        *_DAILY_KEY,
        *positions,
        "item.slot",
        "item.item_name",
        "item.stars",
        "item.attack",
        "bonus",
    )


def merged_skills(replies: DataFrame) -> DataFrame:
    """Merge per-grade skill responses by character and day, and list the grades that have no document yet."""
    is_skill_call = (col("data_nm") == SKILL_ENDPOINT) & col("skill_grade").isin(
        *SKILL_GRADES
    )
    calls = with_document(replies.filter(is_skill_call & col("ocid").isNotNull()))
    skills = transform(
        array_at(col("document"), "$.character_skill"),
        lambda skill: struct(
            get_typed_field(skill, "skill_name", "string"),
            get_typed_field(skill, "skill_level", "bigint"),
        ),
    )
    document = when(
        is_object(col("document")), struct(*REPLY_ORDER, skills.alias("skills"))
    )
    per_grade = (
        calls.withColumn("latest", document)
        .groupBy(*_DAILY_KEY, "skill_grade")
        .agg(F.max("latest").alias("latest"))
    )

    # Track completed grades in a bitmask on each skill row so the responses are scanned only once.
    done_mask = when(
        col("latest").isNotNull(), grade_bit(col("skill_grade"))
    ).otherwise(0)
    exploded = per_grade.select(
        *_DAILY_KEY, done_mask.alias("done"), inline_outer("latest.skills")
    )
    per_skill = exploded.groupBy(*_DAILY_KEY, "skill_name").agg(
        bit_or("done").alias("done"), F.max("skill_level").alias("level")
    )
    daily_totals = per_skill.groupBy(*_DAILY_KEY).agg(
        bit_or("done").alias("done"),
        count("skill_name").alias("skills"),
        zeroifnull(F.sum(when(col("skill_name").isNotNull(), col("level")))).alias(
            "total_level"
        ),
    )
    missing_grades = [
        when(getbit("done", lit(bit)) == 0, grade)
        for bit, grade in enumerate(SKILL_GRADES)
    ]
    return daily_totals.select(
        *_DAILY_KEY,
        bit_count("done").alias("grades_done"),
        concat_ws(",", *missing_grades).alias("missing_grades"),
        "skills",
        "total_level",
    )


def level_series(replies: DataFrame) -> DataFrame:
    """Return one row per day between a character's first and last observation, forward-filling missing days."""
    level = col("character_level")
    exp = col("character_exp")
    documents = latest_daily_documents(
        replies,
        BASIC_ENDPOINT,
        _profile_columns(BASIC_ENDPOINT, "character_level", "character_exp"),
    )
    next_observed_date = lead("request_date").over(
        Window.partitionBy("ocid").orderBy("request_date")
    )
    series = (
        documents.filter(level.isNotNull() & exp.isNotNull())
        .withColumn(
            "valid_until", coalesce(date_sub(next_observed_date, 1), "request_date")
        )
        .withColumn("series_date", explode(sequence("request_date", "valid_until")))
    )
    window = Window.partitionBy("ocid").orderBy("series_date")
    return series.select(
        "ocid",
        "series_date",
        (col("series_date") == col("request_date")).alias("is_observed"),
        level,
        exp,
        try_subtract(level, lag(level).over(window)).alias("level_gain"),
        try_subtract(exp, lag(exp).over(window)).alias("exp_gain"),
        try_subtract(exp, lag(exp, 7).over(window)).alias("exp_gain_7d"),
    )


def daily_leaderboard(replies: DataFrame, top_n: int = LEADERBOARD_PLACES) -> DataFrame:
    """Return the ``top_n`` characters per world and day. Spark applies the limit in each task before the shuffle."""
    fields = _profile_columns(
        BASIC_ENDPOINT,
        "world_name",
        "character_name",
        "character_level",
        "character_exp",
    )
    candidates = latest_daily_documents(replies, BASIC_ENDPOINT, fields).dropna(
        subset=["world_name", "character_level"]
    )
    rank_window = Window.partitionBy("request_date", "world_name").orderBy(
        desc("character_level"), desc_nulls_last("character_exp"), "ocid"
    )
    top_ranked = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_ranked.select(
        "request_date",
        "world_name",
        "place",
        "ocid",
        "character_name",
        "character_level",
        "character_exp",
    )
