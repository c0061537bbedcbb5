"""Date conversion, parsing and formatting. The API uses Seoul time, which is UTC+9 all year."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    replace,
    try_to_date,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
_SEOUL_OFFSET_HOURS = 9


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def seoul_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in Seoul time."""
    return date_from_unix_date(
        floor((epoch_hour(timestamp) + _SEOUL_OFFSET_HOURS) / 24).cast("int")
    )


def seoul_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day (0-23) in Seoul time."""
    return pmod(epoch_hour(timestamp) + _SEOUL_OFFSET_HOURS, lit(24))


def format_api_date(date: Column) -> Column:
    """Format a date as it appears in API documents."""
    return concat(date.cast("string"), lit("T00:00+09:00"))


def compact_day(date: Column) -> Column:
    """Format a date as yyyyMMdd, the format used in the ledger and in object paths."""
    return replace(date.cast("string"), lit("-"))


def parse_compact_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date, or return null if invalid."""
    return try_to_date(text, "yyyyMMdd")


def parse_iso_date(text: Column, *, padded: bool = True) -> Column:
    """Parse a yyyy-MM-dd date, or return null if invalid. ``padded=False`` allows single-digit months and days."""
    month_day_pattern = r"\d{2}" if padded else r"\d{1,2}"
    return when(
        text.rlike(rf"\A(?!0000)\d{{4}}-{month_day_pattern}-{month_day_pattern}\z"),
        text.try_cast("date"),
    )


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start).cast("bigint") + 1
