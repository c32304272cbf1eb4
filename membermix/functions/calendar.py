"""Business-day and local-time expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    expr,
    greatest,
    hour,
    lit,
    pmod,
    trunc,
    weekday,
    when,
)

from membermix.config import DEFAULT_RULES, ChainRules

PADDED_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def day_literal(day: date) -> Column:
    """Return a DATE literal."""
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def local_hour(utc_timestamp: Column, rules: ChainRules = DEFAULT_RULES) -> Column:
    """Return the hour (0 to 23) of a UTC timestamp in the stores' local time."""
    return pmod(hour(utc_timestamp) + rules.utc_offset_hours, lit(24))


def business_date(utc_timestamp: Column, rules: ChainRules = DEFAULT_RULES) -> Column:
    """Return the business date of a UTC timestamp."""
    return (utc_timestamp + _utc_offset(rules)).cast("date")


def business_day_start_utc(day: Column, rules: ChainRules = DEFAULT_RULES) -> Column:
    """Return the UTC timestamp at which a business day starts."""
    return day.cast("timestamp_ntz") - _utc_offset(rules)


def count_calendar_days(first_day: Column, last_day: Column) -> Column:
    """Count the days from `first_day` to `last_day` inclusive, with a minimum of 1."""
    return greatest(datediff(last_day, first_day) + 1, lit(1))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday: 1 for Monday through 7 for Sunday."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def month_start(day: Column | str = "biz_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(day, "month").alias("month_start")


def week_start(day: Column | str = "biz_date") -> Column:
    """Truncate a date to the Monday of its week, aliased as `week_start`."""
    return trunc(day, "week").alias("week_start")


def parse_date(text: Column, pattern: str = PADDED_DAY_PATTERN) -> Column:
    """Parse `text` as a date; null unless it fully matches `pattern` and is a valid date."""
    return _parse_strictly(text, pattern, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse `text` as a timestamp; null unless it is valid and exactly ``yyyy-MM-dd HH:mm:ss``."""
    return _parse_strictly(
        text, f"{PADDED_DAY_PATTERN} {TIME_PATTERN}", "timestamp_ntz"
    )


def _parse_strictly(text: Column, pattern: str, data_type: str) -> Column:
    # A cast alone would also accept surrounding whitespace, missing components and year 0.
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast(data_type))


def _utc_offset(rules: ChainRules) -> Column:
    return expr(f"INTERVAL {rules.utc_offset_hours} HOURS")
