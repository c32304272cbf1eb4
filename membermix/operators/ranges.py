"""Range joins between date ranges and daily rows, implemented with equi-joins only.

A range is a row with inclusive `date_from` and `date_to` bounds; a reversed range is empty. The
lookup tables built here have one row per calendar day, so they do not grow with the number of
orders or ranges, and the windows over them are small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    row_number,
    struct,
    unix_date,
)

from membermix.dates import DayRange, DayRanges, to_day_ranges
from membermix.functions.calendar import day_literal
from membermix.functions.logic import any_of
from membermix.runtime import checkpoint_eagerly

RANGE_COLUMNS = ("date_from", "date_to")


def filter_days(
    daily: DataFrame, days: DayRanges, date_col: str = "biz_date"
) -> DataFrame:
    """Keep the daily rows whose `date_col` falls within `days`."""
    bounds = [
        (day_literal(day_range.first), day_literal(day_range.last))
        for day_range in to_day_ranges(days)
    ]
    return daily.filter(
        any_of([col(date_col).between(first, last) for first, last in bounds])
    )


def collect_day_ranges(daily: DataFrame) -> list[DayRange]:
    """Collect the distinct business days as ranges, for pruning later scans.

    The number of collected rows is bounded by the number of calendar days.
    """
    valid_dates = filter_days(
        daily.select("biz_date").distinct(), DayRange(date.min, date.max)
    )
    return DayRange.runs(row.biz_date for row in valid_dates.collect())


def get_bounding_range(ranges: DataFrame) -> DayRanges:
    """Return the smallest range covering all `ranges`, or an empty list if they are all empty."""
    bounds = (
        ranges.filter("date_from <= date_to")
        .agg(F.min("date_from"), F.max("date_to"))
        .first()
    )
    return DayRange(*bounds) if bounds[0] else []


def join_to_ranges(
    daily: DataFrame, ranges: DataFrame, date_col: str = "biz_date"
) -> DataFrame:
    """Join daily rows to each distinct range containing them, adding its `day_count` of days with data.

    Suitable for any aggregate over a few ranges. For sums over many ranges, see `with_range_sums`.
    """
    # Join ranges to the distinct dates on year first, then join the daily rows on date.
    range_years = (
        ranges.select(*RANGE_COLUMNS)
        .filter("date_from <= date_to")
        .distinct()
        .selectExpr("*", "explode(sequence(year(date_from), year(date_to))) AS year")
    )
    distinct_days = daily.selectExpr(date_col, f"year({date_col}) AS year").distinct()
    range_days = (
        range_years.join(distinct_days, "year")
        .filter(f"{date_col} BETWEEN date_from AND date_to")
        .select(
            *RANGE_COLUMNS,
            date_col,
            count("*").over(Window.partitionBy(*RANGE_COLUMNS)).alias("day_count"),
        )
    )
    return daily.join(range_days, date_col)


def compute_running_totals(daily: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based day index, `place`, and replace `measures` with their running totals.

    `daily` must have one row per `biz_date`.
    """
    date_window = Window.orderBy("biz_date")
    running_sums = {name: F.sum(name).over(date_window) for name in measures}
    valid_days = daily.filter(
        "biz_date BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'"
    )
    return valid_days.withColumns(
        {"place": row_number().over(date_window), **running_sums}
    )


def with_range_boundary_totals(
    ranges: DataFrame, running_totals: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Add the `compute_running_totals` values as of the day before each range and its last day.

    The columns are `place_before` and `place_through`, and likewise for `measures`, all 0 before
    the first day with data. Each range costs two lookups regardless of its length.
    """
    value_cols = ["place", *measures]
    next_day = lead("biz_date").over(Window.orderBy("biz_date"))
    forward_filled = running_totals.withColumn(
        "until", coalesce(next_day - 1, "biz_date")
    ).selectExpr(
        "explode(sequence(unix_date(biz_date), unix_date(until))) AS day", *value_cols
    )
    last_day = least("date_to", running_totals.agg(F.max("biz_date")).scalar())
    for suffix, lookup_day in {
        "before": least(col("date_from") - 1, last_day),
        "through": last_day,
    }.items():
        output_cols = [f"{name}_{suffix}" for name in value_cols]
        joined = ranges.withColumn("day", unix_date(lookup_day)).join(
            forward_filled.toDF("day", *output_cols), "day", "left"
        )
        ranges = joined.drop("day").fillna(0, output_cols)
    return ranges


def with_range_sums(
    ranges: DataFrame, daily: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add each range's sums of `measures`, 0 if none. `daily` must have one row per `biz_date`."""
    boundary_totals = with_range_boundary_totals(
        ranges, compute_running_totals(daily, measures), measures
    )
    return boundary_totals.selectExpr(
        *ranges.columns, *(f"{m}_through - {m}_before AS {m}" for m in measures)
    )


def sum_ranges_by_key(
    ranges: DataFrame, daily: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` for each distinct range and each `key` that has a row in that range.

    Each key's running totals are forward-filled over all later days and joined on the range's last
    day, so the cost scales with the size of the result rather than the length of the ranges.
    """
    indexed_days = checkpoint_eagerly(
        compute_running_totals(daily.select("biz_date").distinct())
    )
    key_window = Window.partitionBy(key).orderBy("place")
    running_sums = [
        coalesce(F.sum(name).over(key_window), lit(0)).alias(name) for name in measures
    ]
    fill_until = coalesce(
        lead("place").over(key_window) - 1, indexed_days.agg(F.max("place")).scalar()
    )
    forward_filled = (
        daily.join(indexed_days, "biz_date")
        .select(
            key,
            "place",
            fill_until.alias("until"),
            struct("place", *running_sums).alias("sums"),
        )
        .selectExpr(key, "explode(sequence(place, until)) AS place", "sums")
    )
    return (
        with_range_boundary_totals(
            ranges.select(*RANGE_COLUMNS).distinct(), indexed_days
        )
        .join(forward_filled.toDF(key, "place_through", "through"), "place_through")
        .filter("through.place > place_before")
        .join(
            forward_filled.toDF(key, "place_before", "before"),
            [key, "place_before"],
            "left",
        )
        .selectExpr(
            *RANGE_COLUMNS,
            key,
            *(f"through.{m} - nvl(before.{m}, 0) AS {m}" for m in measures),
        )
    )
