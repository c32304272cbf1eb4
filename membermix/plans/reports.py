"""Management reports on mix breakdowns, trends and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import DayRange
from membermix.operators import breakdowns, incidents, trends
from membermix.plans.period import FIRST_DAY, LAST_DAY, DateLike
from membermix.sources.source import FileSource


def daily_mix_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all store-days in daily report order: by day, then ascending mix."""
    return breakdowns.rank_store_days(FileSource(spark, data_dir).store_days())


def mix_by_area_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and mix by area, store type and month, with all subtotals and the grand total."""
    source = FileSource(spark, data_dir)
    return breakdowns.build_area_type_month_cube(
        source.store_days(), source.table("shop_config"), source.table("shops_area")
    )


def mix_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's mix with the chain-wide mix by local weekday and hour."""
    return breakdowns.compute_weekday_hour_mix(FileSource(spark, data_dir).sales())


def area_best_worst_stores(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the stores with the highest and lowest mix in each area and month."""
    source = FileSource(spark, data_dir)
    return breakdowns.get_top_and_bottom_stores(
        source.store_days(), source.table("shops_area"), places
    )


def store_rolling_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily, rolling 8-day, rolling 28-day and month-to-date mix."""
    return trends.compute_rolling_mix(FileSource(spark, data_dir).store_days())


def store_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's week-over-week mix change, ranking the largest drops first."""
    return trends.compute_weekly_change(FileSource(spark, data_dir).store_days())


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month store transitions between mix bands."""
    return trends.compute_band_migration(FileSource(spark, data_dir).store_days())


def cohort_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    lock_from: DateLike = FIRST_DAY,
    lock_to: DateLike = date(2026, 1, 31),
) -> DataFrame:
    """Group stores into cohorts by their lock period mix band and track each cohort weekly afterwards."""
    lock_range = DayRange.through(lock_from, lock_to)
    store_days = FileSource(spark, data_dir).store_days(
        DayRange.since(lock_range.first)
    )
    return trends.compute_cohort_trend(store_days, lock_range)


def mix_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the chain's monthly mix change into within-store changes and shifts in sales share."""
    return trends.decompose_mix_change(FileSource(spark, data_dir).store_days())


def low_mix_streaks(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find streaks of days on which a store was in the lowest mix band."""
    return incidents.find_low_mix_streaks(
        FileSource(spark, data_dir).store_days(), min_days
    )


def store_trading_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Find periods in which a store in the `shop` table had no orders while the chain was trading."""
    source = FileSource(spark, data_dir)
    store_days = source.store_days(DayRange.through(date_from, date_to))
    return incidents.find_trading_gaps(store_days, source.table("shop"))


def store_day_mix_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a store's mix is an outlier relative to its own baseline."""
    return incidents.find_mix_outliers(FileSource(spark, data_dir).store_days())
