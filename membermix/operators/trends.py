"""Time-series analysis of the member mix.

These operators take store-day totals, so each window partition holds at most one row per day or
per store, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lag,
    lit,
    rank,
    struct,
    unix_date,
    when,
)

from membermix.dates import DayRange
from membermix.functions.calendar import day_literal, month_start, week_start
from membermix.functions.money import MONEY
from membermix.functions.stores import mix_band
from membermix.operators.mix import roll_up, sales_amount, sales_mix, rollup_aggs

# Sentinel band for a store with no orders in the period.
NO_BAND = -1


def previous_period_value(
    value_col: str, period_col: str, previous_period: Column
) -> Column:
    """Return a store's `value_col` for `previous_period`, or null if it has no row for that period."""
    store_window = Window.partitionBy("shop_code").orderBy(period_col)
    return when(
        lag(period_col).over(store_window) == previous_period,
        lag(value_col).over(store_window),
    )


def compute_rolling_mix(store_days: DataFrame) -> DataFrame:
    """Compute each store's daily, trailing 8- and 28-calendar-day, and month-to-date mix."""
    store_window = Window.partitionBy("shop_code").orderBy("day_number")
    windows: dict[str, WindowSpec] = {
        "week_": store_window.rangeBetween(-7, 0),
        "four_weeks_": store_window.rangeBetween(-27, 0),
        "month_": Window.partitionBy("shop_code", "month_start").orderBy("day_number"),
    }
    rolling_sums = {
        prefix + name: F.sum(name).over(window)
        for prefix, window in windows.items()
        for name in ("cents", "member_cents")
    }
    daily = store_days.select(
        "*", unix_date("biz_date").alias("day_number"), month_start()
    )
    return daily.withColumns(rolling_sums).select(
        "shop_code",
        "biz_date",
        sales_mix(),
        sales_amount("week_cents").alias("sales_8d"),
        sales_mix("week_").alias("mix_8d"),
        sales_mix("four_weeks_").alias("mix_28d"),
        sales_mix("month_").alias("mix_month"),
    )


def compute_weekly_change(store_days: DataFrame) -> DataFrame:
    """Compute each store's mix change from the prior calendar week; `fall_rank` 1 fell the most."""
    weekly = roll_up(store_days, "shop_code", week_start()).select(
        "shop_code", "week_start", sales_amount(), sales_mix()
    )
    previous_mix = previous_period_value("mix", "week_start", date_sub("week_start", 7))
    change = col("mix_change")
    rank_window = Window.partitionBy("week_start").orderBy(change.asc_nulls_last())
    fall_rank = when(change.isNotNull(), rank().over(rank_window).cast("long"))
    return (
        weekly.withColumn("previous_mix", previous_mix)
        .withColumn("mix_change", expr("mix - previous_mix").cast(MONEY))
        .withColumn("fall_rank", fall_rank)
    )


def compute_band_migration(store_days: DataFrame) -> DataFrame:
    """Compute the store count and sales for each month-over-month mix band transition."""
    monthly = roll_up(store_days, "shop_code", month_start())
    previous_band = previous_period_value(
        "to_band", "month_start", add_months("month_start", -1)
    )
    return (
        monthly.withColumn("to_band", mix_band(sales_mix()))
        .withColumn("from_band", coalesce(previous_band, lit(NO_BAND)))
        .groupBy("month_start", "from_band", "to_band")
        .agg(count("*").alias("store_count"), *rollup_aggs())
        .select("month_start", "from_band", "to_band", "store_count", sales_amount())
    )


def compute_cohort_trend(store_days: DataFrame, lock_period: DayRange) -> DataFrame:
    """Assign stores to cohorts by mix band during `lock_period` and track them weekly afterwards."""
    day = col("biz_date")
    # Lock-period rows get a null `week_start`, so one pass computes both cohorts and weekly totals.
    week = when(day > day_literal(lock_period.last), week_start()).alias("week_start")
    period_totals = roll_up(
        store_days.filter(day >= day_literal(lock_period.first)), "shop_code", week
    )

    def get_lock_period_value(value: Column, partition_key: str) -> Column:
        return F.max(when(col("week_start").isNull(), value)).over(
            Window.partitionBy(partition_key)
        )

    return (
        period_totals.withColumn(
            "cohort_band", get_lock_period_value(mix_band(sales_mix()), "shop_code")
        )
        .filter("cohort_band IS NOT NULL")
        .groupBy("cohort_band", "week_start")
        .agg(count("*").alias("active_stores"), *rollup_aggs())
        .withColumn(
            "cohort_size", get_lock_period_value(col("active_stores"), "cohort_band")
        )
        .filter("week_start IS NOT NULL")
        .select(
            "cohort_band",
            "week_start",
            "cohort_size",
            "active_stores",
            sales_amount(),
            sales_mix(),
        )
    )


def decompose_mix_change(store_days: DataFrame) -> DataFrame:
    """Attribute each month's change in the chain-wide mix to the stores with positive sales.

    `rate_effect` comes from the change in a store's own mix and `share_effect` from the change in
    its share of sales, each weighted at the midpoint of the two months. They sum to the total change.
    """
    month_window = Window.partitionBy("month_start")
    rate_and_share = struct(
        expr("member_cents / cents * 100 AS rate"),
        (col("cents") / F.sum("cents").over(month_window)).alias("share"),
    )
    monthly = roll_up(store_days, month_start(), "shop_code").filter("cents > 0")
    stack_expr = """
        stack(2, month_start, NULL, standing, add_months(month_start, 1), standing, NULL)
        AS (month_start, old, new)
    """
    has_both_months = (count("old").over(month_window) > 0) & (
        count("new").over(month_window) > 0
    )
    return (
        monthly.withColumn("standing", rate_and_share)
        .selectExpr("shop_code", stack_expr)
        .groupBy("month_start", "shop_code")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumn("comparable", has_both_months)
        .filter("comparable")
        .selectExpr(
            "*",
            "coalesce(old.rate, new.rate) AS r0",
            "coalesce(new.rate, old.rate) AS r1",
            "coalesce(old.share, 0) AS w0",
            "coalesce(new.share, 0) AS w1",
        )
        .selectExpr(
            "month_start",
            "shop_code",
            "(w0 + w1) / 2 * (r1 - r0) AS rate_effect",
            "(r0 + r1) / 2 * (w1 - w0) AS share_effect",
        )
    )
