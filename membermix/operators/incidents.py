"""Anomaly detection on daily store totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    expr,
    lead,
    lit,
    median,
    row_number,
    sort_array,
    unix_date,
)

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.functions.stores import BAND_WIDTH, mix_band
from membermix.operators.mix import sales_amount, sales_mix, rollup_aggs
from membermix.operators.trends import previous_period_value
from membermix.runtime import checkpoint_eagerly


def find_low_mix_streaks(store_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find consecutive calendar days in the lowest mix band, e.g. during a member login outage."""
    low_mix_days = store_days.filter(sales_mix() < BAND_WIDTH)
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    store_window = Window.partitionBy("shop_code").orderBy("biz_date")
    streak_id = unix_date("biz_date") - row_number().over(store_window)
    return (
        low_mix_days.withColumn("run", streak_id)
        .groupBy("shop_code", "run")
        .agg(
            F.min("biz_date").alias("first_day"),
            F.max("biz_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            *rollup_aggs(),
        )
        .filter(col("day_count") >= min_days)
        .select(
            "shop_code",
            "first_day",
            "last_day",
            "day_count",
            "order_count",
            sales_amount(),
            sales_mix(),
        )
    )


def find_trading_gaps(
    store_days: DataFrame,
    shop: DataFrame,
    rules: ChainRules = DEFAULT_RULES,
    min_days: int = 2,
) -> DataFrame:
    """Find date ranges in which a store in `shop` had no orders, measured in chain trading days.

    `gap_kind` is 'leading' before an opening, 'trailing' after a closure, 'never' for a store with
    no orders at all, and 'between' for a temporary closure or missing data.
    """
    trading_days = checkpoint_eagerly(store_days.select("shop_code", "biz_date"))
    chain_days = trading_days.agg(sort_array(collect_set("biz_date"))).scalar()
    included_stores = shop.select("shop_code").filter(
        ~col("shop_code").isin(list(rules.excluded_stores))
    )
    # Add a null-date sentinel row per store at index 0, so that leading gaps are detected.
    indexed_days = (
        trading_days.join(included_stores, "shop_code", "left_semi")
        .unionByName(included_stores, allowMissingColumns=True)
        .withColumn(
            "place", coalesce(array_position(chain_days, col("biz_date")), lit(0))
        )
    )
    next_index = lead("place").over(Window.partitionBy("shop_code").orderBy("place"))
    gaps = (
        indexed_days.withColumn("next_place", next_index)
        .withColumn("days", chain_days)
        .selectExpr(
            "*",
            "int(place + 1) AS lo",
            "int(coalesce(next_place - 1, size(days))) AS hi",
        )
        .filter(f"hi - lo + 1 >= {max(min_days, 1)}")
    )
    return gaps.selectExpr(
        "shop_code",
        "element_at(days, lo) AS first_day",
        "element_at(days, hi) AS last_day",
        "hi - lo + 1 AS missed_days",
        """CASE WHEN place = 0 AND next_place IS NULL THEN 'never' WHEN place = 0 THEN 'leading'
                WHEN next_place IS NULL THEN 'trailing' ELSE 'between' END AS gap_kind""",
    )


def find_mix_outliers(
    store_days: DataFrame,
    min_orders: int = 3,
    min_days: int = 10,
    mad_threshold: int = 3,
) -> DataFrame:
    """Find days on which a store's mix is more than `mad_threshold` MADs from its median.

    The median absolute deviation (MAD), returned as `spread`, is robust to the outliers themselves.
    """
    store_window = Window.partitionBy("shop_code")
    # Scale to whole basis points so that medians and their differences are exact as doubles.
    daily_mix = (
        store_days.filter(col("order_count") >= min_orders)
        .select("shop_code", "biz_date", sales_mix())
        .filter("mix IS NOT NULL")
        .withColumn("points", expr("double(mix * 100)"))
    )
    deviation = F.abs(col("points") - col("middle"))
    return (
        daily_mix.withColumns(
            {
                "middle": median("points").over(store_window),
                "days": count("*").over(store_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("usual", median(deviation).over(store_window))
        .filter((col("usual") > 0) & (deviation > mad_threshold * col("usual")))
        .selectExpr(
            "shop_code",
            "biz_date",
            "mix",
            "middle / 100 AS median_mix",
            "usual / 100 AS spread",
        )
    )


def find_band_drops(
    store_days: DataFrame, min_orders: int = 5, min_band_drop: int = 3
) -> DataFrame:
    """Find store-days whose mix fell at least `min_band_drop` bands from the previous calendar day.

    Both days need at least `min_orders` orders, because the mix is noisy on low-volume days.
    """
    daily_mix = (
        store_days.filter(col("order_count") >= min_orders)
        .select("shop_code", "biz_date", "order_count", sales_mix())
        .filter("mix IS NOT NULL")
    )
    previous_mix = previous_period_value("mix", "biz_date", date_sub("biz_date", 1))
    band_drop = mix_band(col("previous_mix")) - mix_band(col("mix"))
    return daily_mix.withColumn("previous_mix", previous_mix).filter(
        col("previous_mix").isNotNull() & (band_drop >= min_band_drop)
    )
