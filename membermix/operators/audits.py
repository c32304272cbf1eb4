"""Data quality audits for excluded orders, duplicates and stale data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, struct, when

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.functions.calendar import business_date
from membermix.functions.geo import is_valid_coordinate
from membermix.functions.money import MONEY, to_cents
from membermix.functions.numbers import null_to_zero
from membermix.functions.text import is_blank, normalize_code
from membermix.operators.mix import (
    aggregate_daily_totals,
    sales_amount,
    sales_mix,
    rollup_aggs,
)
from membermix.operators.skew import salted_join
from membermix.operators.stores import get_latest_locations
from membermix.runtime import materialize_to_parquet


def classify_order_outcomes(
    orders: DataFrame, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Classify every raw order and return order counts and sales per day and outcome (`fate`).

    'empty_store' and 'blank_store' orders count toward chain-wide totals but not store views.
    'reported' orders count toward both, and all other outcomes toward neither.
    """
    order_totals = (
        orders.withColumn("cents", to_cents(col("price")))
        .groupBy(
            business_date(col("created_at"), rules).alias("biz_date"),
            col("status").eqNullSafe(rules.sale_status).alias("completed"),
            "shop_code",
        )
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(cents) AS cents"),
            expr("count_if(cents IS NULL) AS null_prices"),
            expr("count_if(cents < 0) AS negative_prices"),
        )
    )
    shop_code = col("shop_code")
    outcome = (
        when(col("biz_date").isNull(), "no_time")
        .when(~col("completed"), "other_status")
        .when(shop_code.isNull(), "no_store")
        .when(shop_code.isin(list(rules.excluded_stores)), "excluded_store")
        .when(shop_code == "", "empty_store")
        .when(is_blank(shop_code), "blank_store")
        .otherwise("reported")
    )
    measure_cols = ("order_count", "cents", "null_prices", "negative_prices")
    return (
        order_totals.groupBy("biz_date", outcome.alias("fate"))
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .select(
            "biz_date",
            "fate",
            "order_count",
            sales_amount(),
            "null_prices",
            "negative_prices",
        )
    )


def audit_store_codes(
    orders: DataFrame, shop: DataFrame, shop_config: DataFrame, shops_area: DataFrame
) -> DataFrame:
    """Return one row per store code in any input, with the tables that contain it and its sales.

    For a code missing from `shop`, `likely_code` is the `shop` code that differs only in case or
    padding. A store is `located` if its latest entry has valid, non-zero coordinates.
    """
    lat, lon = col("lat"), col("lon")
    occurrences = orders.groupBy("shop_code").agg(
        count("*").alias("order_rows"), F.sum(to_cents(col("price"))).alias("cents")
    )
    for dimension in (
        shop.selectExpr("shop_code", "true AS in_shop"),
        shop_config.selectExpr("shop_code", "true AS in_config"),
        get_latest_locations(shops_area).select(
            "shop_code",
            "area_rows",
            (is_valid_coordinate(lat, lon) & (lat != 0) & (lon != 0)).alias("located"),
        ),
    ):
        occurrences = occurrences.unionByName(dimension, allowMissingColumns=True)
    codes = (
        occurrences.filter("shop_code IS NOT NULL")
        .groupBy("shop_code")
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("order_rows", "cents", "area_rows")
            ),
            *(
                (count_if(flag) > 0).alias(flag)
                for flag in ("in_shop", "in_config", "located")
            ),
        )
    )
    normalized_code_window = Window.partitionBy(normalize_code(col("shop_code")))
    min_known_code = F.min(when(col("in_shop"), col("shop_code"))).over(
        normalized_code_window
    )
    return codes.select(
        "shop_code",
        "order_rows",
        sales_amount(),
        "in_shop",
        "in_config",
        "area_rows",
        "located",
        when(~col("in_shop"), min_known_code).alias("likely_code"),
    )


def find_duplicate_orders(sales: DataFrame) -> DataFrame:
    """Return orders that duplicate another's time, store, member and price, with the original's id.

    The original is the order with the lowest id. Duplicate groups are aggregated and then joined
    back, so even a heavily skewed group is never processed by a single task. The orders are not
    shuffled again as long as the groups are small enough to broadcast.
    """
    dedup_cols = ("created_at", "shop_code", "member_id", "price")
    duplicate_groups = materialize_to_parquet(
        sales.groupBy(*dedup_cols)
        .agg(F.min("order_id").alias("original_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = struct(*dedup_cols).alias("content")
    matched_orders = salted_join(
        sales.select("order_id", "biz_date", join_key),
        duplicate_groups.select(join_key, "original_id", "group_size"),
        key="content",
        row_id="order_id",
        counts=duplicate_groups.select(join_key, "group_size"),
    )
    return matched_orders.filter("order_id <> original_id").select(
        "order_id",
        "original_id",
        "biz_date",
        "content.shop_code",
        "content.price",
        "group_size",
    )


def find_missed_late_orders(
    sales: DataFrame, rules: ChainRules = DEFAULT_RULES, lookback_days: int = 1
) -> DataFrame:
    """Return store-days with orders that arrived after the last nightly sync covering that day.

    Each sync reads its own day and the previous `lookback_days`. `stored_mix` is the result of
    those incremental syncs, and `true_mix` is what a full sync would store.
    """
    arrival_day = business_date(col("received_at"), rules)
    # Compare timestamps first to skip the date arithmetic for nearly all orders.
    days_late = when(expr("received_at > day_key"), datediff(arrival_day, "biz_date"))
    is_missed = expr(f"(days_late > {lookback_days}) IS TRUE")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    return (
        aggregate_daily_totals(sales, "shop_code", days_late.alias("days_late"))
        .groupBy("biz_date", "shop_code")
        .agg(
            *rollup_aggs(),
            sum_if("order_count", is_missed).alias("missed_orders"),
            sum_if("cents", is_missed).alias("missed_cents"),
            sum_if("cents", ~is_missed).alias("stored_cents"),
            sum_if("member_cents", ~is_missed).alias("stored_member_cents"),
            F.max("days_late").alias("max_days_late"),
        )
        .filter("missed_orders > 0")
        .select(
            "biz_date",
            "shop_code",
            "missed_orders",
            sales_amount("missed_cents").alias("missed_sales"),
            "max_days_late",
            sales_mix("stored_").alias("stored_mix"),
            sales_mix().alias("true_mix"),
        )
    )


def reconcile_views(snapshot_view: DataFrame, live_view: DataFrame) -> DataFrame:
    """Compare snapshot and live store views of one date range; `verdict` classifies mismatches."""
    metric_cols = ("amt", "tc", "mix", "amt_daily")
    views = {"snapshot": snapshot_view, "live": live_view}
    snapshot, live = (
        view.select("store_id", struct(*metric_cols).alias(source))
        for source, view in views.items()
    )
    verdict = """
        CASE WHEN live IS NULL THEN 'snapshot_only'
             WHEN snapshot IS NULL THEN 'live_only'
             WHEN round(snapshot.amt, 2) <> round(live.amt, 2) OR snapshot.tc <> live.tc
                  THEN 'totals_differ'
             WHEN round(snapshot.mix, 2) = round(live.mix, 2) THEN 'equal'
             WHEN live.amt < 0 THEN 'negative_sales'
             ELSE 'rounding' END
    """
    return snapshot.join(live, "store_id", "full").selectExpr(
        "store_id",
        f"{verdict} AS verdict",
        *(
            f"{source}.{name} AS {source}_{name}"
            for name in metric_cols
            for source in views
        ),
    )


def detect_store_attribute_drift(store_daily: DataFrame) -> DataFrame:
    """Compare each store's name and type between its first and last stored day.

    Each stored day keeps the attributes from its last sync, and the dashboard shows those of the
    earliest day, so an `outdated` store appears under its old name in any range that starts early
    enough.
    """
    attributes = "struct(shop_name, store_type)"
    return (
        store_daily.filter("shop_code <> ''")
        .groupBy("shop_code")
        .agg(
            expr("min(biz_date) AS first_day"),
            expr(f"min_by({attributes}, biz_date) AS shown"),
            expr(f"max_by({attributes}, biz_date) AS latest"),
        )
        .selectExpr(
            "shop_code",
            "first_day",
            "shown.shop_name AS shown_name",
            "shown.store_type AS shown_type",
            "latest.shop_name AS latest_name",
            "latest.store_type AS latest_type",
            "shown IS DISTINCT FROM latest AS outdated",
        )
    )


def reconcile_daily_tables(
    store_daily: DataFrame, overall_daily: DataFrame
) -> DataFrame:
    """Return chain-wide totals alongside summed store totals for each day in either table."""
    chain_totals = overall_daily.selectExpr(
        "biz_date",
        "total_amount AS sales",
        "member_amount AS member_sales",
        "order_count",
    )
    store_totals = store_daily.groupBy("biz_date").agg(
        expr("count(*) AS store_rows"),
        expr(f"CAST(coalesce(sum(total_amount), 0) AS {MONEY}) AS store_sales"),
        expr("sum(order_count) AS store_orders"),
    )
    return chain_totals.join(store_totals, "biz_date", "full")
