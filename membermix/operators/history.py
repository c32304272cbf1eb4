"""Point-in-time store attributes, from the version history of store name and type (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count_distinct, date_add, expr, lag, lead

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.functions.calendar import (
    business_date,
    month_start,
    business_day_start_utc,
)
from membermix.functions.money import MONEY, mix_percent
from membermix.functions.numbers import null_to_zero
from membermix.operators.mix import (
    aggregate_daily_totals,
    roll_up,
    sales_amount,
    sales_mix,
    rollup_aggs,
    aggregate_totals,
)
from membermix.operators.skew import broadcast_if_small


def build_store_periods(shop_history: DataFrame) -> DataFrame:
    """Build `[valid_from, valid_to)` validity periods for each store's name and type.

    Versions with the same timestamp are deduplicated by highest `version_id`, and consecutive
    unchanged versions are merged.
    """
    versions = (
        shop_history.filter("shop_code IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("shop_code", "valid_from")
        .agg(expr("max_by(struct(shop_name, digital), version_id) AS state"))
    )
    return (
        versions.withColumn("earlier", lag("state").over(_store_history_window()))
        .filter("state IS DISTINCT FROM earlier")
        .withColumn("valid_to", lead("valid_from").over(_store_history_window()))
        .select("shop_code", "valid_from", "valid_to", "state.*")
    )


def with_period(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the `period` in effect at each order's time, or null before the store's first period.

    This as-of join is an equi-join on the store with a range condition. A store has few periods,
    so they are broadcast after a row count check, which avoids sorting or shuffling the orders.
    """
    join_condition = """
        shop_code = period.shop_code AND created_at >= period.valid_from
        AND (period.valid_to IS NULL OR created_at < period.valid_to)
    """
    period_lookup = broadcast_if_small(periods.selectExpr("struct(*) AS period"))
    return sales.join(period_lookup, expr(join_condition), "left")


def restate_store_days(
    store_days: DataFrame, periods: DataFrame, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return only the rows with a stale name or type, corrected to their end-of-day values."""
    day_end = business_day_start_utc(date_add("biz_date", 1), rules)
    timestamped = store_days.withColumn(
        "created_at", day_end - expr("INTERVAL 1 MICROSECOND")
    )
    shop_name = col("period.shop_name")
    store_type = col("period.digital").cast("string")
    is_unchanged = shop_name.eqNullSafe(col("shop_name")) & store_type.eqNullSafe(
        col("store_type")
    )
    stale_rows = with_period(timestamped, periods).filter(
        col("period").isNotNull() & ~is_unchanged
    )
    return stale_rows.withColumns(
        {"shop_name": shop_name, "store_type": store_type}
    ).select(store_days.columns)


def aggregate_sales_by_period(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each period with its order count, sales and member sales, all 0 if it has no orders."""
    totals = aggregate_totals(
        with_period(sales, periods), "shop_code", "period.valid_from"
    )
    return periods.join(totals, ["shop_code", "valid_from"], "left").select(
        *periods.columns,
        null_to_zero("order_count").alias("order_count"),
        sales_amount(),
        sales_amount("member_cents").alias("member_sales"),
    )


def compute_monthly_mix_by_type(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute store count, order count, sales and mix by month and store type as of order time."""
    store_type = expr("coalesce(string(digital), '') AS store_type")
    return (
        aggregate_daily_totals(
            with_period(sales, periods), "shop_code", "period.digital"
        )
        .groupBy(month_start(), store_type)
        .agg(count_distinct("shop_code").alias("store_count"), *rollup_aggs())
        .select(
            "month_start",
            "store_type",
            "store_count",
            "order_count",
            sales_amount(),
            sales_mix(),
        )
    )


def compute_conversion_uplift(
    store_days: DataFrame,
    periods: DataFrame,
    rules: ChainRules = DEFAULT_RULES,
    days: int = 28,
) -> DataFrame:
    """Compute the difference-in-differences mix uplift for each store that converted to digital.

    The control group is the stores that were always regular. Both differences compare the `days`
    days after the store's first conversion with the `days` days before it.
    """
    converted_at = expr("min(IF(was_digital = 0 AND digital = 1, valid_from, NULL))")
    stores = (
        periods.withColumn("was_digital", lag("digital").over(_store_history_window()))
        .groupBy("shop_code")
        .agg(
            business_date(converted_at, rules).alias("conversion_day"),
            expr("every(digital <=> 0) AS control"),
        )
        .filter("control OR conversion_day IS NOT NULL")
    )
    # Aggregate the control stores into one null-keyed series before joining to converted stores.
    series_key = expr("IF(control, NULL, shop_code) AS series")
    series_days = roll_up(store_days.join(stores, "shop_code"), series_key, "biz_date")
    treatment_stores = stores.filter("NOT control").selectExpr(
        "shop_code", "conversion_day", "explode(array(shop_code, NULL)) AS wanted"
    )
    join_condition = expr(
        f"wanted <=> series AND abs(datediff(biz_date, conversion_day)) <= {days}"
    )

    def mix_where(condition: str) -> Column:
        member_cents, total_cents = (
            expr(f"sum({name}) FILTER (WHERE {condition})")
            for name in ("member_cents", "cents")
        )
        return mix_percent(member_cents, total_cents)

    uplift = expr("(mix_after - mix_before) - (control_after - control_before)")
    return (
        treatment_stores.join(series_days, join_condition, "left")
        .groupBy("shop_code", "conversion_day")
        .agg(
            mix_where("wanted IS NOT NULL AND biz_date < conversion_day").alias(
                "mix_before"
            ),
            mix_where("wanted IS NOT NULL AND biz_date > conversion_day").alias(
                "mix_after"
            ),
            mix_where("wanted IS NULL AND biz_date < conversion_day").alias(
                "control_before"
            ),
            mix_where("wanted IS NULL AND biz_date > conversion_day").alias(
                "control_after"
            ),
        )
        .withColumn("uplift", uplift.cast(MONEY))
    )


def _store_history_window() -> WindowSpec:
    return Window.partitionBy("shop_code").orderBy("valid_from")
