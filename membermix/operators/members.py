"""Member behaviour reports.

Member cardinality grows with order volume, and a single house card can be a heavily skewed key.
Every report therefore pre-aggregates to a grain such as (card, store) or (card, day) before any
per-card operation, which leaves each card with at most one row per store and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date, when, xxhash64

from membermix.functions.calendar import month_start
from membermix.functions.money import mix_percent
from membermix.operators.mix import (
    aggregate_daily_totals,
    sales_amount,
    sales_mix,
    rollup_aggs,
    aggregate_totals,
)
from membermix.operators.ranking import compute_value_ranks
from membermix.runtime import materialize_to_parquet

NUM_SCORE_BUCKETS = 5

# Maps each RFM (recency, frequency, monetary) score column to the SQL expression it ranks.
_RFM_SCORE_INPUTS = {
    "recency_score": "bigint(unix_date(last_day))",
    "frequency_score": "order_count",
    "spend_score": "coalesce(cents, 0)",
}


def compare_ticket_sizes(sales: DataFrame) -> DataFrame:
    """Compute the exact mean and median of positive prices per store, for members and guests."""
    keys = ["shop_code", "is_member"]

    def price_at_rank(rank: str) -> str:
        return f"max(cents) FILTER (WHERE below < {rank})"

    middle_prices_sum = (
        f"{price_at_rank('(total + 1) div 2')} + {price_at_rank('total div 2 + 1')}"
    )
    return (
        compute_value_ranks(sales.filter("price > 0"), keys, "cents")
        .groupBy(*keys)
        .agg(
            expr("sum(frequency) AS order_count"),
            expr("sum(cents * frequency) / (100D * sum(frequency)) AS mean_price"),
            expr(f"({middle_prices_sum}) / 200 AS median_price"),
        )
    )


def build_activity_profiles(sales: DataFrame) -> DataFrame:
    """Return each member's active date range, orders, spend, home store and exact RFM quintiles (1-5)."""
    member_store_totals = (
        sales.filter("is_member")
        .groupBy("member_id", "shop_code")
        .agg(
            expr("min(day_key) AS first_day"),
            expr("max(day_key) AS last_day"),
            expr("count(*) AS order_count"),
            expr("sum(cents) AS cents"),
        )
    )
    members = materialize_to_parquet(
        member_store_totals.groupBy("member_id").agg(
            expr("date(min(first_day)) AS first_day"),
            expr("date(max(last_day)) AS last_day"),
            expr("sum(order_count) AS order_count"),
            expr("sum(cents) AS cents"),
            expr("count(*) AS store_count"),
            expr("min(struct(-order_count, shop_code)).shop_code AS home_store"),
        )
    )
    return members.select(
        "member_id",
        "first_day",
        "last_day",
        "order_count",
        sales_amount(),
        "store_count",
        "home_store",
        *_rfm_score_columns(members),
    )


def build_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Group members into cohorts by first order month and compute each cohort's monthly retention."""
    member_months = aggregate_totals(
        sales.filter("is_member"), "member_id", month_start()
    )
    first_month = F.min("month_start").over(Window.partitionBy("member_id"))
    months_since = expr(
        "12 * (year(month_start) - year(cohort_month)) + month(month_start) - month(cohort_month)"
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_month"))
    return (
        member_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_members"), *rollup_aggs())
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_members",
            expr("active_members / cohort_size AS retention"),
            sales_amount(),
        )
    )


def aggregate_sales_by_buyer_type(sales: DataFrame, lapse_days: int = 60) -> DataFrame:
    """Aggregate each store's monthly sales from guests and new, returning and won-back members.

    A member counts as won back on a day more than `lapse_days` after their last order at any store.
    """
    # Guests share a null card and need no history, so salt them by store-day to avoid window skew.
    guest_salt = when(col("card").isNull(), xxhash64("shop_code", "biz_date"))
    prior_days_window = (
        Window.partitionBy("card", guest_salt)
        .orderBy(unix_date("biz_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    buyer_type_sql = f"""
        CASE WHEN card IS NULL THEN 'guest' WHEN last_seen IS NULL THEN 'new'
             WHEN datediff(biz_date, last_seen) > {lapse_days} THEN 'won_back'
             ELSE 'returning' END AS buyer
    """
    keys = ("shop_code", "month_start", "buyer")
    return (
        aggregate_daily_totals(sales, "card", "shop_code")
        .withColumn("last_seen", F.max("biz_date").over(prior_days_window))
        .groupBy("card", "shop_code", month_start(), expr(buyer_type_sql))
        .agg(*rollup_aggs())
        .groupBy(*keys)
        .agg(*rollup_aggs(), count("card").alias("member_count"))
        .select(*keys, "order_count", sales_amount(), "member_count")
    )


def compute_shared_card_impact(sales: DataFrame, min_orders: int = 4) -> DataFrame:
    """Compute each store's mix with and without cards used at least `min_orders` times in a store-day.

    Such a card is likely kept at the counter and scanned for guests, which inflates the mix.
    """
    suspect_card = when(col("order_count") >= min_orders, col("card")).alias("suspect")
    card_totals = (
        aggregate_daily_totals(sales, "shop_code", "card")
        .groupBy("shop_code", suspect_card)
        .agg(*rollup_aggs())
    )
    suspect_filter = "FILTER (WHERE suspect IS NOT NULL)"
    store_totals = card_totals.groupBy("shop_code").agg(
        expr(f"coalesce(sum(order_count) {suspect_filter}, 0) AS suspect_orders"),
        expr("count(suspect) AS suspect_cards"),
        expr(
            "coalesce(sum(member_cents) FILTER (WHERE suspect IS NULL), 0) AS clean_cents"
        ),
        expr(
            f"(min(struct(-order_count, suspect)) {suspect_filter}).suspect AS top_card"
        ),
        *rollup_aggs(),
    )
    return store_totals.select(
        "shop_code",
        "suspect_orders",
        "suspect_cards",
        sales_mix(),
        mix_percent(col("clean_cents"), col("cents")).alias("clean_mix"),
        "top_card",
    )


def _rfm_score_columns(members: DataFrame) -> list[Column]:
    """Build RFM score columns from each quintile's lower bound, collecting at most 15 thresholds."""
    stack_args = ", ".join(
        f"'{name}', {value}" for name, value in _RFM_SCORE_INPUTS.items()
    )
    unpivoted = members.selectExpr(
        f"stack({len(_RFM_SCORE_INPUTS)}, {stack_args}) AS (name, value)"
    )
    thresholds = (
        compute_value_ranks(unpivoted, ["name"], "value")
        .groupBy(
            "name", expr(f"int(1 + {NUM_SCORE_BUCKETS} * below div total) AS score")
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(_RFM_SCORE_INPUTS, lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = when(
            expr(_RFM_SCORE_INPUTS[name]) >= lower_bound, score
        ).otherwise(scores[name])
    return [score.alias(name) for name, score in scores.items()]
