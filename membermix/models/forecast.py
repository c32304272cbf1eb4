"""Short-term forecasts of each store's daily sales and mix."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    least,
    lit,
    median,
    sequence,
    when,
)

from membermix.dates import DayRange
from membermix.functions.calendar import day_literal, is_weekend
from membermix.operators.ranges import filter_days
from membermix.runtime import checkpoint_eagerly

# Forecasts use the full history, with each day's weight decaying exponentially at this half-life.
HALF_LIFE_DAYS = 14

# Only stores with orders within this many days are forecast.
ACTIVE_DAYS = 28

# Daily sales are capped at this multiple of the store's median, so that one catering order or
# mistyped price does not inflate weeks of forecasts.
SPIKE_LIMIT = 4

# Smoothing pseudo-counts: PRIOR_DAYS shrinks a store's weekday or weekend level towards its
# overall level, and PRIOR_ORDERS shrinks its mix towards the chain's.
PRIOR_DAYS = 2
PRIOR_ORDERS = 5


def forecast_stores(
    store_days: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return `sales_forecast` and `mix_forecast` per active store for `horizon_days` from `start`.

    Both are exponentially weighted means of earlier days, with sales averaged separately for
    weekdays and weekends. After a store's first order, days without orders count as zero sales.
    """
    sales = expr("greatest(cents, 0) / 100")
    median_sales = median(when(sales > 0, sales)).over(Window.partitionBy("shop_code"))
    history = checkpoint_eagerly(
        filter_days(store_days, DayRange.before(start)).select(
            "shop_code",
            "order_count",
            datediff(day_literal(start), "biz_date").alias("age"),
            is_weekend("biz_date").alias("weekend"),
            least(sales, SPIKE_LIMIT * median_sales).alias("sales"),
            expr("least(greatest(try_divide(member_cents, cents), 0), 1) AS share"),
        )
    ).withColumn("weight", _decay_weight(col("age")))
    chain_share = history.selectExpr(
        "coalesce(try_divide(sum(weight * sales * share), sum(weight * sales)), 0)"
    ).scalar()
    active_stores = (
        history.groupBy("shop_code")
        .agg(
            expr("min(age) AS idle_days"),
            expr("max(age) AS known_days"),
            expr("sum(weight * order_count) AS orders"),
            expr("sum(weight * sales) AS sales"),
            expr("sum(IF(weekend, weight * sales, 0)) AS weekend_sales"),
            expr("sum(IF(weekend, 0, weight * sales)) AS weekday_sales"),
            expr(
                "try_divide(sum(weight * sales * share), sum(weight * sales)) AS share"
            ),
        )
        .filter(col("idle_days") <= ACTIVE_DAYS)
    )
    weekend = is_weekend("biz_date")
    last_week_ages = sequence(lit(1), lit(7))
    day_type_ages = F.filter(
        last_week_ages, lambda age: is_weekend(day_literal(start) - age) == weekend
    )
    day_type_sales = when(weekend, col("weekend_sales")).otherwise(col("weekday_sales"))
    overall_level = col("sales") / _total_decay_weight(last_week_ages)
    store_weight = col("orders") / (col("orders") + PRIOR_ORDERS)
    smoothed_share = chain_share + coalesce(
        store_weight * (col("share") - chain_share), lit(0)
    )
    forecast_days = active_stores.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS ahead"
    )
    return forecast_days.withColumn(
        "biz_date", date_add(day_literal(start), "ahead")
    ).select(
        "shop_code",
        "biz_date",
        (
            (day_type_sales + PRIOR_DAYS * overall_level)
            / (_total_decay_weight(day_type_ages) + PRIOR_DAYS)
        ).alias("sales_forecast"),
        least(100 * smoothed_share, lit(100.0)).alias("mix_forecast"),
    )


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)


def _total_decay_weight(ages: Column) -> Column:
    """Sum the decay weights of `ages` in the last week and the same weekdays back to `known_days`."""

    def weekday_weight_sum(age: Column) -> Column:
        n_weeks = floor((col("known_days") - age) / 7) + 1
        return (
            _decay_weight(age)
            * (1 - _decay_weight(7 * n_weeks))
            / (1 - _decay_weight(lit(7)))
        )

    return aggregate(ages, lit(0.0), lambda acc, age: acc + weekday_weight_sum(age))
