"""Lapse (churn) risk and lifetime value predictions for members.

The models are trained on member features as of one or two periods ago, labelled with the activity
observed since. They are then applied to the current features.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit

from membermix.models.glm import fit_logistic, fit_poisson
from membermix.operators.mix import sales_amount
from membermix.runtime import materialize_to_parquet

PERIOD_DAYS = 30

# A member's average order value is shrunk towards the all-member mean by PRIOR_ORDERS pseudo-orders,
# and capped at TICKET_LIMIT times that mean so that a one-off catering order does not skew it.
PRIOR_ORDERS = 3
TICKET_LIMIT = 10

_ACTIVITY_COLUMNS = ("orders", "recent_orders", "idle_days", "known_days")
# Counts are capped to avoid extrapolating far beyond the range of real members for house cards.
_FEATURES = (
    "log(least(orders, 20))",
    "1 / orders",
    "recent_orders / orders",
    "log(idle_days)",
    "least(idle_days, 120) / 30",
    "log(least(known_days, 365))",
    # Expected orders during the member's idle days, at their historical order rate.
    "log1p(idle_days * least(orders, 20) / (known_days - idle_days + 14))",
)
_SURVIVAL_FEATURES = ("1 / orders", "log(idle_days)")


def predict_lapse_risk(sales: DataFrame, as_of: date) -> DataFrame:
    """Predict the `probability` of no order in the next period for each member seen before `as_of`.

    `lapsed` is the observed outcome, included for evaluation only; it is not used in training.
    """
    members = _build_member_histories(sales, as_of)
    probability = fit_logistic(
        _aggregate_training_cases(members, "int(now.recent_orders = 0)"), _FEATURES
    )
    return members.select("*", "now.*").select(
        "member_id",
        col("orders").alias("past_orders"),
        "last_day",
        expr("next_orders = 0 AS lapsed"),
        probability.alias("probability"),
    )


def predict_lifetime_value(
    sales: DataFrame, as_of: date, n_periods: int = 12
) -> DataFrame:
    """Predict each member's next-period orders and sales, and `future_value` over `n_periods`.

    `survival` is the period-over-period retention rate of a member's orders, estimated from members
    with similar activity. `signup_value`, the same in every row, is the mean future value of members
    who joined in the last period: the expected member spend of one additional sign-up.
    """
    members = _build_member_histories(sales, as_of)
    # Model orders relative to past orders, so a house card has no more weight than any other member.
    order_ratio = fit_poisson(
        _aggregate_training_cases(members, "now.recent_orders / earlier.orders"),
        _FEATURES,
    )
    (mean_order_cents,) = members.selectExpr(
        "greatest(sum(cents) / sum(now.orders), 0)"
    ).first()
    capped_cents = least(
        expr("greatest(cents, 0)"), col("orders") * TICKET_LIMIT * mean_order_cents
    )
    smoothed_cents = capped_cents + PRIOR_ORDERS * mean_order_cents
    expected_sales = expr("expected_orders * expected_ticket")
    expected_periods = sum(F.pow("survival", period) for period in range(n_periods))
    predictions = (
        members.select("*", "now.*")
        .withColumn("expected_orders", col("orders") * order_ratio)
        .withColumn(
            "expected_ticket", smoothed_cents / (col("orders") + PRIOR_ORDERS) / 100
        )
        .withColumn("survival", _fit_survival_rate(members))
        .withColumn("future_value", expected_sales * expected_periods)
    )
    new_members = predictions.filter(col("known_days") <= PERIOD_DAYS)
    return predictions.select(
        "member_id",
        col("orders").alias("past_orders"),
        sales_amount().alias("past_sales"),
        "last_day",
        "expected_orders",
        "expected_ticket",
        expected_sales.alias("expected_sales"),
        "survival",
        "future_value",
        new_members.agg(F.round(avg("future_value"), 2)).scalar().alias("signup_value"),
    )


def _fit_survival_rate(members: DataFrame) -> Column:
    """Estimate the odds that an order in the next two periods falls in the second, capped at 1."""
    subsequent_orders = "(now.orders - earliest.orders)"
    cells = (
        members.filter(f"earliest.orders > 0 AND {subsequent_orders} > 0")
        .withColumn("n", expr(f"least({subsequent_orders}, 20)"))
        .selectExpr(
            "earliest.*", f"now.recent_orders / {subsequent_orders} AS late", "n"
        )
        .groupBy(*_ACTIVITY_COLUMNS)
        .agg(expr("sum(n * late) / sum(n) AS label"), expr("sum(n) AS weight"))
    )
    second_period_prob = fit_logistic(cells, _SURVIVAL_FEATURES)
    return least(second_period_prob / (1 - second_period_prob), lit(1.0))


def _build_member_histories(sales: DataFrame, as_of: date) -> DataFrame:
    """Return one row per member seen before `as_of`, with activity snapshots 0-2 periods back."""
    period = timedelta(days=PERIOD_DAYS)

    def is_before(cutoff: date) -> str:
        return f"day_key < TIMESTAMP_NTZ '{cutoff}'"

    def activity_snapshot(cutoff: date) -> Column:
        def days_since(agg_func: str) -> str:
            return f"datediff(DATE '{cutoff}', date({agg_func}(day_key) FILTER (WHERE {is_before(cutoff)})))"

        return expr(
            f"""struct(count_if({is_before(cutoff)}) AS orders,
                       count_if({is_before(cutoff)}) - count_if({is_before(cutoff - period)}) AS recent_orders,
                       {days_since("max")} AS idle_days, {days_since("min")} AS known_days)"""
        )

    return materialize_to_parquet(
        sales.filter("is_member")
        .groupBy("member_id")
        .agg(
            activity_snapshot(as_of).alias("now"),
            activity_snapshot(as_of - period).alias("earlier"),
            activity_snapshot(as_of - 2 * period).alias("earliest"),
            expr(f"date(max(day_key) FILTER (WHERE {is_before(as_of)})) AS last_day"),
            expr(f"sum(cents) FILTER (WHERE {is_before(as_of)}) AS cents"),
            expr(
                f"count_if({is_before(as_of + period)} AND NOT {is_before(as_of)}) AS next_orders"
            ),
        )
        .filter("now.orders > 0")
    )


def _aggregate_training_cases(members: DataFrame, outcome_sql: str) -> DataFrame:
    """Group members by `earlier` snapshot into weighted cells labelled with their mean outcome."""
    return (
        members.filter("earlier.orders > 0")
        .selectExpr("earlier.*", f"{outcome_sql} AS outcome")
        .groupBy(*_ACTIVITY_COLUMNS)
        .agg(avg("outcome").alias("label"), count("*").alias("weight"))
    )
