"""Propensity model for whether an order is placed with a member card."""

from datetime import date
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from membermix.functions.calendar import day_literal, is_weekend
from membermix.models.glm import fit_logistic
from membermix.operators.stores import with_store_details
from membermix.runtime import checkpoint_eagerly, materialize_to_parquet

# Half-life of an order's training weight, since customer behaviour and stores drift over time.
HALF_LIFE_DAYS = 45

# Pseudo-count of orders that shrinks a store's member rate towards the chain's.
PRIOR_ORDERS = 4

_FEATURES = (
    "store_odds",
    "int(is_digital)",
    "int(weekend)",
    "sin(local_hour * pi() / 12)",
    "cos(local_hour * pi() / 12)",
    "coalesce(price_step, 0)",
    "int(price_step IS NULL)",
)


def predict_member_propensity(
    training_sales: DataFrame,
    scoring_sales: DataFrame,
    shop_config: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return `is_member` and its predicted `probability` for each order in `scoring_sales`.

    Fits a logistic regression on `training_sales`, which precede `as_of`, using the store's member
    rate and type, the time and the price. A scored order's card is never a model input. Orders with
    identical features are pre-aggregated, so the fit does not grow with the number of orders.
    """
    weight = F.pow(0.5, datediff(day_literal(as_of), "biz_date") / HALF_LIFE_DAYS)
    order_features = ("local_hour", "weekend", "price_step")
    sum_aggs = [F.sum("weight").alias("weight"), F.sum("members").alias("members")]
    cells = checkpoint_eagerly(
        _with_order_features(training_sales)
        .withColumn("weight", weight)
        .withColumn("members", expr("IF(is_member, weight, 0)"))
        .groupBy("shop_code", *order_features)
        .agg(*sum_aggs)
    )
    (chain_rate,) = cells.selectExpr(
        "coalesce((sum(members) + 1) / (sum(weight) + 2), 0.5)"
    ).first()
    member_weight = F.sum("members") + PRIOR_ORDERS * chain_rate
    guest_weight = expr("sum(weight - members)") + PRIOR_ORDERS * (1 - chain_rate)
    store_log_odds = F.round(F.log(member_weight / guest_weight), 1).alias("store_odds")
    # Materialize so the planner sees how few stores there are and avoids shuffling scored orders.
    stores = materialize_to_parquet(cells.groupBy("shop_code").agg(store_log_odds))

    def with_store_features(df: DataFrame) -> DataFrame:
        unseen_store_defaults = {
            "store_odds": round(log(chain_rate / (1 - chain_rate)), 1)
        }
        with_odds = with_store_details(df, stores).fillna(unseen_store_defaults)
        return with_store_details(with_odds, shop_config).selectExpr(
            "*", "digital <=> 1 AS is_digital"
        )

    training_cells = (
        with_store_features(cells)
        .groupBy("store_odds", "is_digital", *order_features)
        .agg(*sum_aggs)
    )
    training_cells = training_cells.filter("weight > 0").withColumn(
        "label", expr("least(members / weight, 1)")
    )
    probability = fit_logistic(training_cells, _FEATURES).alias("probability")
    return with_store_features(_with_order_features(scoring_sales)).select(
        "order_id", "is_member", probability
    )


def _with_order_features(sales: DataFrame) -> DataFrame:
    price_bucket = expr("IF(cents > 0, floor(2 * log2(cents)), NULL)")
    return sales.withColumns(
        {"weekend": is_weekend("biz_date"), "price_step": price_bucket}
    )
