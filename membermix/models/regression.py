"""Ordinary least squares regression of the member order share, fitted over all orders."""

from datetime import date
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from membermix.functions.calendar import day_literal, is_weekend
from membermix.operators.mix import count_store_day_orders
from membermix.operators.stores import get_latest_locations, with_store_details


def fit_member_share_regression(
    sales: DataFrame, shop_config: DataFrame, shops_area: DataFrame, origin: date
) -> DataFrame:
    """Regress member order share on digital, delivery and weekend flags and days since `origin`.

    Coefficients are in percentage points. Features are constant within a store-day, so store-day
    counts give the same normal equations as individual orders. The equations contain only integers
    and are solved exactly. If there is no unique solution (e.g. no store offers delivery), all
    coefficients are null.
    """
    features = {
        "intercept": lit(1),
        "digital": col("digital").eqNullSafe(1),
        "delivery": col("is_delivery").eqNullSafe(1),
        "weekend": is_weekend("biz_date"),
        "days": datediff("biz_date", day_literal(origin)),
    }
    store_days = with_store_details(count_store_day_orders(sales), shop_config)
    store_days = with_store_details(
        store_days, get_latest_locations(shops_area)
    ).withColumns({name: value.cast("long") for name, value in features.items()})

    def build_equation_expr(feature: str) -> str:
        products = [f"order_count * {other}" for other in features] + [
            "100 * member_orders"
        ]
        return f"array({', '.join(f'coalesce(sum({feature} * {p}), 0)' for p in products)})"

    equations = store_days.selectExpr(*map(build_equation_expr, features)).first()
    result = {
        "term": list(features),
        "coefficient": pa.array(
            _solve_normal_equations(equations) or [None] * len(features), pa.float64()
        ),
        "order_count": [equations[0][0]] * len(features),
    }
    return sales.sparkSession.createDataFrame(pa.table(result))


def _solve_normal_equations(equations: list[list[int]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination. A zero pivot means a singular system and returns None."""
    rows = [[Fraction(value) for value in row] for row in equations]
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in rows
        ]
        rows[i] = pivot_row
    return [float(row[-1]) for row in rows]
