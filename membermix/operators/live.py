"""Date range metrics computed directly from raw orders, for use when the snapshot is stale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from membermix.dates import DayRange
from membermix.functions.calendar import day_literal
from membermix.functions.money import from_cents
from membermix.functions.numbers import is_finite, null_to_zero
from membermix.functions.text import is_blank, null_to_empty
from membermix.operators.mix import roll_up, sales_mix
from membermix.operators.stores import with_store_details


def live_measure_columns() -> list[Column]:
    """Map totals to the live response's `ta`, `ma`, `mr` and `oc` columns, with nulls as 0."""
    return [
        from_cents(null_to_zero("cents"), "double").alias("ta"),
        from_cents(null_to_zero("member_cents"), "double").alias("ma"),
        null_to_zero(sales_mix()).cast("double").alias("mr"),
        null_to_zero("order_count").alias("oc"),
    ]


def enrich_store_totals(store_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Join store details to per-store totals, dropping rows with a blank store code.

    A coordinate of zero means that none was entered, so it becomes null.
    """
    valid_totals = store_totals.filter(~is_blank(col("shop_code")))
    coordinates = {
        c: when(is_finite(col(c)) & (col(c) != 0), col(c)) for c in ("lon", "lat")
    }
    return with_store_details(valid_totals, stores).withColumns(coordinates)


def build_live_stores(
    store_totals: DataFrame, stores: DataFrame, *keys: str
) -> DataFrame:
    """Format totals per `keys` and store as live response rows. Null strings become empty."""
    return enrich_store_totals(store_totals, stores).select(
        *keys,
        col("shop_code").alias("sc"),
        null_to_empty("store_type").alias("st"),
        null_to_empty("shop_name").alias("sn"),
        *live_measure_columns(),
        null_to_empty("addr1").alias("addr"),
        "lon",
        "lat",
    )


def build_live_overall(grand_total: DataFrame, date_range: DayRange) -> DataFrame:
    """Build the grand total row, blank store codes included, with the requested date range."""
    return grand_total.select(
        day_literal(date_range.first).alias("date_from"),
        day_literal(date_range.last).alias("date_to"),
        *live_measure_columns(),
    )


def build_live_response(
    store_totals: DataFrame, stores: DataFrame, date_range: DayRange
) -> DataFrame:
    """Build the live response: the chain total at `row_pos` 0, then the stores by ascending mix.

    Every row includes the date range. Stores without sales have no mix and sort first.
    """
    range_columns = {
        "date_from": day_literal(date_range.first),
        "date_to": day_literal(date_range.last),
    }
    row_pos = row_number().over(Window.orderBy(col("ta") != 0, "mr", "sc")).cast("long")
    store_rows = build_live_stores(store_totals, stores)
    ranked_stores = store_rows.withColumns(
        {"section": lit("store"), "row_pos": row_pos, **range_columns}
    )
    overall = build_live_overall(roll_up(store_totals), date_range)
    overall = overall.selectExpr("'overall' AS section", "0L AS row_pos", "*")
    response = overall.unionByName(ranked_stores, allowMissingColumns=True)
    return response.select("section", "row_pos", *range_columns, *store_rows.columns)
