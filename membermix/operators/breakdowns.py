"""Rankings and breakdowns of the member mix by store, area and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    date_format,
    desc,
    expr,
    grouping,
    row_number,
)

from membermix.functions.calendar import iso_weekday, month_start
from membermix.functions.text import null_to_empty
from membermix.operators.mix import (
    daily_measure_columns,
    roll_up,
    sales_amount,
    sales_mix,
    rollup_aggs,
    aggregate_totals,
)
from membermix.operators.ranking import position
from membermix.operators.stores import with_area, with_store_type
from membermix.runtime import checkpoint_eagerly


def rank_store_days(store_days: DataFrame) -> DataFrame:
    """Rank store-days by date, then ascending mix: `row_pos` overall and `day_pos` within a day.

    Days are ranked in parallel and offset by the row count of prior days, which avoids a global
    sort in a single task.
    """
    measures = store_days.select("biz_date", "shop_code", *daily_measure_columns())
    day_pos = position(["biz_date"], [asc_nulls_first("member_ratio"), "shop_code"])
    ranked = checkpoint_eagerly(measures.withColumn("day_pos", day_pos))
    prior_row_count = F.sum("count").over(Window.orderBy("biz_date")) - col("count")
    offsets = (
        ranked.groupBy("biz_date")
        .count()
        .select("biz_date", prior_row_count.alias("earlier"))
    )
    return ranked.join(offsets, "biz_date").selectExpr(
        *measures.columns, "earlier + day_pos AS row_pos", "day_pos"
    )


def build_area_type_month_cube(
    store_days: DataFrame, shop_config: DataFrame, shops_area: DataFrame
) -> DataFrame:
    """Aggregate stores, orders, sales and mix by area, store type and month, with all subtotals.

    In subtotal rows, each rolled-up dimension is an empty string and has its `all_*` flag set.
    """
    grouping_flags = {
        "area": "all_areas",
        "store_type": "all_types",
        "biz_month": "all_months",
    }
    month = date_format(col("biz_date").cast("timestamp_ntz"), "yyyy-MM")
    store_months = roll_up(store_days, "shop_code", month.alias("biz_month"))
    return (
        with_store_type(with_area(store_months, shops_area), shop_config)
        .cube(*grouping_flags)
        .agg(
            *(
                (grouping(name) == 1).alias(flag)
                for name, flag in grouping_flags.items()
            ),
            count_distinct("shop_code").alias("store_count"),
            *rollup_aggs(),
        )
        .select(
            *grouping_flags.values(),
            *(null_to_empty(name).alias(name) for name in grouping_flags),
            "store_count",
            "order_count",
            sales_amount(),
            sales_mix(),
        )
    )


def compute_weekday_hour_mix(sales: DataFrame) -> DataFrame:
    """Return sales and mix per store, local weekday and hour, alongside the chain-wide mix."""
    hourly_totals = aggregate_totals(
        sales, "shop_code", iso_weekday("biz_date").alias("iso_weekday"), "local_hour"
    )
    hour_window = Window.partitionBy("iso_weekday", "local_hour")
    chain_totals = {
        f"chain_{name}": F.sum(name).over(hour_window)
        for name in ("cents", "member_cents")
    }
    return hourly_totals.withColumns(chain_totals).select(
        "shop_code",
        "iso_weekday",
        "local_hour",
        "order_count",
        sales_amount(),
        sales_mix(),
        sales_mix("chain_").alias("chain_mix"),
    )


def get_top_and_bottom_stores(
    store_days: DataFrame, shops_area: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top and bottom `n` stores by mix per month and area.

    Only stores with positive sales are ranked, and ties are broken by higher sales. A store in a
    small area can appear in both rankings.
    """
    store_months = roll_up(store_days, month_start(), "shop_code").filter("cents > 0")
    candidates = with_area(store_months, shops_area).select(
        "month_start",
        "area",
        "shop_code",
        sales_amount(),
        sales_mix(),
        expr("explode(array('best', 'worst')) AS side"),
    )
    rank_window = Window.partitionBy("month_start", "area", "side").orderBy(
        expr("IF(side = 'best', -mix, mix)"), desc("sales"), "shop_code"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select("month_start", "area", "side", "place", "shop_code", "sales", "mix")
    )
