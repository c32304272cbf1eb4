"""Convert the daily tables to the compact format that the dashboard downloads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from membermix.functions.calendar import timestamp_ntz_literal
from membermix.functions.numbers import two_places
from membermix.functions.stores import format_address

_MEASURE_EXPRS = (
    "CAST(total_amount AS double) AS ta",
    "CAST(member_amount AS double) AS ma",
    "CAST(member_ratio AS double) AS mr",
    "order_count AS oc",
)


def compact_store_days(store_daily: DataFrame) -> DataFrame:
    """Return store-days with short column names, one address field and two-decimal coordinates.

    Rows with an empty store code are dropped; they still count toward chain-wide totals.
    """
    return store_daily.filter("shop_code <> ''").select(
        col("biz_date").alias("d"),
        col("shop_code").alias("sc"),
        col("store_type").alias("st"),
        col("shop_name").alias("sn"),
        *map(expr, _MEASURE_EXPRS),
        two_places(col("lat")).alias("lat"),
        two_places(col("lon")).alias("lon"),
        format_address("addr1", "addr2", "addr3").alias("addr"),
    )


def compact_overall_days(overall_daily: DataFrame) -> DataFrame:
    """Return chain-wide daily totals with short column names."""
    return overall_daily.selectExpr("biz_date AS d", *_MEASURE_EXPRS)


def build_snapshot_meta(store_days: DataFrame, exported_at: datetime) -> DataFrame:
    """Build one metadata row for compact store-days: date range, export time, store and day counts."""
    return store_days.agg(
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
        timestamp_ntz_literal(exported_at).alias("exported_at"),
        count_distinct("sc").alias("store_count"),
        count_distinct("d").alias("day_count"),
    )
