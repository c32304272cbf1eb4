"""Sales and member mix aggregations over arbitrary grouping keys.

Orders are first aggregated to *totals*: `cents`, `member_cents` and `order_count`. Totals are
additive, so partial aggregation emits one row per group per task before the shuffle, regardless of
store skew, and coarser reports are rolled up from finer ones. Mix is always computed from totals,
never by averaging ratios.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr

from membermix.dates import DayRange, DayRanges, to_day_ranges
from membermix.functions.calendar import day_literal
from membermix.functions.money import from_cents, mix_percent, to_cents
from membermix.functions.numbers import clamp, null_to_zero
from membermix.operators.stores import with_store_details
from membermix.sources import schemas

TOTALS_SCHEMA = {"cents": "bigint", "member_cents": "bigint", "order_count": "bigint"}


def order_total_aggs() -> list[Column]:
    """Return aggregates that compute totals from sales. A sum with no non-null inputs is null."""
    return [
        expr("sum(cents) AS cents"),
        expr("sum(member_cents) AS member_cents"),
        expr("count(*) AS order_count"),
    ]


def rollup_aggs() -> list[Column]:
    """Return aggregates that sum existing totals."""
    return [expr(f"sum({name}) AS {name}") for name in TOTALS_SCHEMA]


def aggregate_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate sales to totals by `keys`. Without keys, always returns exactly one row."""
    return sales.groupBy(*keys).agg(*order_total_aggs())


def aggregate_by_day(
    sales: DataFrame, keys: list[Column | str], aggregates: list[Column]
) -> DataFrame:
    """Aggregate sales by `biz_date` and `keys`, casting to date per group rather than per order."""
    grouped = sales.groupBy(col("day_key").alias("biz_date"), *keys).agg(*aggregates)
    return grouped.withColumn("biz_date", col("biz_date").cast("date"))


def aggregate_daily_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate sales to totals by `biz_date` and `keys`."""
    return aggregate_by_day(sales, list(keys), order_total_aggs())


def aggregate_store_day_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to totals by business day and store, the base grain for most reports."""
    return aggregate_daily_totals(sales, "shop_code")


def count_store_day_orders(sales: DataFrame) -> DataFrame:
    """Compute `order_count` and `member_orders` per business day and store."""
    counts = [
        expr("count(*) AS order_count"),
        expr("count_if(is_member) AS member_orders"),
    ]
    return aggregate_by_day(sales, ["shop_code"], counts)


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to the coarser grain given by `keys`."""
    return totals.groupBy(*keys).agg(*rollup_aggs())


def repartition_by_day_range(daily: DataFrame, days: DayRanges) -> DataFrame:
    """Repartition daily rows into equal-width date ranges, so each output file covers few days.

    The bounds come from `days`, so no sampling job is needed. Rows outside the bounds go to the
    first or last partition.
    """
    bounds = DayRange(to_day_ranges(days)[0].first, to_day_ranges(days)[-1].last)
    num_partitions = min(
        bounds.day_count, daily.sparkSession.sparkContext.defaultParallelism
    )
    partition_id = datediff("biz_date", day_literal(bounds.first)) * (
        num_partitions / bounds.day_count
    )
    return daily.repartitionById(
        num_partitions, clamp(partition_id, 0, num_partitions - 1).cast("int")
    )


def sales_amount(cents_col: str = "cents") -> Column:
    """Convert a total in cents to the `sales` column, treating null as 0."""
    return from_cents(null_to_zero(cents_col)).alias("sales")


def sales_mix(prefix: str = "") -> Column:
    """Compute the `mix` column from totals whose column names have an optional `prefix`."""
    return mix_percent(col(f"{prefix}member_cents"), col(f"{prefix}cents")).alias("mix")


def daily_measure_columns() -> list[Column]:
    """Map totals to the four measure columns of the daily tables."""
    return [
        from_cents(col("cents")).alias("total_amount"),
        from_cents(col("member_cents")).alias("member_amount"),
        sales_mix().alias("member_ratio"),
        col("order_count"),
    ]


def store_daily(store_days: DataFrame, stores: DataFrame) -> DataFrame:
    """Build `store_daily` rows by joining store details to store-day totals."""
    return with_store_details(store_days, stores).select(
        *schemas.STORE_DAY_KEY,
        *schemas.STORE_IDENTITY,
        *daily_measure_columns(),
        *schemas.STORE_LOCATION,
    )


def overall_daily(store_days: DataFrame) -> DataFrame:
    """Roll store-day totals up to `overall_daily` rows, including blank store codes."""
    return roll_up(store_days, "biz_date").select("biz_date", *daily_measure_columns())


def store_daily_to_totals(store_rows: DataFrame) -> DataFrame:
    """Convert `store_daily` rows back to store-day totals, so reports can run on the warehouse."""
    return store_rows.select(
        *schemas.STORE_DAY_KEY,
        to_cents(col("total_amount")).alias("cents"),
        to_cents(col("member_amount")).alias("member_cents"),
        "order_count",
    )
