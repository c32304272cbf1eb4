"""Write compact summaries of the orders: daily member sketches and a deterministic sample."""

from pyspark.sql import DataFrame, SparkSession

from membermix.operators.estimates import build_daily_member_sketches, in_sample
from membermix.sources.schemas import POS_ORDERS
from membermix.sources.table import Table

MEMBER_SKETCHES_SCHEMA = {
    "biz_date": "date",
    "member_orders": "bigint",
    "sketch": "binary",
}


def get_member_sketches_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of daily member sketches, stored alongside the warehouse's daily tables."""
    return Table(
        spark, f"{base_dir}/member_sketches", MEMBER_SKETCHES_SCHEMA, key=("biz_date",)
    )


def upsert_member_sketches(sales: DataFrame, base_dir: str) -> Table:
    """Upsert the member sketch for each day in `sales`, which must contain complete days."""
    table = get_member_sketches_table(sales.sparkSession, base_dir)
    table.write(build_daily_member_sketches(sales))
    return table


def write_sales_sample(sales: DataFrame, base_dir: str, fraction: float) -> Table:
    """Overwrite the sample table with `fraction` of the sales, using the orders schema."""
    table = Table(sales.sparkSession, f"{base_dir}/order_sample", POS_ORDERS)
    table.replace(sales.filter(in_sample(fraction)))
    return table
