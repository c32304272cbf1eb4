"""Ingestion of new orders and order corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from membermix.config import utc_now
from membermix.dates import DayRange
from membermix.jobs.corrections import MergedOrders, repair_daily_tables
from membermix.jobs.feed import (
    get_booked_orders_table,
    load_feed,
    get_quarantine_table,
    quarantine_invalid_messages,
)
from membermix.operators.mix import repartition_by_day_range, overall_daily, store_daily
from membermix.plans.sync import open_warehouse
from membermix.runtime import checkpoint_eagerly, new_scratch_path
from membermix.sources.schemas import STORE_DIRECTORY
from membermix.sources.source import FileSource
from membermix.sources.table import create_empty_df


def order_feed_quarantine(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate the raw order messages and return the quarantined ones with their rejection reasons."""
    quarantine_table = get_quarantine_table(
        spark, out or new_scratch_path(spark, "feed")
    )
    quarantine_invalid_messages(
        FileSource(spark, data_dir).table("order_feed"), quarantine_table
    )
    return quarantine_table.read()


def order_feed_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Insert new orders from valid messages and return the inserted rows.

    On the first run, the orders table is seeded with a copy of the source orders.
    """
    source = FileSource(spark, data_dir)
    output_dir = out or new_scratch_path(spark, "feed")
    orders_table = get_booked_orders_table(spark, output_dir)
    orders_table.write(source.orders(), number=0)
    return load_feed(
        source.table("order_feed"),
        orders_table,
        get_quarantine_table(spark, output_dir),
    )


def order_changes_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge the change log into the orders, write the result and return the non-deleted orders."""
    source = FileSource(spark, data_dir)
    merged_orders = MergedOrders(spark, out or new_scratch_path(spark, "orders"))
    merged_orders.merge(source.table("order_changes"), source.orders())
    return merged_orders.read()


def corrected_days_repair(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Repair the daily aggregates after order changes and return the store-days that changed.

    An existing warehouse is repaired within the date range it covers. An empty one is first seeded
    with uncorrected aggregates for all days, without store details, so no store table is needed.
    """
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    if warehouse.store_daily.revisions():
        return repair_daily_tables(source, warehouse, source.stores())
    expected_range = DayRange(source.rules.first_day, source.rules.today())
    uncorrected_store_days = checkpoint_eagerly(
        repartition_by_day_range(source.store_days(), expected_range)
    )
    empty_directory = create_empty_df(spark, STORE_DIRECTORY)
    warehouse.upsert_overall_days(overall_daily(uncorrected_store_days), utc_now())
    warehouse.upsert_store_days(
        store_daily(uncorrected_store_days, empty_directory), utc_now()
    )
    return repair_daily_tables(
        source, warehouse, empty_directory, DayRange(date.min, date.max)
    )
