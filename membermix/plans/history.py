"""Reports that use point-in-time store names and types."""

from pyspark.sql import DataFrame, SparkSession

from membermix.jobs.restore import backfill_store_details
from membermix.jobs.sync import sync
from membermix.operators import history
from membermix.plans.period import LAST_DAY, DateLike
from membermix.plans.sync import open_warehouse
from membermix.sources.schemas import MEASURES, STORE_DAY_KEY, STORE_IDENTITY
from membermix.sources.source import FileSource, Source


def store_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by each store's name and type validity periods (SCD Type 2)."""
    source = FileSource(spark, data_dir)
    return history.aggregate_sales_by_period(
        source.sales(), _load_store_periods(source)
    )


def mix_by_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly mix of regular and digital stores, using the store type as of order time."""
    source = FileSource(spark, data_dir)
    return history.compute_monthly_mix_by_type(
        source.sales(), _load_store_periods(source)
    )


def digital_conversion_uplift(
    spark: SparkSession, data_dir: str, *, days: int = 28
) -> DataFrame:
    """Compute each store's mix uplift after digital conversion, with always-regular stores as controls."""
    source = FileSource(spark, data_dir)
    return history.compute_conversion_uplift(
        source.store_days(), _load_store_periods(source), days=days
    )


def store_details_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None
) -> DataFrame:
    """Backfill point-in-time names and types; return all store-days, flagging those that changed.

    An empty warehouse first gets a full sync, which applies current store details to all history.
    """
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    if not warehouse.store_daily.revisions():
        sync(source, warehouse, full=True, today=today)
    changed_rows = backfill_store_details(
        warehouse, source.table("shop_history"), source.rules
    )
    restated_flags = changed_rows.selectExpr(*STORE_DAY_KEY, "true AS restated")
    store_days = warehouse.store_daily.read().select(
        *STORE_DAY_KEY, *STORE_IDENTITY, *MEASURES
    )
    return store_days.join(restated_flags, list(STORE_DAY_KEY), "left").fillna(
        False, "restated"
    )


def _load_store_periods(source: Source) -> DataFrame:
    return history.build_store_periods(source.table("shop_history"))
