"""Data-quality reports over the source tables."""

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import DayRange
from membermix.jobs.sync import materialize_store_days
from membermix.operators import audits, views
from membermix.operators.compact import compact_store_days
from membermix.operators.live import build_live_stores
from membermix.operators.mix import roll_up, store_daily
from membermix.plans.period import FIRST_DAY, LAST_DAY, DateLike
from membermix.sources.schemas import STORE_TABLES
from membermix.sources.source import FileSource


def order_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders per day by outcome (reported, chain-wide only or dropped) and reason."""
    return audits.classify_order_outcomes(FileSource(spark, data_dir).orders())


def store_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every store code with the tables that contain it, a suggested correction and its sales."""
    source = FileSource(spark, data_dir)
    return audits.audit_store_codes(source.orders(), *map(source.table, STORE_TABLES))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales submitted under a different order ID, each with its original order ID."""
    return audits.find_duplicate_orders(FileSource(spark, data_dir).sales())


def missed_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days with late-arriving orders that nightly syncs miss, and the impact on mix."""
    return audits.find_missed_late_orders(FileSource(spark, data_dir).sales())


def snapshot_live_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY
) -> DataFrame:
    """Reconcile the snapshot and live store views for a date range and classify any mismatches."""
    source = FileSource(spark, data_dir)
    days = DayRange.through(date_from, date_to)
    store_days, stores = materialize_store_days(source, days)
    snapshot_rows = compact_store_days(store_daily(store_days, stores))
    live_rows = build_live_stores(roll_up(store_days, "shop_code"), stores)
    return audits.reconcile_views(
        views.build_snapshot_store_view(snapshot_rows, days),
        views.build_live_store_view(live_rows, days),
    )
