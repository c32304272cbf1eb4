"""Plans that build the warehouse from the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from membermix.config import utc_now
from membermix.dates import DayRange
from membermix.jobs.extract import extract_range
from membermix.jobs.sync import prepare_sync, sync
from membermix.operators import mix
from membermix.operators.audits import reconcile_daily_tables
from membermix.plans.period import FIRST_DAY, FIRST_QUARTER_END, LAST_DAY, DateLike
from membermix.runtime import new_scratch_path
from membermix.sources.source import FileSource
from membermix.sources.warehouse import Warehouse

# One run per mode: initial load, incremental, explicit range, a day with all stores closed, full.
ALL_SYNC_MODE_RUNS = (
    {"today": FIRST_QUARTER_END},
    {"today": LAST_DAY},
    {"date_from": date(2026, 6, 1), "date_to": date(2026, 6, 9)},
    {"date_from": date(2026, 6, 26), "date_to": date(2026, 6, 27)},
    {"full": True, "today": LAST_DAY},
)


def open_warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    """Open the warehouse at `out`, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, out or new_scratch_path(spark, "warehouse"))


def store_daily_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Compute sales and mix by business date and store, sorted by date and mix. Writes no tables."""
    source = FileSource(spark, data_dir)
    totals_df = source.store_days(DayRange.through(date_from, date_to))
    return mix.store_daily(totals_df, source.stores()).orderBy(
        "biz_date", "member_ratio", "shop_code"
    )


def overall_daily_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Compute chain-wide sales and mix by business date, sorted by date. Writes no tables."""
    sales_df = FileSource(spark, data_dir).sales(DayRange.through(date_from, date_to))
    return (
        mix.aggregate_daily_totals(sales_df)
        .select("biz_date", *mix.daily_measure_columns())
        .orderBy("biz_date")
    )


def sync_full(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Run a full sync from the chain's first day through `today` and return the `store_daily` table."""
    warehouse = open_warehouse(spark, out)
    sync(FileSource(spark, data_dir), warehouse, full=True, today=today)
    return warehouse.store_daily.read().drop("synced_at")


def sync_overall_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Upsert and return only the `overall_daily` table, which does not depend on the store tables."""
    warehouse = open_warehouse(spark, out)
    warehouse.upsert_overall_days(
        overall_daily_mix(spark, data_dir, date_to=today), utc_now()
    )
    return warehouse.overall_daily.read().drop("synced_at")


def sync_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: tuple[dict, ...] = ALL_SYNC_MODE_RUNS,
    out: str | None = None,
) -> DataFrame:
    """Run one sync per set of options in `runs` and return each run's date range and row counts."""
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    for options in runs:
        sync(source, warehouse, **options)
    return warehouse.sync_log.read().drop("sync_start", "sync_end")


def sync_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    synced_through: DateLike = FIRST_QUARTER_END,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Simulate a sync that fails between its two table writes, then rerun it to check recovery.

    Returns a daily reconciliation of chain-wide totals against summed store rows, which must match.
    """
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    sync(source, warehouse, today=synced_through)
    prepare_sync(source, warehouse, today=today).write_overall_days()
    sync(source, warehouse, today=today)
    return reconcile_daily_tables(
        warehouse.store_daily.read(), warehouse.overall_daily.read()
    )


def source_range_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Extract the store tables and the orders in a date range, then read back the orders."""
    days = DayRange.through(date_from, date_to)
    output_dir = out or new_scratch_path(spark, "extract")
    extract = extract_range(FileSource(spark, data_dir), days, output_dir)
    return spark.read.parquet(extract.path("pos_orders")).select(
        "order_id",
        "biz_date",
        "created_at",
        "shop_code",
        "status",
        "member_id",
        "price",
    )
