"""Plans that export the warehouse as a dashboard snapshot and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from membermix.config import utc_now
from membermix.dates import DayRange
from membermix.jobs.export import export_snapshot, build_snapshot, sync_and_export
from membermix.jobs.sync import sync
from membermix.operators import views
from membermix.plans.period import FIRST_QUARTER_END, LAST_DAY, DateLike
from membermix.plans.sync import open_warehouse, overall_daily_mix
from membermix.sources.snapshot import (
    Snapshot,
    read_document_parts,
    read_snapshot,
    write_document,
)
from membermix.sources.source import FileSource


def publish_and_load_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_days: tuple[DateLike, ...],
    out: str | None,
    days: DayRange | None = None,
) -> Snapshot:
    """Sync and export for each date in `run_days`, then load the latest export for `days`."""
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    snapshot_dir = f"{warehouse.folder}/snapshot"
    for run_date in run_days:
        sync_and_export(source, warehouse, snapshot_dir, today=run_date)
    return read_snapshot(spark, snapshot_dir, days)


def snapshot_export(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Sync, export the snapshot and read back its daily store rows."""
    return publish_and_load_snapshot(spark, data_dir, (today,), out).store_daily


def snapshot_document_export(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Sync, export the snapshot as a single JSON document and read back its daily store rows."""
    warehouse = open_warehouse(spark, out)
    sync_run = sync(FileSource(spark, data_dir), warehouse, today=today)
    document_path = f"{warehouse.folder}/document-{sync_run.id}"
    write_document(build_snapshot(warehouse), document_path)
    return read_document_parts(spark, document_path)


def snapshot_export_overall(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Upsert the chain-wide daily totals, export them and read them back from the snapshot."""
    warehouse = open_warehouse(spark, out)
    warehouse.upsert_overall_days(
        overall_daily_mix(spark, data_dir, date_to=today), utc_now()
    )
    snapshot_dir = f"{warehouse.folder}/snapshot"
    export_snapshot(warehouse, snapshot_dir)
    return read_snapshot(spark, snapshot_dir).overall_daily


def sync_then_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_days: tuple[DateLike, ...] = (FIRST_QUARTER_END, LAST_DAY),
    out: str | None = None,
) -> DataFrame:
    """Run the daily job on `run_days` and return the latest export's metadata and row count."""
    snapshot = publish_and_load_snapshot(spark, data_dir, run_days, out)
    store_row_count = snapshot.store_daily.agg(count("*")).scalar()
    return snapshot.meta.drop("exported_at").withColumn("store_rows", store_row_count)


def snapshot_store_view(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike | None = None,
    date_to: DateLike | None = None,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Aggregate the exported snapshot by store and rank by ascending mix.

    The date range defaults to the last eight days.
    """
    days = DayRange.recent(today, date_from, date_to)
    store_daily_df = publish_and_load_snapshot(
        spark, data_dir, (today,), out, days
    ).store_daily
    return views.rank_by_mix(views.build_snapshot_store_view(store_daily_df, days))
