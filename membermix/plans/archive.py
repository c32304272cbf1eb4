"""Load, merge, validate and restore from the archive of legacy single-document snapshots."""

from pyspark.sql import DataFrame, SparkSession

from membermix.jobs.archive import ArchiveTables
from membermix.jobs.restore import restore_and_sync
from membermix.operators.documents import (
    validate_documents,
    build_document_store_views,
    parse_documents,
)
from membermix.plans.period import LAST_DAY, DateLike
from membermix.plans.sync import open_warehouse
from membermix.runtime import new_scratch_path, repartition_if_needed
from membermix.sources.schemas import MEASURES, STORE_DAY_KEY, STORE_IDENTITY
from membermix.sources.source import FileSource


def snapshot_document_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load all parseable documents into typed tables and return the stored store-days."""
    tables = ArchiveTables(spark, out or new_scratch_path(spark, "archive"))
    tables.load(_read_archive(spark, data_dir))
    return tables.store_daily.read()


def snapshot_archive_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge overlapping documents into one history table, keeping each store-day's latest export."""
    tables = ArchiveTables(spark, out or new_scratch_path(spark, "archive"))
    tables.merge(_read_archive(spark, data_dir))
    return tables.history.read()


def warehouse_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None
) -> DataFrame:
    """Restore an empty warehouse from the archive, then sync from the last archived day.

    Returns all stored store-days; rows that the sync did not write are flagged as `restored`.
    """
    source = FileSource(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    restore_and_sync(source, warehouse, today)
    output_columns = *STORE_DAY_KEY, *STORE_IDENTITY, *MEASURES, "addr1", "lon", "lat"
    return warehouse.store_daily.read().selectExpr(
        *output_columns, "synced_at IS NULL AS restored"
    )


def snapshot_document_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dashboard store view, aggregated over all of its days."""
    return build_document_store_views(
        parse_documents(repartition_if_needed(_read_archive(spark, data_dir)))
    ).select(
        "export_id",
        "store_id",
        "shop_name",
        "store_type",
        "address",
        "lat",
        "lng",
        "amt",
        "tc",
        "mix",
        "amt_daily",
    )


def snapshot_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document is parseable and that its metadata matches its rows."""
    return validate_documents(
        parse_documents(repartition_if_needed(_read_archive(spark, data_dir)))
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).table("snapshot_archive")
