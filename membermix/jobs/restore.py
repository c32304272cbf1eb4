"""Restore and backfill warehouse history from archived snapshots and store versions, not orders."""

from datetime import date

from pyspark.sql import DataFrame

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.functions.money import MONEY
from membermix.jobs.archive import ArchiveTables
from membermix.jobs.sync import SyncResult, sync
from membermix.operators.documents import merge_history, merge_overall_history
from membermix.operators.history import restate_store_days, build_store_periods
from membermix.operators.mix import overall_daily, store_daily_to_totals
from membermix.runtime import materialize_to_parquet
from membermix.sources.schemas import STORE_DAILY
from membermix.sources.source import Source
from membermix.sources.table import create_empty_df
from membermix.sources.warehouse import Warehouse

_DAILY_MEASURE_EXPRS = (
    "d AS biz_date",
    f"try_cast(ta AS {MONEY}) AS total_amount",
    f"try_cast(ma AS {MONEY}) AS member_amount",
    f"try_cast(mr AS {MONEY}) AS member_ratio",
    "oc AS order_count",
)
_STORE_EXPRS = (
    "sc AS shop_code",
    "st AS store_type",
    "sn AS shop_name",
    "addr AS addr1",
    "lon",
    "lat",
)


def restore_warehouse(
    archive: DataFrame, warehouse: Warehouse, archive_tables: ArchiveTables
) -> None:
    """Populate an empty warehouse from archived snapshots, using the latest export of each row.

    Measures are rounded to cents but never recomputed, and restored rows have no `synced_at`. A
    day's chain-wide row is aggregated from its stores only if no export contains one. Documents
    are loaded into `archive_tables`, which quarantines the unreadable ones. Raises ValueError if
    the warehouse has store-days; they are written last, so an interrupted restore can be retried.
    """
    if warehouse.store_daily.revisions():
        raise ValueError(f"the warehouse in {warehouse.folder} is not empty")
    archive_tables.load(archive)
    history = merge_history(archive_tables.store_daily.read())
    store_days = materialize_to_parquet(
        history.selectExpr(*_DAILY_MEASURE_EXPRS, *_STORE_EXPRS)
    )
    overall_days = merge_overall_history(
        archive_tables.overall_daily.read()
    ).selectExpr(*_DAILY_MEASURE_EXPRS)
    missing_days = overall_daily(store_daily_to_totals(store_days)).join(
        overall_days, "biz_date", "left_anti"
    )
    warehouse.upsert_overall_days(overall_days.unionByName(missing_days), None)
    empty_df = create_empty_df(archive.sparkSession, STORE_DAILY)
    warehouse.upsert_store_days(
        empty_df.unionByName(store_days, allowMissingColumns=True), None
    )


def restore_and_sync(
    source: Source, warehouse: Warehouse, today: date | str | None = None
) -> SyncResult:
    """Restore from the source's archive if the warehouse is empty, then run an incremental sync."""
    if not warehouse.store_daily.revisions():
        archive_tables = ArchiveTables(source.spark, f"{warehouse.folder}/archive")
        restore_warehouse(source.table("snapshot_archive"), warehouse, archive_tables)
    return sync(source, warehouse, today=today)


def backfill_store_details(
    warehouse: Warehouse, shop_history: DataFrame, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Backfill each store-day with its point-in-time store name and type; return the changed rows.

    A sync applies the current store details to every day it writes. This backfill reads no orders,
    writes only rows that differ and preserves their other columns, so it is idempotent.
    """
    table = warehouse.store_daily
    restated = restate_store_days(
        table.read(), build_store_periods(shop_history), rules
    )
    return table.read_revision(table.write(restated))
