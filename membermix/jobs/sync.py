"""Sync the warehouse's daily tables with the source's orders."""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, lit, size

from membermix.config import utc_now
from membermix.dates import ONE_DAY, DayRange, DayRanges, parse_day
from membermix.functions.calendar import day_literal, timestamp_ntz_literal
from membermix.operators.mix import repartition_by_day_range, overall_daily, store_daily
from membermix.operators.orders import extract_sales
from membermix.operators.ranges import collect_day_ranges
from membermix.runtime import run_concurrently, checkpoint_eagerly
from membermix.sources.source import Source
from membermix.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class SyncResult(NamedTuple):
    """A completed run's `sync_log` id and the number of rows written to each daily table."""

    id: int
    store_rows: int
    overall_rows: int


@dataclass(frozen=True)
class SyncRun:
    """Recomputed store-days for one date range, ready to be written.

    The source is read once, so both tables reflect the same orders even while new ones arrive.
    """

    warehouse: Warehouse
    days: DayRange
    started_at: datetime
    store_days: DataFrame
    stores: DataFrame

    def write_overall_days(self) -> None:
        """Upsert the chain-wide daily totals for the range."""
        self.warehouse.upsert_overall_days(
            overall_daily(self.store_days), self.started_at
        )

    def write_store_days(self) -> None:
        """Upsert the store-days for the range, which advances the incremental sync watermark."""
        self.warehouse.upsert_store_days(
            store_daily(self.store_days, self.stores), self.started_at
        )

    def write_log(self, result: SyncResult) -> None:
        """Record the run in `sync_log`, even if it wrote no rows."""
        log_entry = self.store_days.sparkSession.range(1, numPartitions=1).select(
            timestamp_ntz_literal(self.started_at).alias("sync_start"),
            timestamp_ntz_literal(utc_now()).alias("sync_end"),
            day_literal(self.days.first).alias("date_from"),
            day_literal(self.days.end).alias("date_to"),
            *(lit(value).alias(name) for name, value in result._asdict().items()),
        )
        self.warehouse.sync_log.write(log_entry, result.id)

    def write(self) -> SyncResult:
        """Write both daily tables and the sync log entry.

        `store_daily` determines the next run's watermark, so it is written after `overall_daily`.
        If a run fails at any point, a retry completes both tables.
        """
        counts_df = self.store_days.agg(count("*"), size(collect_set("biz_date")))
        counts, _ = run_concurrently(
            counts_df.sparkSession, counts_df.first, self.write_overall_days
        )
        self.write_store_days()
        result = SyncResult(self.warehouse.sync_log.next_number(), *counts)
        self.write_log(result)
        log_format = "sync %d stored %d store rows and %d overall rows of %s through %s"
        _log.info(log_format, *result, self.days.first, self.days.last)
        return result


def materialize_store_days(source: Source, date_ranges: DayRanges) -> list[DataFrame]:
    """Checkpoint the store-day totals for `date_ranges` and the stores, reading each only once."""
    return run_concurrently(
        source.spark,
        lambda: checkpoint_eagerly(
            repartition_by_day_range(source.store_days(date_ranges), date_ranges)
        ),
        lambda: checkpoint_eagerly(source.stores()),
    )


def prepare_sync(
    source: Source,
    warehouse: Warehouse,
    *,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    full: bool = False,
    today: date | str | None = None,
) -> SyncRun:
    """Resolve the date range as `sync` does and recompute it, without writing to the warehouse."""
    started_at = utc_now()
    today = parse_day(today or source.rules.today(), "today")
    if date_to is None:
        date_to = today + ONE_DAY
    if date_from is None:
        watermark = None if full else warehouse.last_synced_day(today)
        date_from = watermark or source.rules.first_day
    date_range = DayRange.until(date_from, date_to)
    return SyncRun(
        warehouse, date_range, started_at, *materialize_store_days(source, date_range)
    )


def sync(
    source: Source,
    warehouse: Warehouse,
    *,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    full: bool = False,
    today: date | str | None = None,
) -> SyncResult:
    """Recompute a date range, upsert both daily tables, log the run and return its row counts.

    Rows are upserted by key and never deleted, so a sync is idempotent. An incremental sync
    reprocesses the last synced day, which may have been incomplete, but no earlier days.

    Args:
        date_from: start date, inclusive. Defaults to the last synced day on or before `today`,
            or to the chain's first day if there is none or `full` is set.
        date_to: end date, exclusive. Defaults to the day after `today`.
        full: ignore the watermark and start from the chain's first day.
        today: override for the current business day, for backfills.
    """
    run = prepare_sync(
        source, warehouse, date_from=date_from, date_to=date_to, full=full, today=today
    )
    return run.write()


def sync_with_late_arrivals(
    source: Source,
    warehouse: Warehouse,
    since: datetime,
    today: date | str | None = None,
) -> SyncResult:
    """Run an incremental `sync`, reprocessing earlier days only if they have late-arriving orders.

    `since` is the UTC time up to which all arrivals are known to be synced, such as the start of
    the last full or late-arrival sync. The logged range starts at the first reprocessed day.
    """
    started_at = utc_now()
    first_day = source.rules.first_day
    today = parse_day(today or source.rules.today(), "today")
    incremental_range = DayRange(warehouse.last_synced_day(today) or first_day, today)
    late_orders = source.orders(
        DayRange.until(first_day, incremental_range.first), since
    )
    date_ranges = [
        *collect_day_ranges(extract_sales(late_orders, source.rules)),
        incremental_range,
    ]
    bounding_range = DayRange(date_ranges[0].first, today)
    return SyncRun(
        warehouse,
        bounding_range,
        started_at,
        *materialize_store_days(source, date_ranges),
    ).write()
