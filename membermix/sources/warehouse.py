"""Warehouse tables maintained by the sync job."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from membermix.dates import ONE_DAY, DayRange
from membermix.functions.calendar import day_literal, timestamp_ntz_literal
from membermix.functions.numbers import null_to_zero
from membermix.operators.ranges import collect_day_ranges
from membermix.sources import schemas
from membermix.sources.table import TOMBSTONE_COLUMN, Table

_log = logging.getLogger(__name__)


class Warehouse:
    """Per-store and chain-wide daily sales and mix tables, plus the sync log, in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.store_daily = Table(
            spark,
            f"{folder}/store_daily",
            schemas.STORE_DAILY,
            key=("biz_date", "shop_code"),
        )
        self.overall_daily = Table(
            spark, f"{folder}/overall_daily", schemas.OVERALL_DAILY, key=("biz_date",)
        )
        self.sync_log = Table(spark, f"{folder}/sync_log", schemas.SYNC_LOG)

    def last_synced_day(self, today: date = date.max) -> date | None:
        """Return the latest stored business day on or before `today`, or None if there is none.

        Future dates come from terminals with clock skew. They stay in the table but are ignored
        here, because a sync that resumed from one would never read another order.
        """
        if not self.store_daily.revisions():
            return None
        past_day = when(col("biz_date") <= day_literal(today), col("biz_date"))
        aggs = (
            F.max("biz_date"),
            F.max(past_day),
            F.max(when(col(TOMBSTONE_COLUMN), past_day)),
        )
        max_day, last_written, last_deleted = (
            self.store_daily.versions().agg(*aggs).first()
        )
        if max_day != last_written:
            _log.warning(
                "store_daily has days after %s, the last on %s", today, max_day
            )
        # Row versions only need to be resolved if the last day has a tombstone.
        if last_deleted == last_written:
            return self.store_daily.read().agg(F.max(past_day)).first()[0]
        return last_written

    def covered_days(self, today: date) -> list[DayRange]:
        """Return the range from the first stored day to `last_synced_day`, plus any later ones."""
        ranges = collect_day_ranges(self.store_daily.versions())
        last_day = self.last_synced_day(today)
        if last_day is None:
            return ranges
        future_ranges = [
            DayRange(max(r.first, last_day + ONE_DAY), r.last) for r in ranges
        ]
        return [
            DayRange(ranges[0].first, last_day),
            *(r for r in future_ranges if r.first <= r.last),
        ]

    def upsert_store_days(self, df: DataFrame, synced_at: datetime | None) -> int:
        """Upsert rows by day and store. Null measures are preserved."""
        return self.store_daily.write(_with_synced_at(df, synced_at))

    def upsert_overall_days(self, df: DataFrame, synced_at: datetime | None) -> int:
        """Upsert chain-wide rows by day. Null measures are stored as 0."""
        measures = {name: null_to_zero(name) for name in schemas.MEASURES}
        return self.overall_daily.write(
            _with_synced_at(df.withColumns(measures), synced_at)
        )


def _with_synced_at(df: DataFrame, synced_at: datetime | None) -> DataFrame:
    return df.withColumn(
        "synced_at", timestamp_ntz_literal(synced_at) if synced_at else lit(None)
    )
