"""Daily metrics from an order stream. State is one row of totals per day or store-day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from membermix.config import utc_now
from membermix.dates import DayRange
from membermix.functions.calendar import business_day_start_utc
from membermix.functions.money import MONEY
from membermix.operators import mix
from membermix.operators.incidents import find_band_drops
from membermix.operators.orders import filter_business_days, extract_sales
from membermix.operators.ranges import collect_day_ranges, filter_days
from membermix.sources.blocked_table import BlockPartitionedTable
from membermix.sources.schemas import POS_ORDERS, SALES_FIGURES, STORE_DAY_KEY
from membermix.sources.source import Source
from membermix.sources.table import TOMBSTONE_COLUMN, Table
from membermix.sources.warehouse import Warehouse
from membermix.streaming.job import StreamingJob


class StreamingSync(StreamingJob):
    """Keeps the warehouse's daily tables up to date. A late order updates its own business day.

    The stream must contain all orders for the days it covers, as its totals overwrite stored ones.
    """

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds the daily tables."""
        return Warehouse(self.spark, self.folder)

    def start(
        self, orders_df: DataFrame, source: Source, days: DayRange | None = None
    ) -> list[StreamingQuery]:
        """Start consuming orders, optionally filtered to `days`.

        Each micro-batch is enriched with store details from `source`.
        """
        if days is not None:
            orders_df = filter_business_days(orders_df, days, self.rules)
        warehouse = self.warehouse

        def upsert_batch(updates_df: DataFrame) -> None:
            now = utc_now()
            revision = warehouse.upsert_store_days(
                mix.store_daily(updates_df, source.stores()), now
            )
            # A batch contains only updated stores, so recompute daily totals from the stored rows.
            affected_days = collect_day_ranges(
                warehouse.store_daily.read_revision(revision)
            )
            store_daily_df = warehouse.store_daily.read(
                only=lambda df: filter_days(df, affected_days)
            )
            warehouse.upsert_overall_days(
                mix.overall_daily(mix.store_daily_to_totals(store_daily_df)), now
            )

        totals_df = mix.aggregate_store_day_totals(extract_sales(orders_df, self.rules))
        return [self._on_changed_totals("store_daily", totals_df, upsert_batch)]


class ClosedDays(StreamingJob):
    """Publishes chain-wide daily metrics that are finalized a grace period after the day ends.

    Lateness is based on each order's `received_at`, so replays are deterministic.
    """

    @property
    def days(self) -> Table:
        """Daily metrics for on-time orders, plus the count and sales of late orders."""
        late_schema = {"late_orders": "bigint", "late_sales": MONEY}
        return self._table(
            "days", {"biz_date": "date", **SALES_FIGURES, **late_schema}, "biz_date"
        )

    @property
    def late_orders(self) -> BlockPartitionedTable:
        """Orders received after their business day closed, deduplicated by order id."""
        return self._large_table(
            "late_orders", {"biz_date": "date", **POS_ORDERS}, "order_id"
        )

    def start(
        self, orders_df: DataFrame, grace_hours: int = 24
    ) -> list[StreamingQuery]:
        """Start consuming orders, closing each day `grace_hours` after it ends."""
        open_interval = expr(f"INTERVAL {24 + grace_hours} HOURS")
        closes_at = business_day_start_utc(col("biz_date"), self.rules) + open_interval
        # Checking day_key first short-circuits the date arithmetic for nearly all orders.
        is_late = expr("received_at >= day_key") & (col("received_at") >= closes_at)
        sales_df = extract_sales(orders_df, self.rules).withColumn(
            "late", is_late.eqNullSafe(True)
        )
        aggs = [
            expr("count_if(NOT late) AS order_count"),
            expr("sum(cents) FILTER (WHERE NOT late) AS cents"),
            expr("sum(member_cents) FILTER (WHERE NOT late) AS member_cents"),
            expr("count_if(late) AS late_orders"),
            expr("sum(cents) FILTER (WHERE late) AS late_cents"),
        ]
        daily_df = mix.aggregate_by_day(sales_df, [], aggs).select(
            "*",
            mix.sales_amount(),
            mix.sales_mix(),
            mix.sales_amount("late_cents").alias("late_sales"),
        )
        return [
            self._on_changed_totals("days", daily_df, self.days.write),
            self._on_new_rows(
                "late_orders", sales_df.filter("late"), self.late_orders.write
            ),
        ]


class BandDropAlerts(StreamingJob):
    """Maintains active alerts for sharp drops in a store's mix; see `find_band_drops`.

    A late order can create, update or retract the alerts for its own day and the following day.
    """

    @property
    def store_days(self) -> Table:
        """Running totals per day and store, from which alerts are derived."""
        return self._table(
            "store_days", {**STORE_DAY_KEY, **mix.TOTALS_SCHEMA}, *STORE_DAY_KEY
        )

    @property
    def alerts(self) -> Table:
        """The currently active alerts."""
        key_schema = {"shop_code": "string", "biz_date": "date"}
        metrics_schema = {"order_count": "bigint", "mix": MONEY, "previous_mix": MONEY}
        return self._table("alerts", {**key_schema, **metrics_schema}, *key_schema)

    def start(self, orders_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming orders and updating alerts."""
        totals_df = mix.aggregate_store_day_totals(extract_sales(orders_df, self.rules))
        return [self._on_changed_totals("alerts", totals_df, self._revise)]

    def _revise(self, updates_df: DataFrame) -> None:
        written_df = self.store_days.read_revision(self.store_days.write(updates_df))
        affected_days = collect_day_ranges(
            written_df.selectExpr("stack(2, biz_date, biz_date + 1) AS biz_date")
        )
        days_with_lookback = [
            day_range.with_day_before() for day_range in affected_days
        ]
        drops_df = filter_days(
            find_band_drops(filter_days(self.store_days.read(), days_with_lookback)),
            affected_days,
        )
        join_keys = list(self.alerts.key)
        expected_df = drops_df.selectExpr(*join_keys, "struct(*) AS due")
        existing_df = filter_days(self.alerts.read(), affected_days).selectExpr(
            *join_keys, "struct(*) AS raised"
        )
        diff_df = expected_df.join(existing_df, join_keys, "full").filter(
            "due IS DISTINCT FROM raised"
        )
        metric_cols = [
            f"due.{name}" for name in self.alerts.schema if name not in join_keys
        ]
        self.alerts.write(
            diff_df.selectExpr(
                *join_keys, *metric_cols, f"due IS NULL AS {TOMBSTONE_COLUMN}"
            )
        )
