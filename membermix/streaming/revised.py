"""Daily store metrics from streams that can update or retract previously seen orders.

Each job maintains a ledger of the orders it has seen. A batch's ledger entries hold each order's
old and new values, and the delta is applied to the store-day totals without recomputing any day.
A batch reads and writes only the ledger blocks that contain its orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from membermix.operators import mix
from membermix.operators.changes import get_latest_changes
from membermix.operators.feed import (
    deduplicate_orders,
    parse_messages,
    get_rejected_messages,
)
from membermix.operators.orders import extract_sales
from membermix.runtime import cached, run_concurrently, repartition_if_needed
from membermix.sources.blocked_table import BlockPartitionedTable
from membermix.sources.schemas import (
    POS_ORDERS,
    QUARANTINED_MESSAGES,
    SALES_FIGURES,
    STORE_DAY_KEY,
    to_ddl,
)
from membermix.sources.table import TOMBSTONE_COLUMN, Table
from membermix.streaming.job import StreamingJob, read_prior_rows

_VALUES = {
    name: POS_ORDERS[name]
    for name in ("created_at", "shop_code", "status", "member_id", "price")
}
_LEDGER = {
    "order_id": "bigint",
    "version": "bigint",
    "old": f"struct<{to_ddl(_VALUES)}>",
    "new": f"struct<{to_ddl(_VALUES)}>",
}


class _LedgerStoreDaysJob(StreamingJob):
    @property
    def store_days(self) -> Table:
        """Metrics and underlying totals per day and store. Rows left with no orders are deleted."""
        schema = {**STORE_DAY_KEY, **SALES_FIGURES, **mix.TOTALS_SCHEMA}
        return self._table("store_days", schema, *STORE_DAY_KEY)

    @property
    def ledger(self) -> BlockPartitionedTable:
        """Each order's current values, the version that set them, and its previous values."""
        return self._large_table("ledger", _LEDGER, "order_id")

    def figures(self) -> DataFrame:
        """Return the current order count, sales and mix per day and store."""
        return self.store_days.read().select(*STORE_DAY_KEY, *SALES_FIGURES)

    def _known(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Return the ledger entries from before this batch for the orders in `batch_df`."""
        return read_prior_rows(self.ledger, batch_df, batch_number)

    def _book(
        self, entries_df: DataFrame, batch_number: int, may_repeat: bool = False
    ) -> None:
        """Write ledger entries and apply their deltas to the store-day totals.

        `entries_df` must have one row per order unless `may_repeat` is set.
        """
        self.ledger.write(entries_df, batch_number, may_repeat)
        signed_df = (
            self.ledger.read_revision(batch_number, distinct=True)
            .selectExpr("stack(2, -1, old, 1, new) AS (sign, order)")
            .select("sign", "order.*")
        )
        deltas_df = extract_sales(signed_df, self.rules).selectExpr(
            *STORE_DAY_KEY,
            "sign * cents AS cents",
            "sign * member_cents AS member_cents",
            "sign AS order_count",
            "true AS moved",
        )
        previous_df = self.store_days.read(before=batch_number)
        totals_df = (
            deltas_df.union(
                previous_df.selectExpr(*STORE_DAY_KEY, *mix.TOTALS_SCHEMA, "false")
            )
            .groupBy(*STORE_DAY_KEY)
            .agg(*mix.rollup_aggs(), F.max("moved").alias("moved"))
        )
        tombstone = (col("order_count") == 0).alias(TOMBSTONE_COLUMN)
        updates_df = totals_df.filter("moved").select(
            "*", mix.sales_amount(), mix.sales_mix(), tombstone
        )
        self.store_days.write(updates_df, batch_number)


class FeedStoreDays(_LedgerStoreDaysJob):
    """Maintains store-day metrics from raw order messages, deduplicated by order.

    The valid message with the lowest `message_id` wins for each order, even if it arrives late.
    """

    @property
    def quarantine(self) -> BlockPartitionedTable:
        """Rejected messages and their rejection reasons, deduplicated by message id."""
        return self._large_table("quarantine", QUARANTINED_MESSAGES, "message_id")

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming messages from `feed_df`."""
        return [self._on_new_rows("store_days", feed_df, self._take)]

    def _take(self, batch_df: DataFrame, batch_number: int) -> None:
        messages_df = parse_messages(repartition_if_needed(batch_df))
        with cached(messages_df), cached(deduplicate_orders(messages_df)) as orders_df:
            entries_df = (
                orders_df.join(self._known(orders_df, batch_number), "order_id", "left")
                .filter("version IS NULL OR message_id < version")
                .selectExpr(
                    "order_id",
                    "message_id AS version",
                    "new AS old",
                    f"struct({', '.join(_VALUES)}) AS new",
                )
            )
            run_concurrently(
                self.spark,
                lambda: self._book(entries_df, batch_number),
                lambda: self.quarantine.write(
                    get_rejected_messages(messages_df), batch_number
                ),
            )


class CorrectedStoreDays(_LedgerStoreDaysJob):
    """Maintains store-day metrics by applying a change stream to an initial snapshot of orders.

    The change with the highest `change_id` wins for each order, regardless of arrival order.
    """

    def start(
        self, changes_df: DataFrame, orders_df: DataFrame
    ) -> list[StreamingQuery]:
        """Bootstrap the tables from `orders_df` on the first run, then consume `changes_df`."""
        initial_values_expr = f"struct({', '.join(_VALUES)}) AS new"
        if not self.store_days.revisions():
            entries_df = orders_df.selectExpr(
                "order_id", "NULL version", "NULL old", initial_values_expr
            )
            self._book(entries_df, 0, may_repeat=True)
        return [self._on_new_rows("store_days", changes_df, self._revise)]

    def _revise(self, batch_df: DataFrame, batch_number: int) -> None:
        # A delete nulls the status but keeps the order's timestamp and store for later updates.
        updated_values_expr = """
            struct(new.created_at, new.shop_code, IF(deleted, NULL, status) AS status,
                   member_id, price)
        """
        with cached(get_latest_changes(batch_df)) as changes_df:
            entries_df = (
                changes_df.join(self._known(changes_df, batch_number), "order_id")
                .filter("version IS NULL OR change_id > version")
                .selectExpr(
                    "order_id",
                    "change_id AS version",
                    "new AS old",
                    f"{updated_values_expr} AS new",
                )
            )
            self._book(entries_df, batch_number)
