"""Detection of sales that are voided shortly after they were created.

Without a watermark, a stream-stream join would keep every order in the state store indefinitely.
Both streams are instead persisted in tables partitioned by blocks of order ids, and each
micro-batch joins its new rows with the other side's rows in the same blocks.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from membermix.functions.logic import any_of
from membermix.functions.money import MONEY
from membermix.operators.orders import extract_sales, make_order_id_filter
from membermix.operators.skew import HOT_KEY_ROWS, salted_join
from membermix.runtime import cached, run_concurrently
from membermix.sources.blocked_table import BlockPartitionedTable, collect_block_stats
from membermix.streaming.job import StreamingJob, read_prior_rows

_SALE = {"shop_code": "string", "price": MONEY, "is_member": "boolean"}
_SALES = {"order_id": "bigint", "created_at": "timestamp_ntz", **_SALE}
_VOIDS = {"change_id": "bigint", "order_id": "bigint", "changed_at": "timestamp_ntz"}
_MATCHES = {
    "change_id": "bigint",
    "order_id": "bigint",
    **_SALE,
    "seconds_after": "bigint",
}


class QuickCancellations(StreamingJob):
    """Flags changes that delete a sale or give it a non-sale status within a time limit.

    The sale and the change may arrive in either order, with any delay between them.
    """

    @property
    def matches(self) -> BlockPartitionedTable:
        """One row per flagged change, deduplicated across redeliveries."""
        return self._large_table("matches", _MATCHES, "change_id")

    def start(
        self, orders: DataFrame, changes: DataFrame, within_minutes: int = 60
    ) -> list[StreamingQuery]:
        """Start consuming the order and change streams."""
        is_void = changes.deleted | ~changes.status.eqNullSafe(self.rules.sale_status)
        events_df = (
            extract_sales(orders, self.rules)
            .select(*_SALES)
            .unionByName(
                changes.filter(is_void).select(*_VOIDS).dropna(),
                allowMissingColumns=True,
            )
        )
        return [
            self._on_new_rows(
                "matches", events_df, partial(self._match, within_minutes)
            )
        ]

    def _match(self, within_minutes: int, events_df: DataFrame, number: int) -> None:
        sales_table = self._large_table("sales", _SALES, "order_id")
        voids_table = self._large_table("voids", _VOIDS, "order_id", "change_id")
        new_sales_df = events_df.filter("change_id IS NULL").select(*_SALES)
        incoming_voids_df = events_df.filter("change_id IS NOT NULL").select(*_VOIDS)

        with (
            cached(events_df),
            cached(
                _merge_pending_voids(
                    read_prior_rows(voids_table, new_sales_df, number),
                    incoming_voids_df,
                )
            ) as pending_df,
        ):
            # These lookups materialize both caches, so the concurrent writes don't recompute them.
            span, counts_df = _get_void_stats(pending_df, voids_table.blocks)
            new_voids_df = pending_df.filter("is_new")
            filter_voided = make_order_id_filter(pending_df, span=span)
            voided_sales_df = read_prior_rows(sales_table, new_voids_df, number).union(
                filter_voided(new_sales_df)
            )
            joined_df = salted_join(
                pending_df, voided_sales_df, "order_id", "change_id", "inner", counts_df
            )
            cutoff_expr = f"created_at + INTERVAL {within_minutes} MINUTES"
            within_limit_df = joined_df.filter(
                f"changed_at BETWEEN created_at AND {cutoff_expr}"
            )
            matches_df = within_limit_df.withColumn(
                "seconds_after", expr("bigint(changed_at - created_at)")
            )
            run_concurrently(
                self.spark,
                lambda: self.matches.write(matches_df, number),
                lambda: sales_table.write(new_sales_df, number),
                lambda: voids_table.write(new_voids_df, number),
            )


def _merge_pending_voids(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union and deduplicate voids. Incoming ones are flagged `is_new`, even if already stored."""
    voids_df = stored_df.selectExpr("*", "false AS is_new").union(
        incoming_df.selectExpr("*", "true")
    )
    return voids_df.groupBy(*_VOIDS).agg(F.max("is_new").alias("is_new"))


def _get_void_stats(voids_df: DataFrame, blocks: str) -> tuple[tuple, DataFrame]:
    """Return the (min order id, max order id, row count) of `voids_df` and its counts per order.

    Per-order counts are computed only for `blocks` with enough voids to contain a hot key.
    """
    bound_aggs = F.min("order_id").alias("least"), F.max("order_id").alias("greatest")
    block_stats = collect_block_stats(voids_df, blocks, *bound_aggs).values()
    span = (
        min((block.least for block in block_stats), default=None),
        max((block.greatest for block in block_stats), default=None),
        sum(block.size for block in block_stats),
    )
    large_block_filters = [
        col("order_id").between(block.least, block.greatest)
        for block in block_stats
        if block.size > HOT_KEY_ROWS
    ]
    return (
        span,
        voids_df.filter(any_of(large_block_filters)).groupBy("order_id").count(),
    )
