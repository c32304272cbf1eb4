"""Sessionize member orders into store visits.

Streaming session windows emit a session only after the watermark passes it, and never update it.
This job writes visits immediately and merges each micro-batch with the stored visits it affects.
"""

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_interval,
    session_window,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from membermix.functions.logic import any_of
from membermix.functions.money import MONEY, to_cents
from membermix.operators.mix import sales_amount
from membermix.operators.orders import extract_sales
from membermix.runtime import cached
from membermix.sources.blocked_table import BlockPartitionedTable, collect_block_stats
from membermix.sources.table import TOMBSTONE_COLUMN
from membermix.streaming.job import StreamingJob

_VISIT_KEYS = ["member_id", "shop_code"]
_VISITS = {
    "member_id": "string",
    "shop_code": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "order_count": "bigint",
    "sales": MONEY,
}


class MemberVisits(StreamingJob):
    """Maintains one row per visit: a member's orders at one store, split on an inactivity gap.

    A late-arriving order may extend a stored visit or merge two visits into one.
    """

    @property
    def visits(self) -> BlockPartitionedTable:
        """All visits, including open ones. Each is stored in every weekly block it overlaps."""
        key = ("first_at", "last_at", *_VISIT_KEYS)
        return BlockPartitionedTable(
            self.spark, f"{self.folder}/visits", _VISITS, key, _week_range_sql(0)
        )

    def start(
        self, orders: DataFrame, gap: timedelta = timedelta(minutes=30)
    ) -> list[StreamingQuery]:
        """Start sessionizing `orders`. Orders exactly `gap` apart belong to the same visit."""
        gap_seconds = int(gap.total_seconds())

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(_build_visit_fragments(batch_df, gap_seconds)) as fragments:
                block_fragments = self.visits.in_stored_blocks(
                    fragments, batch_id - 1, _week_range_sql(gap_seconds)
                )
                week_stats = collect_block_stats(
                    block_fragments, "array(block)", *_time_bounds_aggs(gap_seconds)
                )
                filter_nearby = partial(
                    _near,
                    fragments=block_fragments,
                    spans=week_stats.values(),
                    gap=gap_seconds,
                )
                with cached(
                    self.visits.read(week_stats, batch_id - 1, filter_nearby)
                ) as stored_visits:
                    if week_stats:
                        # Materialize the cache first: the write scans these rows twice
                        # concurrently, and each scan would otherwise populate it.
                        stored_visits.count()
                    self.visits.write(
                        _merge_visits(stored_visits, fragments, gap_seconds), batch_id
                    )

        sales = extract_sales(orders, self.rules).filter("is_member")
        return [
            self._on_new_rows(
                "visits", sales.select(*_VISIT_KEYS, "created_at", "cents"), merge_batch
            )
        ]


def _week_range_sql(margin_seconds: int) -> str:
    """Return SQL for the week numbers a visit spans, padded by `margin_seconds` on both sides."""

    def week_number_sql(timestamp_col: str, offset_seconds: int) -> str:
        return f"unix_date(date({timestamp_col} + INTERVAL {offset_seconds} SECONDS)) DIV 7"

    return f"sequence({week_number_sql('first_at', -margin_seconds)}, {week_number_sql('last_at', margin_seconds)})"


def _build_visit_fragments(sales: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate orders into visit fragments using tumbling windows of `gap` seconds.

    Orders in one window always share a visit, so even a hot key such as a shared checkout card
    produces few fragments.
    """
    return (
        sales.groupBy(
            *_VISIT_KEYS, window("created_at", f"{gap} seconds")["start"].alias("slot")
        )
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("order_count"),
            F.sum("cents").alias("cents"),
        )
        .drop("slot")
    )


def _time_bounds_aggs(gap: int) -> list[Column]:
    """Return `since` and `until` aggregates: the fragments' bounds padded by `gap`, as strings."""
    return [
        expr(f"string(min(first_at) - INTERVAL {gap} SECONDS) AS since"),
        expr(f"string(max(last_at) + INTERVAL {gap} SECONDS) AS until"),
    ]


def _near(
    visits: DataFrame, fragments: DataFrame, spans: Iterable[Row], gap: int
) -> DataFrame:
    """Return the stored visits within `gap` seconds of a fragment for the same member and store."""
    margin = f"INTERVAL {gap} SECONDS"
    time_condition = (
        f"last_at >= new_first_at - {margin} AND first_at <= new_last_at + {margin}"
    )
    key_condition = " AND ".join(f"{name} = new_{name}" for name in _VISIT_KEYS)
    new_fragments = fragments.select(
        *(col(name).alias(f"new_{name}") for name in fragments.columns)
    )
    # Filter on the batch's time bounds so the scan can skip most rows in the weeks it reads.
    span_filters = [
        expr(
            f"last_at >= TIMESTAMP_NTZ '{start}' AND first_at <= TIMESTAMP_NTZ '{end}'"
        )
        for *_, start, end in spans
    ]
    join_condition = expr(f"{key_condition} AND {time_condition}")
    return visits.filter(any_of(span_filters)).join(
        new_fragments, join_condition, "left_semi"
    )


def _merge_visits(
    stored_visits: DataFrame, fragments: DataFrame, gap: int
) -> DataFrame:
    """Return `stored_visits` merged with `fragments`, plus tombstones for the replaced visits."""
    stored_fragments = stored_visits.withColumn("cents", to_cents(col("sales"))).drop(
        "sales"
    )
    merged_visits = _merged(stored_fragments.unionByName(fragments), gap)
    return merged_visits.unionByName(
        stored_visits.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def _merged(fragments: DataFrame, gap: int) -> DataFrame:
    """Sessionize visit fragments, using each one's duration plus `gap` as its session gap."""
    duration = expr("CAST(last_at - first_at AS decimal(18,6))")
    return (
        fragments.groupBy(
            *_VISIT_KEYS, session_window("first_at", make_interval(secs=duration + gap))
        )
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("order_count").alias("order_count"),
            F.sum("cents").alias("cents"),
        )
        .select(*_VISIT_KEYS, "first_at", "last_at", "order_count", sales_amount())
    )
