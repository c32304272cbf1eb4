"""Ingest raw order messages into the orders table."""

from pyspark.sql import DataFrame, SparkSession

from membermix.operators.feed import (
    deduplicate_orders,
    parse_messages,
    get_rejected_messages,
)
from membermix.operators.orders import make_order_id_filter
from membermix.runtime import cached, run_concurrently, repartition_if_needed
from membermix.sources.schemas import POS_ORDERS, QUARANTINED_MESSAGES
from membermix.sources.table import Table


def get_quarantine_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of rejected messages: one row each, with the reason and raw payload."""
    return Table(
        spark, f"{base_dir}/quarantine", QUARANTINED_MESSAGES, key=("message_id",)
    )


def get_booked_orders_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the append-only orders table."""
    return Table(spark, f"{base_dir}/orders", POS_ORDERS)


def quarantine_invalid_messages(feed: DataFrame, quarantine_table: Table) -> None:
    """Validate messages and write the rejected ones to the quarantine table."""
    quarantine_table.write(
        get_rejected_messages(parse_messages(repartition_if_needed(feed)))
    )


def load_feed(
    feed: DataFrame, orders_table: Table, quarantine_table: Table
) -> DataFrame:
    """Insert new orders, quarantine invalid messages and return the inserted rows.

    The load is idempotent: existing orders are never updated, so a replay inserts nothing.
    """
    with cached(parse_messages(repartition_if_needed(feed))) as messages:
        existing_orders = orders_table.read(only=make_order_id_filter(messages))
        new_orders = deduplicate_orders(messages).join(
            existing_orders, "order_id", "left_anti"
        )
        revision, _ = run_concurrently(
            orders_table.spark,
            lambda: orders_table.write(new_orders),
            lambda: quarantine_table.write(get_rejected_messages(messages)),
        )
    return orders_table.read_revision(revision)
