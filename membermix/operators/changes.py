"""Change data capture (CDC) for orders: cancellations, corrections and deletions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from membermix.sources.schemas import MEASURES, STORE_DAY_KEY

EDITABLE_COLUMNS = ("status", "member_id", "price")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change by `change_id`, which carries all editable values."""
    change = struct("change_id", "deleted", *EDITABLE_COLUMNS)
    return (
        changes.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(max_by(change, "change_id").alias("change"))
        .select("order_id", "change.*")
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each order, adding `last_change_id` and `deleted`.

    Orders are soft-deleted because a later change can restore them. If `orders` already has both
    columns, only newer changes apply, so change logs can be applied idempotently and in any order.
    """
    if "last_change_id" not in orders.columns:
        orders = orders.selectExpr(
            "*", "bigint(NULL) AS last_change_id", "false AS deleted"
        )
    latest_changes = get_latest_changes(changes).select(
        "order_id",
        struct(
            expr("change_id AS last_change_id"),
            expr("deleted IS TRUE AS deleted"),
            *EDITABLE_COLUMNS,
        ).alias("edit"),
    )
    is_newer = (
        "edit IS NOT NULL AND (edit.last_change_id <= last_change_id) IS NOT TRUE"
    )
    updated_cols = {
        name: expr(f"IF({is_newer}, edit.{name}, {name})")
        for name in (*EDITABLE_COLUMNS, "last_change_id", "deleted")
    }
    return (
        orders.join(latest_changes, "order_id", "left")
        .withColumns(updated_cols)
        .drop("edit")
    )


def get_corrected_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` and drop deleted orders."""
    return apply_changes(orders, changes).filter("NOT deleted").drop("deleted")


def diff_store_days(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff stored and recomputed store-days; `repair` is insert, update, delete or null (no change).

    Returns the recomputed measures alongside `old_order_count`. Other columns of `recomputed` keep
    their stored values where a stored row exists, so a repair does not rename a store.
    """
    key_cols = list(STORE_DAY_KEY)
    measure_cols = list(MEASURES)
    attribute_cols = [
        name for name in recomputed.columns if name not in key_cols + measure_cols
    ]

    def pack_into_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key_cols, struct(*measure_cols, *attribute_cols).alias(name))

    measures_match = " AND ".join(f"old.{name} <=> new.{name}" for name in measure_cols)
    repair_action = f"""
        CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
             WHEN NOT ({measures_match}) THEN 'update' END
    """
    return (
        pack_into_struct(stored, "old")
        .join(pack_into_struct(recomputed, "new"), key_cols, "full")
        .selectExpr(
            *key_cols,
            f"{repair_action} AS repair",
            *(f"new.{name}" for name in measure_cols),
            "old.order_count AS old_order_count",
            *(
                f"IF(old IS NULL, new.{name}, old.{name}) AS {name}"
                for name in attribute_cols
            ),
        )
    )
