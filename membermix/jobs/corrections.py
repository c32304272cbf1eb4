"""Apply the order change log to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from membermix.config import utc_now
from membermix.dates import DayRanges
from membermix.functions.calendar import business_date
from membermix.operators.changes import (
    apply_changes,
    diff_store_days,
    get_corrected_orders,
)
from membermix.operators.mix import (
    overall_daily,
    store_daily,
    aggregate_store_day_totals,
    store_daily_to_totals,
)
from membermix.operators.orders import extract_sales, make_order_id_filter
from membermix.operators.ranges import collect_day_ranges, filter_days
from membermix.operators.skew import salted_join
from membermix.runtime import materialize_to_parquet
from membermix.sources import schemas
from membermix.sources.source import Source
from membermix.sources.table import TOMBSTONE_COLUMN, Table
from membermix.sources.warehouse import Warehouse

MERGED_ORDERS_SCHEMA = {
    **schemas.POS_ORDERS,
    "last_change_id": "bigint",
    "deleted": "boolean",
}


class MergedOrders:
    """A stored orders table with changes applied, plus a table of unmatched changes."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = Table(spark, f"{base_dir}/orders", MERGED_ORDERS_SCHEMA)
        self.unmatched = Table(
            spark,
            f"{base_dir}/unmatched_changes",
            schemas.ORDER_CHANGES,
            key=("change_id",),
        )

    def merge(self, changes_df: DataFrame, orders_df: DataFrame | None = None) -> None:
        """Apply `changes_df` to `orders_df`, which defaults to the stored orders. Idempotent."""
        self.table.replace(
            apply_changes(
                self.table.read() if orders_df is None else orders_df, changes_df
            )
        )
        # Every matched order now has a last_change_id, so the join can skip the unchanged majority.
        changed_orders_df = self.table.read().filter("last_change_id IS NOT NULL")
        unmatched_df = salted_join(
            changes_df.distinct(),
            changed_orders_df,
            "order_id",
            "change_id",
            how="left_anti",
        )
        self.unmatched.write(unmatched_df)

    def read(self) -> DataFrame:
        """Return the orders that have not been deleted."""
        return self.table.read().filter("NOT deleted").drop("deleted")


def repair_daily_tables(
    source: Source,
    warehouse: Warehouse,
    stores_df: DataFrame,
    days: DayRanges | None = None,
) -> DataFrame:
    """Recompute the store-days with changed orders, then upsert and return those that differ.

    Unlike a sync, this also deletes store-days with no remaining sales. Other store-days are
    neither recomputed nor written. `stores_df` supplies the store details for inserted rows. The
    repair is limited to `days`, which defaults to the days the warehouse covers; later days are
    left to the next sync.
    """
    changes_df = source.table("order_changes")
    key_columns = list(schemas.STORE_DAY_KEY)
    if days is None:
        days = warehouse.covered_days(source.rules.today())
    changed_orders_df = make_order_id_filter(changes_df)(source.orders(days))
    biz_date = business_date(col("created_at"), source.rules)
    affected_keys_df = materialize_to_parquet(
        changed_orders_df.select(biz_date.alias("biz_date"), "shop_code")
        .dropna()
        .distinct()
    )
    affected_days = collect_day_ranges(affected_keys_df)

    source_orders_df = source.orders(affected_days).withColumn("biz_date", biz_date)
    corrected_orders_df = get_corrected_orders(
        source_orders_df.join(affected_keys_df, key_columns, "left_semi").drop(
            "biz_date"
        ),
        changes_df,
    )
    recomputed_df = store_daily(
        aggregate_store_day_totals(extract_sales(corrected_orders_df, source.rules)),
        stores_df,
    )
    existing_df = warehouse.store_daily.read(
        only=lambda df: filter_days(df, affected_days)
    )
    diff_df = diff_store_days(
        existing_df.join(affected_keys_df, key_columns, "left_semi"), recomputed_df
    )
    repairs_df = materialize_to_parquet(diff_df.filter("repair IS NOT NULL"))

    # Write the store-days last so that a retry after a partial failure finds the same differences.
    now = utc_now()
    is_deleted = col("order_count").isNull()
    unchanged_df = existing_df.join(repairs_df, "biz_date", "left_semi").join(
        repairs_df, key_columns, "left_anti"
    )
    overall_daily_df = overall_daily(
        store_daily_to_totals(unchanged_df).union(store_daily_to_totals(repairs_df))
    )
    warehouse.upsert_overall_days(
        overall_daily_df.withColumn(TOMBSTONE_COLUMN, is_deleted), now
    )
    warehouse.upsert_store_days(
        repairs_df.withColumn(TOMBSTONE_COLUMN, is_deleted), now
    )
    return repairs_df.select(
        *key_columns, "repair", *schemas.MEASURES, "old_order_count"
    )
