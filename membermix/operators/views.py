"""Build the store view: one row per store for a date range, used by every dashboard panel.

A view is built from either the snapshot or a live query result, and the two differ by design. A
snapshot view uses `dashboard_mix_percent` and averages over days with data; a live view keeps the
exact mix and averages over calendar days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct

from membermix.dates import DayRange
from membermix.functions.calendar import count_calendar_days
from membermix.functions.money import dashboard_mix_percent, exact_sum, from_cents
from membermix.functions.numbers import null_to_zero
from membermix.functions.stores import store_type_label
from membermix.operators.live import build_live_stores
from membermix.operators.mix import roll_up
from membermix.operators.ranges import RANGE_COLUMNS, join_to_ranges, filter_days
from membermix.operators.ranking import position

_DETAIL_COLUMNS = ("st", "sn", "lat", "lon", "addr")


def build_snapshot_store_view(store_days: DataFrame, days: DayRange) -> DataFrame:
    """Aggregate compact store-days over one date range; see `roll_up_stores`."""
    filtered = filter_days(store_days, days, "d")
    observed_day_count = filtered.agg(count_distinct("d")).scalar()
    return roll_up_stores(filtered.withColumn("day_count", observed_day_count))


def build_snapshot_store_views(store_days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build a snapshot store view for each distinct `date_from` and `date_to` in `ranges`.

    `store_days` must come from an export: one row per day and store, with amounts in whole cents.
    Only the measures are replicated per range; names and coordinates are joined back after
    aggregation, from each store's first day in the range.
    """
    amounts = store_days.filter("sc <> ''").selectExpr(
        "d", "sc", "bigint(rint(ta * 100)) AS ta", "bigint(rint(ma * 100)) AS ma", "oc"
    )
    totals = (
        join_to_ranges(amounts, ranges, "d")
        .groupBy(*RANGE_COLUMNS, "day_count", "sc")
        .agg(
            from_cents(null_to_zero(F.sum("ta")), "double").alias("ta"),
            from_cents(null_to_zero(F.sum("ma")), "double").alias("ma"),
            null_to_zero(F.sum("oc")).alias("oc"),
            F.min("d").alias("d"),
        )
    )
    stores = totals.join(store_days.select("d", "sc", *_DETAIL_COLUMNS), ["d", "sc"])
    return _format_store_view(
        stores.withColumn("mr", dashboard_mix_percent(col("ma"), col("ta"))),
        *RANGE_COLUMNS,
    )


def build_live_store_view(live_rows: DataFrame, days: DayRange) -> DataFrame:
    """Build the store view from the live query result for `days`."""
    return _format_store_view(live_rows.withColumn("day_count", lit(days.day_count)))


def build_live_store_views(
    store_days: DataFrame, stores: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Build a live store view for each distinct range in `ranges` from store-day totals."""
    totals = roll_up(join_to_ranges(store_days, ranges), *RANGE_COLUMNS, "shop_code")
    day_count = count_calendar_days(col("date_from"), col("date_to"))
    live_rows = build_live_stores(totals, stores, *RANGE_COLUMNS).withColumn(
        "day_count", day_count
    )
    return _format_store_view(live_rows, *RANGE_COLUMNS)


def roll_up_stores(store_days: DataFrame, *keys: str, first_by: str = "d") -> DataFrame:
    """Build a store view per `keys` from compact store-days that include their range's `day_count`.

    Name, type, coordinates and address come from the store's row with the lowest `first_by`, even
    if they are null, so a store renamed within the range appears under its earlier name.
    """
    stores = (
        store_days.filter("sc <> ''")
        .groupBy(*keys, "day_count", "sc")
        .agg(
            exact_sum(col("ta")).alias("ta"),
            exact_sum(col("ma")).alias("ma"),
            null_to_zero(F.sum("oc")).alias("oc"),
            min_by(struct(*_DETAIL_COLUMNS), first_by).alias("earliest"),
        )
    )
    mix = dashboard_mix_percent(col("ma"), col("ta"))
    return _format_store_view(stores.select("*", "earliest.*", mix.alias("mr")), *keys)


def rank_by_mix(view: DataFrame) -> DataFrame:
    """Add `row_pos`, each store's row number within a single view, ordered by ascending mix."""
    other_columns = [name for name in view.columns if name != "store_id"]
    return view.select("store_id", position([], ["mix", "store_id"]), *other_columns)


def _format_store_view(stores: DataFrame, *keys: str) -> DataFrame:
    # Hardware and the mix per sign-in channel are dashboard placeholders with no source table.
    return stores.withColumn("label", store_type_label(col("st"))).selectExpr(
        *keys,
        "sc AS store_id",
        "coalesce(nullif(addr, ''), sn, '') AS address",
        "label AS store_type",
        "'' AS hardware",
        "coalesce(sn, '') AS shop_name",
        "oc AS tc",
        "lat",
        "lon AS lng",
        "mr AS mix",
        "oc / day_count AS tc_daily",
        "ta AS amt",
        "ta / day_count AS amt_daily",
        "CAST(NULL AS double) AS phone_mix",
        "CAST(NULL AS double) AS qr_mix",
        "CAST(NULL AS double) AS coupon_mix",
    )
