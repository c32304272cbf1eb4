"""Dashboard panel tables, built from store views and the `keys` that identify each view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from membermix.functions import stores
from membermix.functions.money import MONEY
from membermix.functions.numbers import (
    amount_text,
    finite_or_default,
    is_finite,
    null_to_zero,
    percent_text,
)
from membermix.operators.mix import sales_amount, sales_mix, rollup_aggs
from membermix.operators.ranking import position


def compute_headline_metrics(view: DataFrame, *keys: str) -> DataFrame:
    """Compute the store count and the sales-weighted, max and min mix; all 0 if there are no stores.

    The weighted mix uses the rounded per-store mixes as displayed, so it can differ slightly from
    the chain's true mix. A row with a null `store_id` is a placeholder that keeps its group in the
    result.
    """
    mix = finite_or_default(col("mix"))
    amount = finite_or_default(col("amt")).cast(MONEY)
    weighted_mix = try_divide(
        F.sum(amount * mix.cast(MONEY)).cast("double"), F.sum(amount)
    )
    return view.groupBy(*keys).agg(
        count("store_id").alias("store_count"),
        null_to_zero(weighted_mix).alias("weighted_mix"),
        null_to_zero(F.max(mix)).alias("max_mix"),
        null_to_zero(F.min(mix)).alias("min_mix"),
    )


def filter_with_coordinates(view: DataFrame) -> DataFrame:
    """Keep stores with finite coordinates. Only the map needs this; counts and lists keep all stores."""
    return view.filter(is_finite(col("lat")) & is_finite(col("lng")))


def heat_points(view: DataFrame, *keys: str) -> DataFrame:
    """Return a heatmap point per store with coordinates, weighted by mix as an unclamped fraction."""
    return filter_with_coordinates(view).selectExpr(
        *keys, "store_id", "lat", "lng", "mix / 100 AS weight"
    )


def markers(
    view: DataFrame, *keys: str, scale: float = stores.SALES_PER_PIXEL
) -> DataFrame:
    """Return a marker per store with coordinates: band colour, radius by daily sales, and tooltip."""
    mix, amount = col("mix"), col("amt")
    return filter_with_coordinates(view).select(
        *keys,
        "store_id",
        "lat",
        "lng",
        "store_type",
        "hardware",
        "address",
        stores.band_color(stores.mix_band(mix)).alias("color"),
        stores.marker_radius(col("amt_daily"), amount, scale).alias("radius"),
        stores.bar_width(mix).alias("bar_width"),
        percent_text(mix).alias("mix_text"),
        amount_text(amount).alias("amount_text"),
    )


def build_store_list(view: DataFrame, *keys: str) -> DataFrame:
    """List all stores by store number, with type and mix text. Requires `date_from` and `date_to`."""
    return view.select(
        *keys,
        "store_id",
        position(keys, stores.store_id_sort_keys(col("store_id"))),
        "store_type",
        stores.format_date_range(col("date_from"), col("date_to")).alias("range_label"),
        percent_text(col("mix")).alias("mix_text"),
    )


def get_store_type_options(view: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct non-empty store types for the type filter, with their sort position."""
    labels = view.filter("store_type <> ''").select(*keys, "store_type").distinct()
    return labels.select("*", position(keys, ["store_type"]))


def locate_stores(
    requested_stores: DataFrame, view: DataFrame, *keys: str
) -> DataFrame:
    """List `requested_stores` by store number, with their coordinates from `view` where available."""
    coordinates = filter_with_coordinates(view).select(*keys, "store_id", "lat", "lng")
    joined = requested_stores.select(*keys, "store_id").join(
        coordinates, [*keys, "store_id"], "left"
    )
    row_pos = position(keys, stores.store_id_sort_keys(col("store_id")))
    return joined.select(*keys, "store_id", row_pos, "lat", "lng")


def build_band_legend(store_totals: DataFrame) -> DataFrame:
    """Return exactly one row per mix band, with its label, colour, store count, orders and sales."""
    banded_totals = store_totals.withColumn("band", stores.mix_band(sales_mix()))
    all_bands = store_totals.sparkSession.range(0, stores.BAND_COUNT, 1, 1).selectExpr(
        "CAST(id AS int) AS band"
    )
    return (
        banded_totals.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band")
        .agg(count("shop_code").alias("store_count"), *rollup_aggs())
        .select(
            "band",
            stores.band_label(col("band")).alias("label"),
            stores.band_color(col("band")).alias("color"),
            "store_count",
            null_to_zero("order_count").alias("order_count"),
            sales_amount(),
        )
    )
