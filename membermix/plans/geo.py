"""Geospatial store reports based on live metrics for a date range."""

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import DayRange
from membermix.operators import geo
from membermix.operators.live import enrich_store_totals
from membermix.operators.mix import aggregate_totals
from membermix.plans.period import FIRST_DAY, LAST_DAY, DateLike
from membermix.runtime import checkpoint_eagerly
from membermix.sources.source import FileSource


def map_tile_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Aggregate sales and mix by map tile at each zoom level, from country to district."""
    return geo.aggregate_by_tile(
        _load_mappable_stores(spark, data_dir, date_from, date_to)
    )


def nearest_store_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    neighbours: int = 5,
) -> DataFrame:
    """Compare each store's mix with that of its nearest neighbours."""
    stores = checkpoint_eagerly(
        _load_mappable_stores(spark, data_dir, date_from, date_to)
    )
    return geo.benchmark_against_neighbours(stores, neighbours)


def store_trade_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    link_metres: int = 2000,
) -> DataFrame:
    """Each store's trade zone, formed by chains of nearby stores, with the zone's sales and mix."""
    stores = checkpoint_eagerly(
        _load_mappable_stores(spark, data_dir, date_from, date_to)
    )
    return geo.assign_trade_zones(stores, link_metres)


def _load_mappable_stores(
    spark: SparkSession, data_dir: str, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    source = FileSource(spark, data_dir)
    totals = aggregate_totals(
        source.sales(DayRange.through(date_from, date_to)), "shop_code"
    )
    return geo.filter_mappable_stores(enrich_store_totals(totals, source.stores()))
