"""Consolidate the three store dimension tables into one row per store.

The tables hold one or two rows per store, so Spark broadcasts them automatically and falls back to
a shuffle join if they exceed its threshold. Reports join them after aggregation where possible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, format_string, raise_error, when

from membermix.functions.text import null_to_empty
from membermix.operators.skew import broadcast_if_small

# Location table columns, aliased to match the warehouse schema.
_LOCATION_STRUCT = """
    struct(area, addr1, addr2, addr3, phone, openingtime AS opening_time, lon, lat,
           isenable AS is_enable, isdelivery AS is_delivery, sms_addr)
"""


def get_latest_locations(shops_area: DataFrame) -> DataFrame:
    """Return each store's latest location record, with its record count as `area_rows`."""
    return (
        shops_area.filter("shopcode IS NOT NULL")
        .groupBy(col("shopcode").alias("shop_code"))
        .agg(
            expr(f"max_by({_LOCATION_STRUCT}, row_id) AS latest"),
            expr("count(*) AS area_rows"),
        )
        .select("shop_code", "latest.*", "area_rows")
    )


def get_store_types(shop_config: DataFrame) -> DataFrame:
    """Return each store's type code as a string."""
    return shop_config.selectExpr("shop_code", "CAST(digital AS string) AS store_type")


def build_store_directory(
    shop: DataFrame, shop_config: DataFrame, shops_area: DataFrame
) -> DataFrame:
    """Return the type, name and latest location of every store in any table; null where missing.

    A duplicate store code in `shop` or `shop_config` is ambiguous, so it fails the job that reads
    the directory, with an error message naming the table and the code.
    """
    names = shop.selectExpr("shop_code", "shop_name", "true AS in_shop")
    types = get_store_types(shop_config).selectExpr("*", "true AS in_shop_config")
    locations = shops_area.selectExpr(
        "shopcode AS shop_code", "row_id", f"{_LOCATION_STRUCT} AS site"
    )
    combined = names.unionByName(types, allowMissingColumns=True).unionByName(
        locations, allowMissingColumns=True
    )
    return (
        combined.filter("shop_code IS NOT NULL")
        .groupBy("shop_code")
        .agg(
            expr("max(store_type) AS store_type"),
            expr("max(shop_name) AS shop_name"),
            expr("max_by(site, row_id) AS site"),
            (_assert_unique_code("shop") & _assert_unique_code("shop_config")).alias(
                "sound"
            ),
        )
        .filter("sound")
        .select("shop_code", "store_type", "shop_name", "site.*")
    )


def with_store_details(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join `stores` on `shop_code`. Unmatched rows get null store columns."""
    return df.join(stores, "shop_code", "left")


def with_area(df: DataFrame, shops_area: DataFrame) -> DataFrame:
    """Add each store's sales `area`, defaulting to an empty string."""
    areas = broadcast_if_small(
        get_latest_locations(shops_area).select("shop_code", "area")
    )
    return with_store_details(df, areas).withColumn("area", null_to_empty("area"))


def with_store_type(df: DataFrame, shop_config: DataFrame) -> DataFrame:
    """Add each store's `store_type` code, defaulting to an empty string."""
    joined = with_store_details(df, get_store_types(shop_config))
    return joined.withColumn("store_type", null_to_empty("store_type"))


def _assert_unique_code(table: str) -> Column:
    message = format_string(
        f"table {table} lists store code '%s' more than once", "shop_code"
    )
    return when(count(f"in_{table}") > 1, raise_error(message)).otherwise(True)
