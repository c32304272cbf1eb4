"""Geospatial store analysis: map tiles, nearest neighbours and trade zones.

Spatial joins are equi-joins on grid cells, never cross joins. Cells are cubes in Earth-centred
Cartesian coordinates, where chord distance gives the same ordering as great-circle distance.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    sqrt,
    struct,
)

from membermix.functions import geo
from membermix.functions.money import MONEY
from membermix.functions.numbers import clamp, null_to_zero
from membermix.operators.components import assign_components
from membermix.operators.mix import sales_amount, sales_mix, rollup_aggs

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]

# Nested grids have cells of 2**level metres. The coarsest holds the whole Earth in one cell.
_FINEST_LEVEL = 2
_COARSEST_LEVEL = 24


def filter_mappable_stores(store_totals: DataFrame) -> DataFrame:
    """Keep stores with coordinates within the map bounds, adding `mix` and Cartesian coordinates.

    `store_totals` must contain each store's totals and details.
    """
    lat, lon = col("lat"), col("lon")
    return store_totals.filter(
        geo.is_valid_coordinate(lat, lon, geo.MAP_LATITUDE_LIMIT)
    ).select(
        "shop_code",
        "lat",
        "lon",
        "order_count",
        null_to_zero("cents").alias("cents"),
        null_to_zero("member_cents").alias("member_cents"),
        null_to_zero(sales_mix()).cast(MONEY).alias("mix"),
        *(value.alias(axis) for axis, value in geo.to_cartesian(lat, lon).items()),
    )


def aggregate_by_tile(
    stores: DataFrame, min_zoom: int = 8, max_zoom: int = 13
) -> DataFrame:
    """Aggregate stores, orders, sales, mix and heatmap weight per map tile at each zoom level."""
    zoom = col("zoom")
    return (
        stores.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            geo.tile_x(col("lon"), zoom).alias("tile_x"),
            geo.tile_y(col("lat"), zoom).alias("tile_y"),
        )
        .agg(
            expr("count(*) AS store_count"),
            expr("double(sum(mix) / 100) AS heat"),
            *rollup_aggs(),
        )
        .select(
            "zoom",
            "tile_x",
            "tile_y",
            "store_count",
            "order_count",
            sales_amount(),
            expr("try_divide(100D * member_cents, cents) AS mix"),
            "heat",
        )
    )


def find_nearest_stores(stores: DataFrame, k: int = 5) -> DataFrame:
    """Return each store's exact `k` nearest neighbours as `other`, with the distance in `metres`.

    Ties in whole metres are broken by the lower store code. Any cell containing a store and `k`
    others bounds that store's search radius, and the search uses the grid level whose cells are
    about that wide. The radius is therefore small in dense areas and large for isolated stores.
    """
    # Among co-located stores, only the first k + 1 by code can be any store's nearest neighbours.
    colocated_rank = row_number().over(Window.partitionBy(*_AXES).orderBy("shop_code"))
    eligible_stores = (
        stores.withColumn("turn", colocated_rank)
        .filter(col("turn") <= k + 1)
        .drop("turn")
    )
    grid_index = _explode_grid_levels(eligible_stores).select(
        "level", *_CELL_COLUMNS, struct(*stores.columns).alias("other")
    )
    level = clamp(ceil(log2("reach")), _FINEST_LEVEL, _COARSEST_LEVEL).cast("int")
    query_points = _compute_search_radii(stores, k).withColumn("level", level)
    candidates = (
        _explode_neighbour_cells(query_points, col("reach"), expr("pow(2, level)"))
        .join(grid_index, ["level", *_CELL_COLUMNS])
        .filter(
            expr("shop_code <> other.shop_code") & (_chord_distance() <= col("reach"))
        )
        .select(
            "shop_code",
            "other",
            geo.chord_to_arc_metres(_chord_distance()).alias("metres"),
        )
    )
    distance_window = Window.partitionBy("shop_code").orderBy(
        "metres", "other.shop_code"
    )
    ranked = candidates.withColumn("place", row_number().over(distance_window))
    return ranked.filter(col("place") <= k)


def benchmark_against_neighbours(stores: DataFrame, k: int = 5) -> DataFrame:
    """Compare each store's mix with the pooled mix of its `k` nearest neighbours."""
    neighbour_totals = (
        find_nearest_stores(stores, k)
        .groupBy("shop_code")
        .agg(
            expr("min_by(other.shop_code, place) AS nearest_code"),
            expr("max(metres) AS farthest_m"),
            expr("sum(other.cents) AS near_cents"),
            expr("sum(other.member_cents) AS near_member_cents"),
        )
    )
    return (
        stores.join(neighbour_totals, "shop_code", "left")
        .withColumn("neighbour_mix", sales_mix("near_"))
        .select(
            "shop_code",
            "mix",
            "nearest_code",
            "farthest_m",
            "neighbour_mix",
            expr("mix - neighbour_mix").cast(MONEY).alias("mix_gap"),
        )
    )


def assign_trade_zones(stores: DataFrame, link_metres: int = 2000) -> DataFrame:
    """Cluster stores into zones: connected components of stores at most `link_metres` apart.

    Cells are small enough that all stores in one are linked, so the graph's nodes are cells. A
    semi-join checks whether any store in a nearby cell is in range, without producing store pairs.
    """
    cell_size = lit(max(link_metres, 0.25) / math.sqrt(3))
    cell_id = concat_ws(":", *_CELL_COLUMNS)
    store_cells = (
        _with_grid_cell(stores, cell_size)
        .withColumn("cell", cell_id)
        .drop(*_CELL_COLUMNS)
    )
    candidate_edges = (
        _explode_neighbour_cells(store_cells, lit(link_metres + 1), cell_size)
        .select(col("cell").alias("a"), cell_id.alias("b"), *_AXES)
        .filter("a < b")
    )
    locations = store_cells.selectExpr("struct(cell, x, y, z) AS other").distinct()
    in_range = expr("b = other.cell") & (
        geo.chord_to_arc_metres(_chord_distance()) <= link_metres
    )
    clustered = assign_components(
        store_cells,
        "cell",
        candidate_edges.distinct().join(locations, in_range, "left_semi"),
    )
    zones = clustered.groupBy("component").agg(
        F.min("shop_code").alias("zone_code"),
        count("*").alias("zone_stores"),
        *rollup_aggs(),
    )
    return (
        clustered.select("shop_code", "component")
        .join(zones, "component")
        .select(
            "shop_code",
            "zone_code",
            "zone_stores",
            sales_amount().alias("zone_sales"),
            sales_mix().alias("zone_mix"),
        )
    )


def _compute_search_radii(stores: DataFrame, k: int) -> DataFrame:
    """Return each store's position and a radius (`reach`) that contains its `k` nearest neighbours."""
    store_cells = _explode_grid_levels(stores)
    bounding_boxes = (
        store_cells.groupBy("level", *_CELL_COLUMNS)
        .agg(
            count("*").alias("held"),
            *(
                expr(f"{agg}({axis}) AS {agg}_{axis}")
                for axis in _AXES
                for agg in ("min", "max")
            ),
        )
        .filter(f"held > {k} OR level = {_COARSEST_LEVEL}")
    )
    max_squared_distance = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    # Add one metre to include stores that tie only after their distances are rounded.
    return (
        store_cells.join(bounding_boxes, ["level", *_CELL_COLUMNS])
        .groupBy("shop_code", *_AXES)
        .agg(expr(f"min(sqrt({max_squared_distance})) + 1 AS reach"))
    )


def _explode_grid_levels(stores: DataFrame) -> DataFrame:
    levels = f"explode(sequence({_FINEST_LEVEL}, {_COARSEST_LEVEL})) AS level"
    return _with_grid_cell(stores.selectExpr("*", levels), expr("pow(2, level)"))


def _with_grid_cell(points: DataFrame, cell_size: Column) -> DataFrame:
    return points.withColumns(
        {f"cell_{axis}": floor(col(axis) / cell_size) for axis in _AXES}
    )


def _explode_neighbour_cells(
    points: DataFrame, radius: Column, cell_size: Column
) -> DataFrame:
    for axis in _AXES:
        low, high = (floor((col(axis) + sign * radius) / cell_size) for sign in (-1, 1))
        points = points.withColumn(f"cell_{axis}", explode(sequence(low, high)))
    return points


def _chord_distance() -> Column:
    return sqrt(expr(" + ".join(f"pow({axis} - other.{axis}, 2)" for axis in _AXES)))
