"""Geospatial expressions using a spherical Earth model. Latitudes and longitudes are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, asinh, cos, floor, least, lit, radians, sin, tan

EARTH_RADIUS_M = 6_371_000

# The Web Mercator projection does not cover the poles.
MAP_LATITUDE_LIMIT = 85


def is_valid_coordinate(lat: Column, lon: Column, latitude_limit: float = 90) -> Column:
    """Return whether `abs(lat)` is at most `latitude_limit` and `abs(lon)` is at most 180."""
    return lat.between(-latitude_limit, latitude_limit) & lon.between(-180, 180)


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a coordinate to x, y and z in metres from a corner of the Earth's bounding cube.

    A grid over these axes has no discontinuity at the antimeridian and no polar distortion.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return {axis: (value + 1) * EARTH_RADIUS_M for axis, value in unit_vector.items()}


def chord_to_arc_metres(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return floor(asin(least(chord / diameter, lit(1.0))) * diameter + 0.5)


def tile_x(lon: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile column for a longitude; 180 degrees maps to the last column."""
    tiles_per_axis = F.pow(lit(2), zoom)
    return least(floor((lon + 180) / 360 * tiles_per_axis), tiles_per_axis - 1).cast(
        "int"
    )


def tile_y(lat: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile row for a latitude."""
    normalized_y = (1 - asinh(tan(radians(lat))) / math.pi) / 2
    return floor(normalized_y * F.pow(lit(2), zoom)).cast("int")
