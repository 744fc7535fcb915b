"""Geospatial distance and grid functions. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    ln,
    nanvl,
    radians,
    sin,
    sqrt,
    tan,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Return the haversine distance between two points in km."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lng_term = F.pow(sin(radians(other_lng - lng) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lng_term
    # For antipodal points, floating-point error can push the value just outside the domain of asin.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return the square grid indices ``cell_y`` and ``cell_x`` of an accident's start point."""
    return (
        floor(col("start_lat") * cells_per_degree).alias("cell_y"),
        floor(col("start_lng") * cells_per_degree).alias("cell_x"),
    )


def web_tile(zoom: int) -> tuple[Column, Column]:
    """Return the Web Mercator ``tile_x`` and ``tile_y`` of an accident's start point."""
    tiles_per_axis = 2**zoom
    lat = radians("start_lat")
    x = floor(tiles_per_axis * (col("start_lng") + 180) / 360)
    y = floor(tiles_per_axis * (1 - ln(tan(lat) + 1 / cos(lat)) / math.pi) / 2)
    return least(x, lit(tiles_per_axis - 1)).alias("tile_x"), y.alias("tile_y")
