"""Geometry on plain latitude and longitude columns.

Areas of interest are circles around a farm; scenes are latitude/longitude
boxes. Distances are great-circle (haversine) distances on a sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.8
# Default area radius around a farm, in metres.
AREA_RADIUS_M = 3000.0
# WGS 84 equatorial radius used by the Web Mercator projection, in metres.
MERCATOR_RADIUS_M = 6378137.0
# Web Mercator latitude limit in degrees.
MERCATOR_MAX_LAT = 85.0511


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat2)) * F.cos(
        F.radians(lat1)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def clamp(value, lo, hi) -> Column:
    return F.greatest(_col(lo), F.least(_col(hi), _col(value)))


def box_distance_m(lat, lon, min_lat, max_lat, min_lon, max_lon) -> Column:
    """Distance from a point to the nearest point of a latitude/longitude box."""
    near_lat = clamp(lat, min_lat, max_lat)
    near_lon = clamp(lon, min_lon, max_lon)
    return haversine_m(near_lat, near_lon, lat, lon)


def buffer_point(lat, lon, radius_m: float = AREA_RADIUS_M, margin_deg: float = 0.0) -> Column:
    """A circular area: centre, radius and the bounding box that holds it.

    The box spans +-r/R in latitude and +-asin(sin(r/R)/cos(lat)) in
    longitude; `margin_deg` widens it for candidate searches.
    """
    lat, lon = _col(lat), _col(lon)
    ang = radius_m / EARTH_RADIUS_M
    dlat = F.lit(math.degrees(ang) + margin_deg)
    ratio = F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(lat)))
    dlon = F.degrees(F.asin(ratio)) + F.lit(margin_deg)
    return F.struct(
        lat.alias("lat"),
        lon.alias("lon"),
        F.lit(float(radius_m)).alias("radius_m"),
        (lat - dlat).alias("min_lat"),
        (lat + dlat).alias("max_lat"),
        (lon - dlon).alias("min_lon"),
        (lon + dlon).alias("max_lon"),
    )


def grid_cells(min_lat, max_lat, min_lon, max_lon, cell_deg) -> Column:
    """Array of (cy, cx) grid cells of size `cell_deg` (a number or a column) that a box touches."""
    size = cell_deg if isinstance(cell_deg, Column) else F.lit(float(cell_deg))
    y0 = F.floor(_col(min_lat) / size)
    y1 = F.floor(_col(max_lat) / size)
    x0 = F.floor(_col(min_lon) / size)
    x1 = F.floor(_col(max_lon) / size)
    return F.flatten(
        F.transform(
            F.sequence(y0, y1),
            lambda cy: F.transform(F.sequence(x0, x1), lambda cx: F.struct(cy.alias("cy"), cx.alias("cx"))),
        )
    )


def grid_cell(lat, lon, cell_deg) -> Column:
    size = cell_deg if isinstance(cell_deg, Column) else F.lit(float(cell_deg))
    return F.struct(F.floor(_col(lat) / size).alias("cy"), F.floor(_col(lon) / size).alias("cx"))


def grid_cell_count(min_lat, max_lat, min_lon, max_lon, cell_deg: float) -> Column:
    """Number of grid cells of size `cell_deg` that a box touches."""
    rows = F.floor(_col(max_lat) / cell_deg) - F.floor(_col(min_lat) / cell_deg) + 1
    cols = F.floor(_col(max_lon) / cell_deg) - F.floor(_col(min_lon) / cell_deg) + 1
    return F.abs(rows) * F.abs(cols)


def tile_xy(lat, lon, zoom: int) -> Column:
    """Web Mercator tile indices (x, y) of a point; NULL outside the map."""
    lat, lon = _col(lat), _col(lon)
    n = float(2**zoom)
    inside = (lon >= -180) & (lon < 180) & (F.abs(lat) <= MERCATOR_MAX_LAT)
    x = F.floor((lon + 180) / 360 * n)
    y = F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * n)
    return F.struct(F.when(inside, x).cast("bigint").alias("x"), F.when(inside, y).cast("bigint").alias("y"))


def tile_box(x, y, zoom: int) -> Column:
    """The Web Mercator box in metres of tile (x, y)."""
    x, y = _col(x), _col(y)
    world = 2 * math.pi * MERCATOR_RADIUS_M
    t = world / float(2**zoom)
    min_x = x * t - world / 2
    max_y = world / 2 - y * t
    return F.struct(
        min_x.alias("min_x"), (max_y - t).alias("min_y"), (min_x + t).alias("max_x"), max_y.alias("max_y")
    )
