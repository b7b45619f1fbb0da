"""Exact nearest neighbours on the globe, by descending into ever smaller cells.

Places are points on the unit sphere in three dimensions, so there is no date
line and no pole to treat apart, and a smaller straight distance is a smaller
great-circle distance. Space is cut into cubes whose edges shrink by four from
level to level. Each query keeps the cubes that can still hold its nearest
place and goes on with the cubes inside them; at the last level it meets
single places. However far away or crowded the places are, a query keeps only
a few cubes per level.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.geo import haversine_m
from agrolens.session import shared_dir

# Edges of the cubes, in units of the Earth's radius: from an eighth of the space to about 3 km.
EDGES = [2.0 / 4**i for i in range(7)]
# Down to this edge the globe has so few cubes (about 20,000) that they can be broadcast whatever the data.
BROADCAST_EDGE = 2.0 / 4**3
# Distances this close are equal, in metres; and the same as a part of the radius, rounded up.
TIE_M, SLACK = 0.001, 1e-9


def on_sphere(lat: str, lon: str) -> list[Column]:
    """x, y and z of a place on the unit sphere."""
    up, around = F.radians(lat), F.radians(lon)
    return [(F.cos(up) * F.cos(around)).alias("x"), (F.cos(up) * F.sin(around)).alias("y"), F.sin(up).alias("z")]


def _cube(edge: float, *at: str) -> Column:
    return F.struct(*[F.floor(F.col(c) / edge).alias(axis) for c, axis in zip(at, "xyz")])


def _reach(cube: str, edge: float, farthest: bool) -> Column:
    """Straight distance from (x, y, z) to the nearest or farthest point of a cube."""
    total = F.lit(0.0)
    for axis in "xyz":
        low = F.col(f"{cube}.{axis}") * edge - F.col(axis)
        high = low + edge
        part = F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(low, -high, F.lit(0.0))
        total = total + part * part
    return F.sqrt(total)


def nearest_place(queries: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct (lat, lon) of `queries` the nearest (lat, lon) of `places`, however far.

    Returns lat, lon, near_lat, near_lon and distance_m. Places less than a
    millimetre farther than the nearest are tied with it; the lower latitude,
    then the lower longitude wins. Null coordinates take no part.
    """
    shared_dir(queries.sparkSession)
    asked = queries.select("lat", "lon").dropna().distinct().select("lat", "lon", *on_sphere("lat", "lon"))
    found = places.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")).dropna().distinct()
    found = found.select("near_lat", "near_lon", *[c.alias(f"near_{a}") for a, c in zip("xyz", on_sphere("near_lat", "near_lon"))]).checkpoint()
    query = Window.partitionBy("lat", "lon")
    # Every query starts with the eight cubes around the centre.
    corners = [F.struct(*[F.lit(at).cast("bigint").alias(axis) for at, axis in zip(corner, "xyz")]) for corner in product((-1, 0), repeat=3)]
    left = asked.withColumn("cube", F.explode(F.array(*corners)))
    near = ["near_x", "near_y", "near_z"]
    for outer, edge in zip(EDGES, EDGES[1:]):
        cubes = found.select(_cube(outer, *near).alias("cube"), _cube(edge, *near).alias("inner")).distinct()
        cubes = F.broadcast(cubes) if edge >= BROADCAST_EDGE else cubes
        left = left.join(cubes, "cube").drop("cube").withColumnRenamed("inner", "cube")
        # Some place lies in each cube, so none beyond the nearest cube's farthest point can be the nearest.
        left = left.withColumn("bound", F.min(_reach("cube", edge, True)).over(query)).where(_reach("cube", edge, False) <= F.col("bound") + SLACK).drop("bound")
    last = left.join(found.withColumn("cube", _cube(EDGES[-1], *near)), "cube").withColumn("distance_m", haversine_m("lat", "lon", "near_lat", "near_lon"))
    tied = last.withColumn("least", F.min("distance_m").over(query)).where(F.col("distance_m") < F.col("least") + TIE_M)
    return tied.groupBy("lat", "lon").agg(F.min(F.struct("near_lat", "near_lon", "distance_m")).alias("best")).select("lat", "lon", "best.*")
