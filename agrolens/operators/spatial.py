"""Matching scenes to farm areas, and clipping pixels to the areas.

Spark has no spatial index, and a theta join of scenes against farms would
compare every pair. Both sides are instead cut into fixed grid cells and
joined on the cell, an equi-join Spark can hash-partition; the exact
distance test runs only on the few candidates of a cell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.geo import (
    AREA_RADIUS_M,
    box_distance_m,
    grid_cell,
    grid_cell_count,
    grid_cells,
    haversine_m,
)
from agrolens.operators.common import salted_join

# Grid cell size in degrees; scene chips and farm areas span a few km.
CELL_DEG = 0.1
# Scenes spanning more fine cells than this are matched on cells COARSE_FACTOR times larger.
MAX_FINE_CELLS = 64
COARSE_FACTOR = 100
# Pixels that one task makes distinct, sorts and clips: few, since each may be repeated for many farms.
PIXELS_PER_TASK = 250_000


def scene_farm_matches(scenes: DataFrame, areas: DataFrame, radius_m: float = AREA_RADIUS_M,
                       cell_deg: float = CELL_DEG) -> DataFrame:
    """Pairs of a scene and a farm whose area its footprint meets.

    A scene meets an area when the point of its box nearest the farm lies
    within `radius_m`. `areas` comes from `farm_areas`. Every scene column is
    kept, plus city, lat and lon of the farm.

    A pair whose boxes share several cells is emitted once: only in the cell
    that holds the lower-left corner of the boxes' intersection. A scene box
    spanning more than `MAX_FINE_CELLS` fine cells (a damaged footprint, say)
    is matched on a coarse grid instead, so no box explodes into millions of
    rows; farms are listed on both grids, and the join key carries the level.

    A cell holding very many scenes (a much-imaged estate) is a skewed join
    key. The join's output is always shuffled again downstream (the cap's
    window or a grouping), so Spark's adaptive skew-join handling splits it;
    when the farm side is small it is broadcast and nothing is shuffled.
    """
    coarse = cell_deg * COARSE_FACTOR
    fine_cells = grid_cell_count("min_lat", "max_lat", "min_lon", "max_lon", cell_deg)
    s = scenes.withColumn("_level", F.when(fine_cells <= MAX_FINE_CELLS, 0).otherwise(1))
    s = s.withColumn("_size", F.when(F.col("_level") == 0, F.lit(cell_deg)).otherwise(F.lit(coarse)))
    s = s.withColumn("_cell", F.explode(grid_cells("min_lat", "max_lat", "min_lon", "max_lon", F.col("_size"))))
    a = areas.withColumn("_level", F.explode(F.array(F.lit(0), F.lit(1))))
    a = a.withColumn("_asize", F.when(F.col("_level") == 0, F.lit(cell_deg)).otherwise(F.lit(coarse)))
    a = a.withColumn(
        "_cell", F.explode(grid_cells("a_min_lat", "a_max_lat", "a_min_lon", "a_max_lon", F.col("_asize")))
    ).drop("_asize")
    s = s.select("*", F.col("_cell.cy").alias("_cy"), F.col("_cell.cx").alias("_cx")).drop("_cell")
    a = a.select("*", F.col("_cell.cy").alias("_cy"), F.col("_cell.cx").alias("_cx")).drop("_cell")
    j = s.join(a, ["_level", "_cy", "_cx"])
    corner = grid_cell(F.greatest("min_lat", "a_min_lat"), F.greatest("min_lon", "a_min_lon"), F.col("_size"))
    j = j.where((corner["cy"] == F.col("_cy")) & (corner["cx"] == F.col("_cx")))
    j = j.where(box_distance_m("lat", "lon", "min_lat", "max_lat", "min_lon", "max_lon") <= radius_m)
    return j.drop("_level", "_size", "_cy", "_cx", "a_min_lat", "a_max_lat", "a_min_lon", "a_max_lon")


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """Each pixel row of a scene once."""
    return pixels.dropDuplicates(["scene_id", "_salt", "lat", "lon", "b4", "b8"])


def clip_pixels(pixels: DataFrame, matches: DataFrame, radius_m: float = AREA_RADIUS_M,
                rows_per_task: int = PIXELS_PER_TASK, hot: DataFrame | None = None, keep=(),
                reduce: Callable[[DataFrame], DataFrame] | None = None, partitions: int | None = None) -> DataFrame:
    """Pixels of matched scenes whose centre lies in the farm's area.

    `matches` holds city, scene_id, lat and lon of the farm. One scene can
    hold a large share of all pixels, so scenes with more than
    `rows_per_task` pixels are split by pixel position into parts and their
    match rows repeated per part (see `salted_join`); `hot` may pass a
    precomputed `hot_key_parts(pixels, ["scene_id"])`. Pixels, the largest
    table, always stay on the shuffle side. The output keeps `_salt` (a
    function of the pixel's position), so per-pixel grouping right after the
    join needs no further shuffle. Columns of `matches` named in `keep` are
    carried along. `reduce` makes the pixels fewer before the join, for example
    `distinct_pixels`: where many farms lie close together, each pixel is
    repeated for all of them, and so would be the work on it. `partitions`
    bounds the pixels of one task (see `salted_join`).
    """
    m = matches.select("city", "scene_id", F.col("lat").alias("_flat"), F.col("lon").alias("_flon"), *keep)
    j = salted_join(pixels, m, "scene_id", rows_per_task=rows_per_task, salt_source=["lat", "lon"],
                    keep_big_unbroadcast=True, hot=hot, reduce=reduce, partitions=partitions)
    dlat = radius_m / 6371008.8 * 57.29577951308232 + 1e-6
    j = j.where(F.abs(F.col("lat") - F.col("_flat")) <= dlat)
    j = j.where(haversine_m("lat", "lon", "_flat", "_flon") <= radius_m)
    return j.drop("_flat", "_flon")
