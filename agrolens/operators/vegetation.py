"""NDVI and cloud-cover series per farm, from the scene catalogue and pixels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.geo import AREA_RADIUS_M, tile_xy
from agrolens.functions.time import format_day, in_periods, month_text
from agrolens.functions.vegetation import normalized_difference
from agrolens.operators.common import cap_per_group, partitions_for
from agrolens.operators.sites import farm_areas
from agrolens.operators.spatial import PIXELS_PER_TASK, clip_pixels, distinct_pixels, scene_farm_matches

# Yearly scene periods of the NDVI series: half-open, so 31 December is out.
NDVI_PERIODS = [("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-12-31")]
# Period of the cloud-cover series.
CLOUD_PERIODS = [("2024-01-01", "2024-12-31")]
# Scenes kept per farm and year.
NDVI_CAP = 500
CLOUD_CAP = 300
# Deepest zoom of the map tiles; a tile is then about 2 km wide.
MAX_ZOOM = 14

SCENE_ORDER = ["acquired_at", "scene_id"]


def matched_scenes(scenes: DataFrame, sites: DataFrame, periods=None, cap: int | None = None,
                   radius_m: float = AREA_RADIUS_M) -> DataFrame:
    """Scenes meeting each farm's area, optionally within periods and capped.

    Dates are filtered on the bare `acquired_at` column so the filter reaches
    the Parquet scan. The cap keeps the earliest scenes per farm and UTC year
    and is applied before any pixel is touched.
    """
    if periods:
        scenes = scenes.where(in_periods("acquired_at", periods))
    cols = ["scene_id", "acquired_at", "min_lat", "max_lat", "min_lon", "max_lon", "cloud_cover"]
    m = scene_farm_matches(scenes.select(*cols), farm_areas(sites, radius_m), radius_m)
    m = m.withColumn("year", F.year("acquired_at"))
    return cap_per_group(m, ["city", "year"], SCENE_ORDER, cap)


def distinct_clipped(clipped: DataFrame) -> DataFrame:
    """Distinct pixel rows per farm and scene, with their NDVI (NULL when not valid)."""
    d = clipped.dropDuplicates(["city", "scene_id", "_salt", "lat", "lon", "b4", "b8"])
    return d.withColumn("ndvi", normalized_difference("b8", "b4"))


def zonal_stats(clipped: DataFrame, max_pixels: int | None = None, repeats: bool = True) -> DataFrame:
    """Per farm and scene: area pixels, valid pixels and min, max, mean NDVI.

    Pixel rows are made distinct first, unless `repeats` is false because
    they were before clipping (see `distinct_pixels`); the per-scene aggregate is combined
    map-side, so a scene with a huge pixel count sends only partial sums. With
    `max_pixels`, a reduction over more pixels than that fails the job.
    """
    d = distinct_clipped(clipped) if repeats else clipped.withColumn("ndvi", normalized_difference("b8", "b4"))
    g = d.groupBy("city", "scene_id").agg(
        F.count("*").alias("area_pixels"),
        F.count("ndvi").alias("valid_pixels"),
        F.min("ndvi").alias("ndvi_min"),
        F.max("ndvi").alias("ndvi_max"),
        F.avg("ndvi").alias("ndvi_mean"),
    )
    if max_pixels is None:
        return g
    too_many = F.concat(F.lit("zonal reduction exceeds max_pixels: "), F.col("area_pixels").cast("string"))
    return g.where(F.when(F.col("area_pixels") > max_pixels, F.raise_error(too_many)).otherwise(F.lit(True)))


def ndvi_scene_series(scenes: DataFrame, pixels: DataFrame, sites: DataFrame, periods=NDVI_PERIODS,
                      cap: int | None = NDVI_CAP, radius_m: float = AREA_RADIUS_M,
                      rows_per_task: int = PIXELS_PER_TASK, keep=(), where: Column | None = None,
                      only: DataFrame | None = None) -> DataFrame:
    """Mean per-pixel NDVI of each kept scene per farm.

    Columns: city, scene_id, date ('yyyy-MM-dd' UTC), ndvi_mean (NULL when no
    valid pixel), pixel_count (valid distinct pixels), then any scene columns
    named in `keep` (for example cloud_cover), carried from the matched
    scenes so callers need not join the catalogue again. `where`, a condition
    on the matched scenes, drops scenes after the cap and before any pixel
    is read; a scene's value does not depend on other scenes, so the rows
    left are those of the full series. `only`, a table of city and year, does
    the same for all other city-years.
    """
    kept = matched_scenes(scenes, sites, periods, cap, radius_m)
    if where is not None:
        kept = kept.where(where)
    if only is not None:
        kept = kept.join(only, ["city", "year"], "left_semi")
    clipped = clip_pixels(pixels, kept, radius_m, rows_per_task, reduce=distinct_pixels,
                          partitions=partitions_for(pixels, rows_per_task))
    stats = zonal_stats(clipped, repeats=False)
    out = kept.join(stats, ["city", "scene_id"], "left")
    return out.select(
        "city", "scene_id", format_day("acquired_at").alias("date"), "ndvi_mean",
        F.coalesce(F.col("valid_pixels"), F.lit(0)).cast("bigint").alias("pixel_count"), *keep,
    )


def cloud_cover_series(scenes: DataFrame, sites: DataFrame, periods=CLOUD_PERIODS,
                       cap: int | None = CLOUD_CAP, radius_m: float = AREA_RADIUS_M) -> DataFrame:
    """Cloud cover of each kept scene per farm: city, scene_id, date, cloud_cover."""
    kept = matched_scenes(scenes, sites, periods, cap, radius_m)
    return kept.select("city", "scene_id", format_day("acquired_at").alias("date"), "cloud_cover")


def valid_pixel_ndvi(scenes: DataFrame, pixels: DataFrame, sites: DataFrame, periods=NDVI_PERIODS,
                     cap: int | None = NDVI_CAP, radius_m: float = AREA_RADIUS_M,
                     rows_per_task: int = PIXELS_PER_TASK) -> DataFrame:
    """Every valid distinct pixel of every kept scene, with city, year and its NDVI."""
    kept = matched_scenes(scenes, sites, periods, cap, radius_m)
    d = clip_pixels(pixels, kept, radius_m, rows_per_task, keep=["year"], reduce=distinct_pixels,
                    partitions=partitions_for(pixels, rows_per_task))
    return d.withColumn("ndvi", normalized_difference("b8", "b4")).where(F.col("ndvi").isNotNull()).select("city", "year", "scene_id", "ndvi")


def ndvi_tiles(scenes: DataFrame, pixels: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Monthly NDVI per Web Mercator tile at every zoom from 0 to `max_zoom`: month, zoom, x, y, pixels, ndvi_mean.

    Pixels are reduced once, to the tiles of the deepest zoom per scene. All
    other levels are sums of these: a tile's index at a lower zoom is its own
    without the last bits. Pixel rows count once however often they repeat.
    """
    seen = pixels.select("scene_id", "lat", "lon", "b4", "b8", normalized_difference("b8", "b4").alias("ndvi")).where(F.col("ndvi").isNotNull()).distinct()
    tile = tile_xy("lat", "lon", max_zoom)
    deep = seen.groupBy("scene_id", tile["x"].alias("x"), tile["y"].alias("y")).agg(F.count("*").alias("pixels"), F.sum("ndvi").alias("total"))
    dated = deep.where("x is not null and y is not null").join(scenes.select("scene_id", month_text("acquired_at").alias("month")), "scene_id")
    deep = dated.groupBy("month", "x", "y").agg(F.sum("pixels").alias("pixels"), F.sum("total").alias("total"))
    levels = deep.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda c: F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(c)
    return levels.groupBy("month", "zoom", up("x"), up("y")).agg(F.sum("pixels").alias("pixels"), (F.sum("total") / F.sum("pixels")).alias("ndvi_mean"))
