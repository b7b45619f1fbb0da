"""NDVI and cloud-cover jobs over the scene catalogue, its pixels and the farm list.

Each job takes the folder holding the lake's tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.geo import AREA_RADIUS_M
from agrolens.functions.time import month_text
from agrolens.functions.vegetation import normalized_difference
from agrolens.operators import vegetation as veg
from agrolens.operators.common import partitions_for
from agrolens.operators.quantile_store import extend_quantiles, stored_quantiles
from agrolens.operators.sinks import (
    append_missing_units,
    path_exists,
    write_collection_documents,
    write_feature_collections,
    write_missing_units,
)
from agrolens.operators.sites import farm_areas
from agrolens.operators.spatial import PIXELS_PER_TASK, clip_pixels, distinct_pixels
from agrolens.operators.spatial import scene_farm_matches as match_scenes
from agrolens.session import ensure_utc, run_dir
from agrolens.sources.tables import read_table
from agrolens.streaming.jobs import pixels_of

# Cloud cover (percent) at or below which a scene counts as clear.
CLEAR_MAX_CLOUD = 20.0
# Late ingestion threshold for the catalogue report, in hours.
LATE_INGEST_H = 72


def _inputs(spark: SparkSession, data_dir: str):
    ensure_utc(spark)
    return (read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
            read_table(spark, data_dir, "farm_sites"))


def ndvi_scene_series(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      periods=veg.NDVI_PERIODS, cap: int | None = veg.NDVI_CAP) -> DataFrame:
    """Mean per-pixel NDVI of each kept scene per farm, exported as yearly feature collections.

    Stores the series as Parquet (`out_dir`/series), writes one
    feature-collection document per city and year under
    `out_dir`/collections from the stored rows, and returns the series.
    """
    scenes, pixels, sites = _inputs(spark, data_dir)
    series = veg.ndvi_scene_series(scenes, pixels, sites, periods, cap)
    out_dir = out_dir or run_dir(spark, "ndvi_scene_series")
    series.write.mode("overwrite").parquet(f"{out_dir}/series")
    stored = spark.read.parquet(f"{out_dir}/series")
    write_feature_collections(stored.withColumn("year", F.substring("date", 1, 4)), f"{out_dir}/collections",
                              ["city", "year"], ["city", "date", "ndvi_mean"], ["date", "scene_id"])
    return stored


def cloud_cover_series(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       periods=veg.CLOUD_PERIODS, cap: int | None = veg.CLOUD_CAP) -> DataFrame:
    """Cloud cover of each kept scene per farm, exported as yearly feature collections.

    Stores the series as Parquet (`out_dir`/series) and one document per city
    and year under `out_dir`/collections; returns the series.
    """
    scenes, _, sites = _inputs(spark, data_dir)
    series = veg.cloud_cover_series(scenes, sites, periods, cap)
    out_dir = out_dir or run_dir(spark, "cloud_cover_series")
    series.write.mode("overwrite").parquet(f"{out_dir}/series")
    stored = spark.read.parquet(f"{out_dir}/series")
    write_feature_collections(stored.withColumn("year", F.substring("date", 1, 4)), f"{out_dir}/collections",
                              ["city", "year"], ["city", "date", "cloud_cover"], ["date", "scene_id"])
    return stored


def scene_farm_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scene paired with every farm whose 3 km area its footprint meets."""
    scenes, _, sites = _inputs(spark, data_dir)
    m = scene_farm_matches_all(scenes, sites)
    return m.select("city", "scene_id", "acquired_at", "cloud_cover")


def scene_farm_matches_all(scenes: DataFrame, sites: DataFrame, radius_m: float = AREA_RADIUS_M) -> DataFrame:
    cols = ["scene_id", "acquired_at", "min_lat", "max_lat", "min_lon", "max_lon", "cloud_cover"]
    return match_scenes(scenes.select(*cols), farm_areas(sites, radius_m), radius_m)


def clipped_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of matched scenes inside the farm's circle; repeats kept, a pixel once per farm."""
    scenes, pixels, sites = _inputs(spark, data_dir)
    m = scene_farm_matches_all(scenes, sites)
    return clip_pixels(pixels, m).select("city", "scene_id", "lat", "lon", "b4", "b8")


def zonal_pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and matched scene: pixels in the area, valid pixels and their NDVI range and mean."""
    scenes, pixels, sites = _inputs(spark, data_dir)
    m = scene_farm_matches_all(scenes, sites)
    clipped = clip_pixels(pixels, m, reduce=distinct_pixels, partitions=partitions_for(pixels, PIXELS_PER_TASK))
    stats = veg.zonal_stats(clipped, repeats=False)
    out = m.select("city", "scene_id").join(stats, ["city", "scene_id"], "left")
    return out.select(
        "city", "scene_id",
        F.coalesce("area_pixels", F.lit(0)).cast("bigint").alias("area_pixels"),
        F.coalesce("valid_pixels", F.lit(0)).cast("bigint").alias("valid_pixels"),
        "ndvi_min", "ndvi_max", "ndvi_mean",
    )


def scene_match_counts(spark: SparkSession, data_dir: str, periods=veg.NDVI_PERIODS,
                       cap: int = veg.NDVI_CAP) -> DataFrame:
    """Per farm and year: scenes matched, scenes kept under the cap, first and last matched day."""
    scenes, _, sites = _inputs(spark, data_dir)
    m = veg.matched_scenes(scenes, sites, periods, cap=None)
    g = m.groupBy("city", "year").agg(
        F.count("*").alias("matched"), F.min("acquired_at").alias("_first"), F.max("acquired_at").alias("_last")
    )
    return g.select(
        "city", F.col("year").cast("int").alias("year"), "matched",
        F.least(F.col("matched"), F.lit(cap)).cast("bigint").alias("kept"),
        F.to_date("_first").alias("first_day"), F.to_date("_last").alias("last_day"),
    )


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    scenes, pixels, sites = _inputs(spark, data_dir)
    return veg.ndvi_scene_series(scenes, pixels, sites)


def cloud_filtered_ndvi(spark: SparkSession, data_dir: str, max_cloud: float = CLEAR_MAX_CLOUD) -> DataFrame:
    """NDVI scene values of nearly cloud-free scenes (cloud cover known and at most `max_cloud`).

    The cap applies to all matched scenes before this filter; the filter then
    runs before the pixel join, so pixels of cloudy scenes are never clipped.
    Cloud cover comes with the matched scenes; the catalogue is read once.
    """
    scenes, pixels, sites = _inputs(spark, data_dir)
    series = veg.ndvi_scene_series(scenes, pixels, sites, keep=("cloud_cover",),
                                   where=F.col("cloud_cover") <= max_cloud)
    return series.select("city", "scene_id", "date", "ndvi_mean", "cloud_cover")


def monthly_ndvi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and month: scenes, scenes with a value and the plain mean of scene NDVI."""
    s = _series(spark, data_dir)
    return s.groupBy("city", F.substring("date", 1, 7).alias("month")).agg(
        F.count("*").alias("scenes"), F.count("ndvi_mean").alias("scenes_with_value"),
        F.avg("ndvi_mean").alias("ndvi_mean"),
    )


def ndvi_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scene's NDVI against the farm's mean for the same calendar month over all years.

    The climatology is a small aggregate joined back, not a window over a
    whole farm.
    """
    s = _series(spark, data_dir).where(F.col("ndvi_mean").isNotNull())
    s = s.withColumn("_m", F.substring("date", 6, 2).cast("int"))
    clim = s.groupBy("city", "_m").agg(F.avg("ndvi_mean").alias("climatology"))
    out = s.join(clim, ["city", "_m"])
    return out.select("city", "scene_id", "date", "ndvi_mean", "climatology",
                      (F.col("ndvi_mean") - F.col("climatology")).alias("anomaly"))


def peak_ndvi_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and year, the scene with the highest NDVI (ties: earliest date, lowest scene_id)."""
    s = _series(spark, data_dir).where(F.col("ndvi_mean").isNotNull())
    s = s.withColumn("year", F.substring("date", 1, 4).cast("int"))
    rank = F.struct(F.col("ndvi_mean"), F.negative(F.unix_date(F.to_date("date"))).alias("d"),
                    F.negative(F.col("scene_id")).alias("s"))
    g = s.groupBy("city", "year").agg(
        F.max_by(F.struct("scene_id", "date", "ndvi_mean"), rank).alias("_peak"), F.count("*").alias("scenes")
    )
    return g.select("city", "year", F.col("_peak.scene_id").alias("scene_id"),
                    F.to_date("_peak.date").alias("peak_date"), F.col("_peak.ndvi_mean").alias("peak_ndvi"),
                    "scenes")


def ndvi_quantiles_city_year(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of per-pixel NDVI per farm and year.

    `percentile_approx` keeps a bounded sketch per group and merges sketches
    map-side; with `accuracy` 10000 the rank error is far below 1%.
    """
    scenes, pixels, sites = _inputs(spark, data_dir)
    px = veg.valid_pixel_ndvi(scenes, pixels, sites)
    g = px.groupBy("city", "year").agg(
        F.count("*").alias("pixels"),
        F.percentile_approx("ndvi", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("city", F.col("year").cast("int").alias("year"), "pixels", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def pixel_coverage_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pixel positions inside each farm's area over all matched scenes.

    HyperLogLog++ sketches are merged map-side, so no task holds a farm's set.
    """
    scenes, pixels, sites = _inputs(spark, data_dir)
    m = scene_farm_matches_all(scenes, sites)
    c = clip_pixels(pixels, m)
    return c.groupBy("city").agg(
        F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd).cast("bigint").alias("positions")
    )


def ndvi_collection_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The NDVI series as one feature collection per farm and year, written as JSON documents.

    The grouped collections are stored once as Parquet (`out_dir`/collections)
    and the JSON documents (`out_dir`/documents, one per city and year,
    replacing only those written) are rendered from the stored table.
    """
    s = _series(spark, data_dir).withColumn("year", F.substring("date", 1, 4).cast("int"))
    out_dir = out_dir or run_dir(spark, "ndvi_collection_documents")
    feat = F.struct("date", "scene_id", "city", "ndvi_mean")
    g = s.groupBy("city", "year").agg(F.sort_array(F.collect_list(feat)).alias("_f"))
    g.write.mode("overwrite").parquet(f"{out_dir}/collections")
    stored = spark.read.parquet(f"{out_dir}/collections")
    write_collection_documents(stored, "_f", f"{out_dir}/documents", ["city", "year"], ["city", "date", "ndvi_mean"])
    feats = F.transform("_f", lambda f: F.struct(f["date"].alias("date"), f["ndvi_mean"].alias("ndvi_mean")))
    return stored.select("city", "year", F.size("_f").alias("feature_count"), feats.alias("features"))


def monthly_cloud_by_city(spark: SparkSession, data_dir: str, clear_max: float = CLEAR_MAX_CLOUD) -> DataFrame:
    """Per farm and month of the capped cloud series: scenes, mean cloud cover, share of clear scenes."""
    scenes, _, sites = _inputs(spark, data_dir)
    s = veg.cloud_cover_series(scenes, sites)
    known = F.col("cloud_cover").isNotNull()
    return s.groupBy("city", F.substring("date", 1, 7).alias("month")).agg(
        F.count("*").alias("scenes"), F.avg("cloud_cover").alias("cloud_mean"),
        (F.count_if(known & (F.col("cloud_cover") <= clear_max)) / F.nullif(F.count_if(known), F.lit(0)))
        .alias("clear_share"),
    )


def late_scene_report(spark: SparkSession, data_dir: str, late_after_h: int = LATE_INGEST_H) -> DataFrame:
    """Per tile and month: scenes, scenes ingested more than `late_after_h` after acquisition, longest delay."""
    ensure_utc(spark)
    scenes = read_table(spark, data_dir, "scenes")
    delay_h = (F.unix_micros("ingested_at") - F.unix_micros("acquired_at")) / 3.6e9
    return scenes.groupBy("tile_code", F.date_format("acquired_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("scenes"),
        F.count_if((F.unix_micros("ingested_at") - F.unix_micros("acquired_at")) > late_after_h * 3_600_000_000)
        .alias("late"),
        F.max(delay_h).alias("max_delay_hours"),
    )


def extend_ndvi_series(spark: SparkSession, scenes: DataFrame, pixels: DataFrame, sites: DataFrame,
                       table: str, periods=veg.NDVI_PERIODS, cap: int | None = veg.NDVI_CAP) -> DataFrame:
    """Append to the NDVI series table at `table` only the city-years it lacks.

    A new table gets one folder per run (see `append_missing_units`). A table
    already partitioned by city and year stays so (see `write_missing_units`).
    Either way interrupted runs are redone, and pixels are joined only for
    scenes of the missing city-years.
    """
    def series(missing: DataFrame) -> DataFrame:
        rows = veg.ndvi_scene_series(scenes, pixels, sites, periods, cap, only=missing)
        return rows.withColumn("year", F.substring("date", 1, 4).cast("int"))

    units = veg.matched_scenes(scenes, sites, periods).select("city", "year").distinct()
    schema = "city string, scene_id bigint, date string, ndvi_mean double, pixel_count bigint, year int"
    partitioned = path_exists(spark, table) and not path_exists(spark, f"{table}/run=0")
    write = write_missing_units if partitioned else append_missing_units
    stored = write(spark, series, table, ["city", "year"], schema, candidates=units)
    return stored.select("city", "scene_id", "date", "ndvi_mean", "pixel_count")


def ndvi_series_incremental(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Extend an NDVI series table with only the city-years it lacks (a new table when none is given)."""
    scenes, pixels, sites = _inputs(spark, data_dir)
    table = table or run_dir(spark, "ndvi_series_incremental")
    return extend_ndvi_series(spark, scenes, pixels, sites, table)


def ndvi_tile_pyramid(spark: SparkSession, data_dir: str, max_zoom: int = veg.MAX_ZOOM) -> DataFrame:
    """Monthly NDVI map tiles for every zoom level of a web map."""
    ensure_utc(spark)
    return veg.ndvi_tiles(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"), max_zoom)


def ndvi_quantile_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Long-term NDVI quantiles of each farm after every monthly run that brought it new pixels.

    A run takes the scenes ingested in its month and reads only their pixels;
    everything earlier comes from the stored sketches (see `extend_quantiles`).
    """
    scenes, pixels, sites = _inputs(spark, data_dir)
    store = store or run_dir(spark, "ndvi_quantile_store")
    scenes = scenes.withColumn("month", month_text("ingested_at"))
    for month, in sorted(scenes.select("month").distinct().collect()):
        kept = veg.matched_scenes(scenes.where(F.col("month") == month), sites).checkpoint()
        seen = clip_pixels(pixels_of(pixels, kept), kept, reduce=distinct_pixels)
        seen = seen.select("city", normalized_difference("b8", "b4").alias("ndvi")).where(F.col("ndvi").isNotNull())
        extend_quantiles(seen, store, month)
    return stored_quantiles(spark, store, {"p10": 0.1, "p50": 0.5, "p90": 0.9}).withColumnRenamed("run", "month")
