"""The feature table: vegetation joined to weather per farm and day, and its variants.

Each job takes the folder holding the lake's tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.operators import exports as ex
from agrolens.operators import vegetation as veg
from agrolens.operators import weather as w
from agrolens.operators.sinks import write_missing_units, write_parquet_layer
from agrolens.session import ensure_utc, run_dir
from agrolens.sources.tables import read_table

FEATURE_COLUMNS = ["city", "date", "ndvi_mean", "temperature", "humidity", "wind_speed", "precipitation"]
FEATURE_SCHEMA = ("city string, date date, ndvi_mean double, temperature double, humidity double, "
                  "wind_speed double, precipitation double, year int")


def join_ndvi_weather(ndvi: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join on city and date: m scenes and n hours of a farm-day give m x n rows.

    NULL keys never match; NULL measures stay. Rows are not de-duplicated,
    since identical rows are expected. The (city, date) key spreads a busy
    farm over its days, so no join key is hot.
    """
    return ndvi.join(weather, ["city", "date"], "inner").select(*FEATURE_COLUMNS)


def union_periods(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _export_side(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    exports = read_table(spark, data_dir, "ndvi_exports")
    parsed = ex.parse_exports(ex.latest_exports(exports))
    if out_dir is not None:
        write_parquet_layer(ex.export_quarantine(parsed), f"{out_dir}/quarantine")
    return ex.clean_ndvi(ex.export_features(parsed, top_level_city=False))


def feature_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship's rows: exported NDVI features joined to every hourly row of the same farm-day."""
    ensure_utc(spark)
    ndvi = _export_side(spark, data_dir, out_dir)
    weather = w.clean_weather(read_table(spark, data_dir, "hourly_records"))
    return join_ndvi_weather(ndvi, weather)


def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table (NDVI export features x hourly weather of the same day) as Parquet.

    Export documents that do not parse are written to `out_dir`/quarantine.
    """
    out_dir = out_dir or run_dir(spark, "feature_table_build")
    write_parquet_layer(feature_rows(spark, data_dir, out_dir), f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def feature_table_resume(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the feature table city-year by city-year, so a stopped run resumes where it stopped.

    The table is partitioned by city and year. Finished city-years are
    recorded durably and skipped on restart; unfinished ones are rewritten
    whole. A run after completion changes nothing.
    """
    table = table or run_dir(spark, "feature_table_resume")
    ensure_utc(spark)
    ndvi = _export_side(spark, data_dir).withColumn("year", F.year("date"))
    weather = w.clean_weather(read_table(spark, data_dir, "hourly_records"))

    def rows(missing: DataFrame) -> DataFrame:
        wanted = ndvi.join(missing, ["city", "year"], "left_semi").drop("year")
        return join_ndvi_weather(wanted, weather).withColumn("year", F.year("date"))

    units = ndvi.join(weather.select("city", "date").distinct(), ["city", "date"], "left_semi").select("city", "year")
    stored = write_missing_units(spark, rows, table, ["city", "year"], FEATURE_SCHEMA, candidates=units)
    return stored.select(*FEATURE_COLUMNS)


def feature_table_from_pixels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table fed by NDVI computed from pixels rather than exported NDVI."""
    ensure_utc(spark)
    series = veg.ndvi_scene_series(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
                                   read_table(spark, data_dir, "farm_sites"))
    ndvi = series.select("city", F.to_date("date").alias("date"), "ndvi_mean")
    weather = w.clean_weather(read_table(spark, data_dir, "hourly_records"))
    out_dir = out_dir or run_dir(spark, "feature_table_from_pixels")
    write_parquet_layer(join_ndvi_weather(ndvi, weather), f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


def _daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hourly rows, exact repeats once, summarised per farm and day.

    Repeats are dropped and the summary combined map-side before each
    exchange, so copies of one reading never gather in one task.
    """
    rec = read_table(spark, data_dir, "hourly_records")
    v = rec.withColumn("hour", w.parse_hour("timestamp")).where(F.col("hour").isNotNull())
    v = v.withColumn("date", F.to_date("hour"))
    v = v.dropDuplicates(["city", "date", "timestamp", "temperature", "humidity", "wind_speed", "precipitation"])
    return w.hourly_measure_summary(v, ["city", "date"])


def feature_table_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per farm and day: exported NDVI of the day beside the day's weather means."""
    ensure_utc(spark)
    ndvi = _export_side(spark, data_dir).where(F.col("date").isNotNull())
    day_ndvi = ndvi.groupBy("city", "date").agg(F.count("*").alias("scenes"), F.avg("ndvi_mean").alias("ndvi_mean"))
    return day_ndvi.join(_daily_weather(spark, data_dir), ["city", "date"]).select(
        "city", "date", "scenes", "ndvi_mean", "hours", "temperature_mean", "humidity_mean", "wind_speed_mean",
        "precipitation_sum",
    )


def ndvi_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per farm and day with computed NDVI and daily weather summaries, no hourly fan-out."""
    ensure_utc(spark)
    series = veg.ndvi_scene_series(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
                                   read_table(spark, data_dir, "farm_sites"))
    day_ndvi = series.groupBy("city", F.to_date("date").alias("date")).agg(
        F.count("*").alias("scenes"), F.avg("ndvi_mean").alias("ndvi_mean")
    )
    return day_ndvi.join(_daily_weather(spark, data_dir), ["city", "date"]).select(
        "city", "date", "scenes", "ndvi_mean", "hours", "temperature_mean", "humidity_mean", "wind_speed_mean",
        "precipitation_sum",
    )


def city_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and year: scenes with NDVI, mean scene NDVI, recorded hours, mean temperature, total precipitation."""
    ensure_utc(spark)
    series = veg.ndvi_scene_series(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
                                   read_table(spark, data_dir, "farm_sites"))
    nd = series.groupBy("city", F.substring("date", 1, 4).cast("int").alias("year")).agg(
        F.count("ndvi_mean").alias("scenes"), F.avg("ndvi_mean").alias("ndvi_mean")
    )
    v = w.valid_hourly(read_table(spark, data_dir, "hourly_records"))
    wx = v.groupBy("city", F.year("hour").alias("year")).agg(
        F.count("*").alias("hours"), F.avg("temperature").alias("temperature_mean"),
        F.sum("precipitation").alias("precipitation_sum"),
    )
    out = nd.join(wx, ["city", "year"], "full_outer")
    return out.select(
        "city", F.col("year").cast("int").alias("year"), F.coalesce("scenes", F.lit(0)).alias("scenes"), "ndvi_mean",
        F.coalesce("hours", F.lit(0)).alias("hours"), "temperature_mean", "precipitation_sum",
    )


def ndvi_export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of every export document that parses, superseded documents included."""
    ensure_utc(spark)
    return ex.export_features(ex.parse_exports(read_table(spark, data_dir, "ndvi_exports")))


def ndvi_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and day: exported NDVI against NDVI computed from pixels, and their difference."""
    ensure_utc(spark)
    exp = _export_side(spark, data_dir).where(F.col("date").isNotNull()).groupBy("city", "date").agg(
        F.avg("ndvi_mean").alias("exported_mean")
    )
    series = veg.ndvi_scene_series(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
                                   read_table(spark, data_dir, "farm_sites"))
    comp = series.groupBy("city", F.to_date("date").alias("date")).agg(F.avg("ndvi_mean").alias("computed_mean"))
    j = exp.join(comp, ["city", "date"]).where(F.col("exported_mean").isNotNull() & F.col("computed_mean").isNotNull())
    return j.select("city", "date", "exported_mean", "computed_mean",
                    (F.col("exported_mean") - F.col("computed_mean")).alias("difference"))


# Days before a scene whose weather is related to its NDVI.
LAG_WINDOWS = (7, 14, 30)


def _corr(x: str, y: str):
    """Pearson correlation, NULL with fewer than two pairs or no variance."""
    c = F.corr(x, y)
    return F.when((F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()) >= 2) & ~F.isnan(c), c)


def complete_window(summary, column: str, days: int):
    """`summary` of `column` over lags 1 to `days`, NULL unless every one of those days has a value."""
    value = F.when(F.col("lag") <= days, F.col(column))
    return F.when(F.count(value) == days, summary(value))


def ndvi_weather_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm: how scene NDVI follows the weather of the preceding days.

    For every scene with a value in the NDVI scene series, precipitation is
    summed over the 7, 14 and 30 days before the scene's day, and temperature
    averaged over the 30 days before, from valid hourly records (exact
    repeats once). A window counts only when each of its days has a value, so
    gaps in the records do not look like dry weather. Each scene expands to its 30 preceding days, joined to the
    daily weather on farm and day, so the work is an equi-join of bounded
    fan-out. Output per farm: scenes and the Pearson correlations, NULL with
    fewer than two pairs or no variance.
    """
    ensure_utc(spark)
    series = veg.ndvi_scene_series(read_table(spark, data_dir, "scenes"), read_table(spark, data_dir, "pixels"),
                                   read_table(spark, data_dir, "farm_sites")).where(F.col("ndvi_mean").isNotNull())
    scenes = series.select("city", "scene_id", F.to_date("date").alias("date"), "ndvi_mean")
    daily = _daily_weather(spark, data_dir).select(
        "city", F.col("date").alias("day"), "precipitation_sum", "temperature_mean")
    days = scenes.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(max(LAG_WINDOWS)))))
    days = days.withColumn("day", F.date_sub("date", F.col("lag")))
    joined = days.join(daily, ["city", "day"], "left")
    per_scene = joined.groupBy("city", "scene_id", "ndvi_mean").agg(
        *[complete_window(F.sum, "precipitation_sum", k).alias(f"precip_{k}d") for k in LAG_WINDOWS],
        complete_window(F.avg, "temperature_mean", max(LAG_WINDOWS)).alias("temp_30d"),
    )
    return per_scene.groupBy("city").agg(
        F.count("*").alias("scenes"),
        *[_corr("ndvi_mean", f"precip_{k}d").alias(f"corr_precip_{k}d") for k in LAG_WINDOWS],
        _corr("ndvi_mean", "temp_30d").alias("corr_temp_30d"),
    )
