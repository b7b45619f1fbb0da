"""Weather jobs: landed archive responses, hourly records and daily extremes.

Each job takes the folder holding the lake's tables and returns a DataFrame.
Jobs that publish a layer also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import city_from_landing_path, period_from_landing_path
from agrolens.functions.time import parse_day, parse_hour
from agrolens.operators import quality as q
from agrolens.operators import weather as w
from agrolens.operators.completion import MAX_GAP_HOURS, complete_hours
from agrolens.operators.nearest import nearest_place
from agrolens.operators.sinks import (
    land_archive_responses,
    path_exists,
    read_if_exists,
    write_json_records,
    write_parquet_layer,
    write_partitions,
)
from agrolens.operators.sites import farm_points
from agrolens.session import ensure_utc, run_dir
from agrolens.sources.documents import read_landed_responses
from agrolens.sources.tables import read_table

RECORD_COLUMNS = ["city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def archive_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed response that is a JSON object, as a Parquet table keeping the hourly arrays nested.

    Bodies that are not valid JSON go to `out_dir`/quarantine with their landing_id.
    """
    parsed = w.parse_landings(_table(spark, data_dir, "weather_landing"))
    out_dir = out_dir or run_dir(spark, "archive_to_parquet")
    write_parquet_layer(w.nested_archive(parsed), f"{out_dir}/archive")
    bad = parsed.where(~F.col("is_object")).select("landing_id", "path", F.lit("malformed").alias("reason"))
    write_parquet_layer(bad, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/archive")


def curate_hourly_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The curated hourly table of coordinates, time, temperature, rain and humidity.

    The latest landing of each path is stored under per-city folders, as the
    archive ingest lands it, and the curated table is built from the landed
    files read back recursively.
    """
    landings = _table(spark, data_dir, "weather_landing")
    out_dir = out_dir or run_dir(spark, "curate_hourly_weather")
    land_archive_responses(_raw_documents(w.latest_landings(landings)), f"{out_dir}/raw")
    landed = read_landed_responses(spark, f"{out_dir}/raw")
    write_parquet_layer(w.curate_hourly(landed), f"{out_dir}/curated")
    return spark.read.parquet(f"{out_dir}/curated")


def _raw_documents(landings: DataFrame) -> DataFrame:
    period = period_from_landing_path("path")
    return landings.select(
        city_from_landing_path("path").alias("city"), period["start_date"].alias("start_date"),
        period["end_date"].alias("end_date"), "body",
    )


def weather_archive_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land responses per city and period, validate them, and write city-tagged hourly records.

    Writes: `raw` (the latest body of each city and period, replacing the same
    city and period), `quarantine` (invalid documents with landing_id and
    reason) and `records` (JSON partitioned by city and year; a rerun replaces
    only the partitions it writes). Returns the records.
    """
    landings = _table(spark, data_dir, "weather_landing")
    out_dir = out_dir or run_dir(spark, "weather_archive_ingest")
    latest = w.latest_landings(landings)
    land_archive_responses(_raw_documents(latest), f"{out_dir}/raw")
    # Parsed once for both the quarantine and the records; lost blocks are
    # recomputed from the scan.
    parsed = w.parse_landings(latest).persist()
    write_parquet_layer(w.landing_quarantine(parsed), f"{out_dir}/quarantine")
    records = w.hourly_rows(parsed.where("valid")).select(*RECORD_COLUMNS)
    write_json_records(records.withColumn("year", F.substring("timestamp", 1, 4)), f"{out_dir}/records",
                       ["city", "year"])
    parsed.unpersist()
    schema = ("city string, timestamp string, temperature double, humidity double, wind_speed double, "
              "precipitation double, year string")
    return spark.read.schema(schema).json(f"{out_dir}/records").select(*RECORD_COLUMNS)


def archive_records_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records from the latest landing of each path; NULL where a measure array is short or absent."""
    return w.archive_records_lenient(_table(spark, data_dir, "weather_landing")).select(*RECORD_COLUMNS)


def merge_landed_hourly(spark: SparkSession, landings: DataFrame, table: str) -> DataFrame:
    """Upsert hourly rows of valid landings into `table`, keyed by city and timestamp.

    The table is partitioned by city, and `{table}/_merged` lists the landings
    already merged. A run parses only landings not merged yet and adds their
    rows to the stored ones of the same cities; other cities stay untouched.
    Per key the valid landing with the latest landed_at, then landing_id,
    wins, whichever run brought it. The ledger is appended after the partitions are replaced, so a stopped run
    is simply redone, and a rerun with no new landings writes nothing.
    """
    schema = ("timestamp string, temperature double, humidity double, wind_speed double, precipitation double, "
              "landing_id bigint, landed_at timestamp, city string")
    landings = landings.withColumn("_city", city_from_landing_path("path"))
    merged = read_if_exists(spark, f"{table}/_merged", "landing_id bigint")
    new = landings.select("landing_id", "_city")
    if merged is not None:
        new = new.join(merged, "landing_id", "left_anti")
    new = new.checkpoint(eager=True)
    if new.limit(1).count() > 0:
        cities = new.select("_city").distinct()
        source = landings.join(new.select("landing_id"), "landing_id", "left_semi").drop("_city")
        offered = w.hourly_rows(w.parse_landings(source).where("valid"))
        stored = None
        if path_exists(spark, table):
            stored = spark.read.schema(schema).parquet(table).join(cities.withColumnRenamed("_city", "city"), "city", "left_semi")
        # The checkpoint completes before the partitions it was read from are replaced.
        rows = w.merge_latest_hourly(offered, stored).checkpoint(eager=True)
        write_partitions(rows, table, ["city"])
        new.select("landing_id").write.mode("append").parquet(f"{table}/_merged")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def hourly_table_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert hourly rows from every valid landing into one table keyed by city and timestamp.

    The latest landing (landed_at, then landing_id) offering a key wins; see
    `merge_landed_hourly` for how only cities with new landings are
    rewritten. Merging the same landings again changes nothing.
    """
    landings = _table(spark, data_dir, "weather_landing")
    table = table or run_dir(spark, "hourly_table_merge")
    return merge_landed_hourly(spark, landings, table).select(*RECORD_COLUMNS, "landing_id")


def refresh_hourly_records(spark: SparkSession, stored: DataFrame, landings: DataFrame, table: str) -> DataFrame:
    """`stored` hourly records brought up to date with all landings handed over so far.

    New landings are merged into `table` (see `merge_landed_hourly`); each run
    may pass only its own. Hours that a valid landing offers come from there;
    all other stored rows stay as they are, with a NULL landing_id. Elements
    without a time offer nothing.
    """
    landed = merge_landed_hourly(spark, landings, table).where(F.col("timestamp").isNotNull()).select(*RECORD_COLUMNS, "landing_id")
    kept = stored.select(*RECORD_COLUMNS).join(landed.select("city", "timestamp"), ["city", "timestamp"], "left_anti")
    return landed.unionByName(kept.withColumn("landing_id", F.lit(None).cast("bigint")))


def hourly_records_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The collected hourly records with newly landed responses merged in and nothing else lost."""
    landings = _table(spark, data_dir, "weather_landing")
    table = table or run_dir(spark, "hourly_records_refresh")
    return refresh_hourly_records(spark, _table(spark, data_dir, "hourly_records"), landings, table)


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing with its city, period, hour count, first defect found and whether it is the latest."""
    landings = _table(spark, data_dir, "weather_landing")
    parsed = w.parse_landings(landings)
    latest_ids = w.latest_landings(landings.select("landing_id", "path", "landed_at")).select(
        "landing_id", F.lit(True).alias("_latest")
    )
    out = parsed.join(latest_ids, "landing_id", "left")
    return out.select(
        "landing_id", "city", "start_date", "end_date", "verdict",
        F.size("doc.hourly.time").alias("_n"), F.coalesce("_latest", F.lit(False)).alias("latest"),
    ).select("landing_id", "city", "start_date", "end_date", "verdict",
             F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("hours"), "latest")


def landing_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and period landed more than once: landings, first and last time, and whether the copy in force is usable."""
    landings = _table(spark, data_dir, "weather_landing")
    meta = landings.select("landing_id", "path", "landed_at")
    g = meta.groupBy("path").agg(
        F.count("*").alias("landings"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("latest_landing_id"),
    ).where(F.col("landings") >= 2)
    validity = w.parse_landings(landings.join(g.select(F.col("latest_landing_id").alias("landing_id")), "landing_id",
                                              "left_semi")).select(F.col("landing_id").alias("latest_landing_id"),
                                                                   F.col("valid").alias("latest_valid"))
    out = g.join(validity, "latest_landing_id", "left")
    period = period_from_landing_path("path")
    return out.select(
        city_from_landing_path("path").alias("city"), period["start_date"].alias("start_date"),
        period["end_date"].alias("end_date"), "landings", "first_landed_at", "last_landed_at",
        "latest_landing_id", F.coalesce("latest_valid", F.lit(False)).alias("latest_valid"),
    )


def records_vs_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and month: hours only in records, only in landings, in both, and in both with differing temperature."""
    landings = _table(spark, data_dir, "weather_landing")
    records = _table(spark, data_dir, "hourly_records")
    land = w.archive_records(landings).groupBy("city", "timestamp").agg(
        F.max_by("temperature", F.struct("landed_at", "landing_id")).alias("_lt")
    ).withColumn("_l", F.lit(True))
    rec = w.valid_hourly(records).select("city", "timestamp", F.col("temperature").alias("_rt"),
                                         F.lit(True).alias("_r"))
    j = rec.join(land, ["city", "timestamp"], "full_outer")
    per_key = j.groupBy("city", "timestamp").agg(
        F.max("_r").alias("_r"), F.max("_l").alias("_l"),
        F.max(F.when(F.col("_r") & F.col("_l") & ~F.col("_rt").eqNullSafe(F.col("_lt")), 1)).alias("_d"),
    )
    return per_key.groupBy("city", F.substring("timestamp", 1, 7).alias("month")).agg(
        F.count_if(F.col("_r") & F.col("_l").isNull()).alias("only_records"),
        F.count_if(F.col("_l") & F.col("_r").isNull()).alias("only_landing"),
        F.count_if(F.col("_r") & F.col("_l")).alias("both"),
        F.count_if(F.col("_d") == 1).alias("differing"),
    )


def weather_silver(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The silver daily layer: delivered extremes renamed and typed, every row kept, written as Parquet."""
    silver = w.silver_weather(_table(spark, data_dir, "daily_weather"))
    out_dir = out_dir or run_dir(spark, "weather_silver")
    write_parquet_layer(silver, f"{out_dir}/silver")
    return spark.read.parquet(f"{out_dir}/silver")


def weather_medallion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver from the delivered extremes, then gold: per-date mean max and min over all places."""
    out_dir = out_dir or run_dir(spark, "weather_medallion")
    silver = weather_silver(spark, data_dir, out_dir)
    gold = w.daily_temperature_means(silver)
    write_parquet_layer(gold, f"{out_dir}/gold")
    return spark.read.parquet(f"{out_dir}/gold")


def daily_weather_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per farm from valid hourly records, exact repeats once.

    Repeats are dropped map-side first (partial de-duplication, then one
    exchange on the whole record), and the daily aggregate is combined
    map-side again before its exchange on (city, date). A large group of
    exact copies therefore reaches the shuffle as one row per task instead
    of landing whole in the task of its farm and day.
    """
    rec = _table(spark, data_dir, "hourly_records")
    v = rec.withColumn("hour", parse_hour("timestamp")).where(F.col("hour").isNotNull())
    v = v.withColumn("date", F.to_date("hour"))
    v = v.dropDuplicates(["city", "date"] + RECORD_COLUMNS[1:])
    return v.groupBy("city", "date").agg(
        F.count("*").alias("hours"), F.avg("temperature").alias("temp_mean"),
        F.min("temperature").alias("temp_min"), F.max("temperature").alias("temp_max"),
        F.avg("humidity").alias("humidity_mean"), F.max("wind_speed").alias("wind_max"),
        F.sum("precipitation").alias("precipitation_sum"),
    )


def monthly_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather per farm from valid hourly records, exact repeats once.

    As for daily weather, repeats are dropped and the aggregate combined
    map-side before each exchange, so copies of one reading never gather in
    one task.
    """
    rec = _table(spark, data_dir, "hourly_records")
    v = rec.withColumn("hour", parse_hour("timestamp")).where(F.col("hour").isNotNull())
    v = v.withColumn("month", F.date_format("hour", "yyyy-MM"))
    v = v.dropDuplicates(["city", "month"] + RECORD_COLUMNS[1:])
    return v.groupBy("city", "month").agg(
        F.count("*").alias("hours"), F.avg("temperature").alias("temperature_mean"),
        F.avg("humidity").alias("humidity_mean"), F.sum("precipitation").alias("precipitation_sum"),
        F.count_if(F.col("precipitation") > 0).alias("wet_hours"),
    )


def temperature_quantiles_city_month(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly temperature per farm and month."""
    rec = _table(spark, data_dir, "hourly_records")
    v = w.valid_hourly(rec).where(F.col("temperature").isNotNull())
    g = v.groupBy("city", F.date_format("hour", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("hours"), F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy).alias("_q")
    )
    return g.select("city", "month", "hours", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


def hourly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and year: rows, repeats, bad timestamps, NULL measures and hour coverage."""
    return q.hourly_quality(_table(spark, data_dir, "hourly_records"))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing hours in each farm's record between its first and last valid hour."""
    return q.hourly_gaps(_table(spark, data_dir, "hourly_records"))


def duplicate_hourly_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and hour keys recorded more than once, and whether the copies disagree."""
    return q.duplicate_keys(_table(spark, data_dir, "hourly_records"))


def hourly_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rows that cannot be placed in time or carry no measure, written apart from the clean rows."""
    rec = _table(spark, data_dir, "hourly_records")
    out_dir = out_dir or run_dir(spark, "hourly_quarantine")
    write_parquet_layer(q.quarantine_hourly(rec), f"{out_dir}/quarantine")
    write_parquet_layer(q.clean_hourly(rec), f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/quarantine")


def daily_weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-point days whose delivered extremes repeat with disagreeing values or have max below min."""
    return q.daily_conflicts(_table(spark, data_dir, "daily_weather"))


# Base temperature (°C) below which a crop does not develop, for degree days.
GDD_BASE_C = 10.0


def growing_degree_days(spark: SparkSession, data_dir: str, base_c: float = GDD_BASE_C) -> DataFrame:
    """Daily and season-to-date growing degree days per farm, from the hourly records.

    A day's degree days are max(0, (temp_max + temp_min) / 2 - base_c) over
    its valid hourly temperatures (exact repeats once); days without a
    temperature give NULL and add nothing. The running total restarts each
    calendar year. The running sum is a window over one farm-year's days, at
    most 366 rows, after the hourly rows are reduced to days.
    """
    daily = daily_weather_from_hourly(spark, data_dir).select("city", "date", "temp_min", "temp_max")
    gdd = F.when(F.col("temp_max").isNotNull(), F.greatest(F.lit(0.0), (F.col("temp_max") + F.col("temp_min")) / 2 - F.lit(base_c)))
    daily = daily.withColumn("gdd", gdd).withColumn("year", F.year("date"))
    w_year = Window.partitionBy("city", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("city", "date", "temp_min", "temp_max", "gdd",
                        F.coalesce(F.sum("gdd").over(w_year), F.lit(0.0)).alias("gdd_season"))


# Day thresholds for crop weather stress: a frost day has its lowest hourly
# temperature below FROST_BELOW_C, a heat day its highest above HEAT_ABOVE_C
# (°C); a wet day has at least WET_DAY_MM of rain.
FROST_BELOW_C = 0.0
HEAT_ABOVE_C = 30.0
WET_DAY_MM = 1.0


def weather_stress_days(spark: SparkSession, data_dir: str, frost_below_c: float = FROST_BELOW_C,
                        heat_above_c: float = HEAT_ABOVE_C, wet_day_mm: float = WET_DAY_MM) -> DataFrame:
    """Per farm and month: days with weather, frost days, heat days, wet days and total rain.

    Built on the daily summary of valid hourly records (exact repeats once),
    so frost and heat are judged on each day's extremes. A day without a
    temperature (or without rain figures) counts as a day but never as a
    frost, heat or wet day. A day's rain is rounded to 6 decimals before
    the wet-day test, so hourly amounts adding up to the threshold count the
    same whatever order the sum was taken in. The monthly step groups at
    most 31 rows per farm and month and is combined map-side.
    """
    d = daily_weather_from_hourly(spark, data_dir)
    return d.groupBy("city", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("days"),
        F.count_if(F.col("temp_min") < frost_below_c).alias("frost_days"),
        F.count_if(F.col("temp_max") > heat_above_c).alias("heat_days"),
        F.count_if(F.round("precipitation_sum", 6) >= wet_day_mm).alias("wet_days"),
        F.sum("precipitation_sum").alias("precipitation_sum"),
    )


def farm_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature extremes of every farm, from the delivered grid point nearest to it.

    A grid point counts if it has a valid date. Extremes are means over the
    point's differing rows of a day, as delivered: exact repeats count once.
    Each point's days are joined to all farms that take it.
    """
    daily = _table(spark, data_dir, "daily_weather")
    daily = daily.select(F.col("latitude").alias("grid_lat"), F.col("longitude").alias("grid_lon"), parse_day("date").alias("date"),
                         "temperature_2m_max", "temperature_2m_min").where(F.col("date").isNotNull()).distinct()
    days = daily.groupBy("grid_lat", "grid_lon", "date").agg(F.avg("temperature_2m_max").alias("temp_max"), F.avg("temperature_2m_min").alias("temp_min"))
    farms = farm_points(_table(spark, data_dir, "farm_sites"))
    near = nearest_place(farms, daily.select(F.col("grid_lat").alias("lat"), F.col("grid_lon").alias("lon")))
    near = near.withColumnsRenamed({"near_lat": "grid_lat", "near_lon": "grid_lon"})
    return farms.join(near, ["lat", "lon"]).join(days, ["grid_lat", "grid_lon"]).select(
        "city", "date", "grid_lat", "grid_lon", "distance_m", "temp_max", "temp_min")


def hourly_weather_complete(spark: SparkSession, data_dir: str, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Every hour of each farm's weather, with missing values taken from landed responses or from neighbouring hours."""
    landings = w.parse_landings(_table(spark, data_dir, "weather_landing")).where("valid")
    return complete_hours(_table(spark, data_dir, "hourly_records"), w.merge_latest_hourly(w.hourly_rows(landings)), max_gap_hours)
