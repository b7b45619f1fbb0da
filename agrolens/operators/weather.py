"""Weather layers: landed archive responses, hourly records and daily extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.text import city_from_landing_path, period_from_landing_path
from agrolens.functions.time import hour_day, parse_day, parse_hour
from agrolens.operators.common import latest_by, latest_rows
from agrolens.sources.documents import is_json_object, with_parsed
from agrolens.sources.schemas import ARCHIVE_BODY

# Arrays a landing needs, besides time, to give hourly records.
RECORD_ARRAYS = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
# Arrays the curated table zips together.
CURATED_ARRAYS = ["time", "temperature_2m", "rain", "relative_humidity_2m"]
# Arrays a landing must carry to pass validation, in the order they are checked.
VALIDATED_ARRAYS = ["temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m", "precipitation"]


def parse_landings(landings: DataFrame) -> DataFrame:
    """Landed responses with city, period, parsed document and validity flags.

    Adds: city, start_date, end_date, doc (parsed body), is_object, valid
    (usable for hourly records) and verdict (first defect found).
    """
    period = period_from_landing_path("path")
    df = landings.select(
        "landing_id", "path", "landed_at",
        city_from_landing_path("path").alias("city"),
        period["start_date"].alias("start_date"), period["end_date"].alias("end_date"),
        "body",
    )
    df = with_parsed(df, "body", ARCHIVE_BODY)
    df = df.withColumn("is_object", is_json_object("body", "doc")).drop("body")
    h = F.col("doc.hourly")
    n = F.size(h["time"])
    valid = F.col("is_object") & h["time"].isNotNull()
    for a in RECORD_ARRAYS:
        valid = valid & h[a].isNotNull() & (F.size(h[a]) >= n)
    missing = None
    for a in VALIDATED_ARRAYS:
        m = h[a].isNull()
        missing = m if missing is None else (missing | m)
    ragged = None
    for a in VALIDATED_ARRAYS:
        r = h[a].isNotNull() & (F.size(h[a]) != n)
        ragged = r if ragged is None else (ragged | r)
    verdict = (
        F.when(~F.col("is_object"), "malformed")
        .when(h.isNull() | h["time"].isNull(), "no_hourly")
        .when(missing, "missing_array")
        .when(ragged, "ragged")
        .otherwise("ok")
    )
    return df.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("verdict", verdict)


def latest_landings(landings: DataFrame) -> DataFrame:
    """Per path, only the landing with the latest landed_at (ties: higher landing_id)."""
    return latest_rows(landings, ["path"], ["landed_at", "landing_id"])


def hourly_rows(parsed: DataFrame) -> DataFrame:
    """One row per element of hourly.time: city, timestamp, four measures and the element's position.

    Strict use passes only valid landings. Lenient use passes any parsed
    landing with a time array; a measure is NULL where its array is absent
    or too short. Values beyond the length of time are ignored.
    """
    df = parsed.where(F.col("doc.hourly.time").isNotNull())
    df = df.select("landing_id", "landed_at", "city", F.posexplode("doc.hourly.time").alias("position", "timestamp"),
                   "doc.hourly")
    return df.select(
        "landing_id", "landed_at", "city", "timestamp",
        F.get("hourly.temperature_2m", "position").alias("temperature"),
        F.get("hourly.relative_humidity_2m", "position").alias("humidity"),
        F.get("hourly.wind_speed_10m", "position").alias("wind_speed"),
        F.get("hourly.precipitation", "position").alias("precipitation"), "position",
    )


def archive_records(landings: DataFrame) -> DataFrame:
    """City-tagged hourly records from the latest valid landing of each path."""
    parsed = parse_landings(latest_landings(landings))
    return hourly_rows(parsed.where("valid"))


def archive_records_lenient(landings: DataFrame) -> DataFrame:
    """Hourly records from the latest landing of each path, tolerating short or absent arrays."""
    parsed = parse_landings(latest_landings(landings))
    return hourly_rows(parsed.where("is_object"))


def curate_hourly(parsed: DataFrame) -> DataFrame:
    """The curated hourly table: coordinates, time, temperature, rain and humidity.

    The four arrays are zipped: the longest sets the row count and shorter
    ones pad with NULL. A document lacking any of them gives no rows.
    """
    h = F.col("doc.hourly")
    ok = F.col("is_object")
    for a in CURATED_ARRAYS:
        ok = ok & h[a].isNotNull()
    df = parsed.where(ok).select(
        F.col("doc.latitude").alias("latitude"), F.col("doc.longitude").alias("longitude"),
        F.inline(F.arrays_zip(*[h[a].alias(a) for a in CURATED_ARRAYS])),
    )
    return df.select(
        "latitude", "longitude", F.col("time").alias("timestamp"), F.col("temperature_2m").alias("temperature"),
        F.col("rain").alias("rain_mm"), F.col("relative_humidity_2m").alias("humidity"),
    )


def nested_archive(parsed: DataFrame) -> DataFrame:
    """Parsed landings as a nested table: one row per document that is a JSON object."""
    return parsed.where("is_object").select(
        "landing_id", "city", "landed_at", "doc.latitude", "doc.longitude", "doc.timezone", "doc.elevation",
        "doc.hourly",
    )


def landing_quarantine(parsed: DataFrame, reason: Column | None = None) -> DataFrame:
    """Landings that cannot be used, with landing_id, path and reason."""
    bad = parsed.where(~F.col("valid"))
    return bad.select("landing_id", "path", (reason if reason is not None else F.col("verdict")).alias("reason"))


def merge_latest_hourly(offered: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert hourly rows by (city, timestamp): the latest landing offering a key wins.

    A time that one landing repeats counts with its last position. `offered`
    and `existing` carry landing_id and landed_at; the result does too, so it
    can be merged again. Merging the same rows twice gives the same
    table.
    """
    cols = ["city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation", "landing_id",
            "landed_at"]
    df = offered.select(*cols, "position")
    if existing is not None:
        df = df.unionByName(existing.select(*cols, F.lit(-1).alias("position")))
    return latest_by(df, ["city", "timestamp"], ["landed_at", "landing_id", "position"]).drop("position")


def valid_hourly(records: DataFrame) -> DataFrame:
    """Hourly records with a valid hour, exact repeats once; adds `hour` and `date`."""
    df = records.withColumn("hour", parse_hour("timestamp")).where(F.col("hour").isNotNull())
    df = df.dropDuplicates(["city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation"])
    return df.withColumn("date", F.to_date("hour"))


def clean_weather(records: DataFrame) -> DataFrame:
    """Hourly rows as (city, date, four measures); the hour is dropped, every row kept."""
    return records.select(
        "city", hour_day("timestamp").alias("date"), "temperature", "humidity", "wind_speed", "precipitation"
    )


def silver_weather(daily: DataFrame) -> DataFrame:
    """Delivered daily extremes renamed and typed; every row kept."""
    return daily.select(
        "latitude", "longitude",
        F.col("temperature_2m_max").alias("temp_max"),
        F.col("temperature_2m_min").alias("temp_min"),
        parse_day("date").alias("date"),
    )


def daily_temperature_means(silver: DataFrame) -> DataFrame:
    """Per date (NULL its own group): unweighted means of temp_max and temp_min over all places."""
    return silver.groupBy("date").agg(
        F.avg("temp_max").alias("avg_temp_max"), F.avg("temp_min").alias("avg_temp_min")
    )


def hourly_measure_summary(df: DataFrame, keys) -> DataFrame:
    """Hours and the mean or total of each measure per key group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        F.avg("temperature").alias("temperature_mean"),
        F.avg("humidity").alias("humidity_mean"),
        F.avg("wind_speed").alias("wind_speed_mean"),
        F.sum("precipitation").alias("precipitation_sum"),
    )
