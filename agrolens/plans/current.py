"""Current-conditions jobs over the recorded calls.

Each job takes the folder holding the lake's tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.operators import current as cur
from agrolens.operators import weather as w
from agrolens.operators.common import latest_by
from agrolens.operators.sinks import path_exists, write_json_records
from agrolens.session import ensure_utc, run_dir
from agrolens.sources.tables import read_table

SNAPSHOT_COLUMNS = ["city", "parcel_lat", "parcel_lon", "timestamp", "temp_c", "humidity_pct", "wind_speed_m_s",
                    "pressure_hPa"]
SNAPSHOT_SCHEMA = ("parcel_lat double, parcel_lon double, timestamp string, temp_c double, humidity_pct double, "
                   "wind_speed_m_s double, pressure_hPa double, requested_at timestamp, reading_id bigint, "
                   "city string")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "current_readings")


def upsert_snapshot(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Write each city's snapshot from its latest accepted call, as JSON partitioned by city.

    Only cities whose newest accepted call is newer than the stored one are
    rewritten; failed calls are skipped and leave the stored snapshot as it
    is. Returns the stored snapshot.
    """
    acc = cur.parse_readings(readings).where("accepted")
    latest = latest_by(acc, ["city"], ["requested_at", "reading_id"])
    rows = cur.snapshot_rows(latest, keep=["requested_at", "reading_id"])
    stored = read_snapshot(spark, path)
    if stored is not None:
        old = stored.select("city", F.col("requested_at").alias("_old_at"), F.col("reading_id").alias("_old_id"))
        rows = rows.join(old, "city", "left").where(
            F.col("_old_at").isNull()
            | (F.struct("requested_at", "reading_id") > F.struct("_old_at", "_old_id"))
        ).drop("_old_at", "_old_id")
    rows = rows.checkpoint(eager=True)
    if rows.limit(1).count() > 0:
        write_json_records(rows, path, ["city"])
    return read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored snapshot with the time and id of the call behind each row, or None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(SNAPSHOT_SCHEMA).json(path)


def current_weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a current-conditions snapshot per farm from its latest accepted call (JSON, partitioned by city)."""
    readings = _readings(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "current_weather_ingest")
    stored = upsert_snapshot(spark, readings, f"{out_dir}/snapshot")
    return stored.select(*SNAPSHOT_COLUMNS)


def current_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted delivery with the span during which it was its farm's snapshot."""
    return cur.snapshot_history(_readings(spark, data_dir))


def late_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings whose observation lags the request by more than an hour."""
    return cur.late_readings(_readings(spark, data_dir))


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reliability of current-weather calls per farm."""
    return cur.fetch_failures(_readings(spark, data_dir))


def stale_snapshot_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farms whose snapshot is more than a day older than the newest call in the data, or missing."""
    return cur.stale_snapshots(_readings(spark, data_dir))


def current_archive_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm and hour: current-weather temperature against the archive's hourly temperature."""
    readings = _readings(spark, data_dir)
    d = cur.deliveries(readings)
    acc = cur.parse_readings(d).where("accepted")
    now = acc.groupBy("city", F.date_trunc("hour", F.timestamp_seconds("dt")).alias("hour_start")).agg(
        F.avg("temp_c").alias("current_temp")
    )
    v = w.valid_hourly(read_table(spark, data_dir, "hourly_records"))
    arch = v.groupBy("city", F.date_trunc("hour", "hour").alias("hour_start")).agg(F.avg("temperature").alias("archive_temp"))
    j = now.join(arch, ["city", "hour_start"]).where(
        F.col("current_temp").isNotNull() & F.col("archive_temp").isNotNull()
    )
    return j.select("city", "hour_start", "current_temp", "archive_temp",
                    (F.col("current_temp") - F.col("archive_temp")).alias("difference"))
