"""Streaming jobs over arriving files of calls, images, landings and scenes.

Each job reads new Parquet files from a source folder (oldest first, at
most `max_files` per micro-batch), keeps its progress in a checkpoint
folder and maintains a result table. Running a job again with the same
checkpoint processes only files that arrived since. Each job has a view
function returning its current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.time import format_day
from agrolens.operators import current as cur
from agrolens.operators import imagery as im
from agrolens.operators import vegetation as veg
from agrolens.operators import weather as w
from agrolens.operators.common import hot_key_parts, latest_by
from agrolens.operators.spatial import clip_pixels, distinct_pixels
from agrolens.session import ensure_utc, shared_dir
from agrolens.sources.schemas import TABLES
from agrolens.streaming.batches import merged_view, read_batches, run_available, write_batch

# Observations may arrive this late and still count in the hourly aggregates.
LATE_OBSERVATIONS = "7 days"


def read_arrivals(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in `source`, with `table`'s schema."""
    ensure_utc(spark)
    r = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", "true")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


# --- current-conditions snapshot -------------------------------------------------------------------

SNAPSHOT_KEEP = ["requested_at", "reading_id"]


def current_snapshot_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files: int | None = None) -> None:
    """Keep each farm's snapshot from the stream of call outcomes.

    Each micro-batch contributes its latest accepted call per city; the
    snapshot is the latest by (requested_at, reading_id) over all batches, so
    a call arriving after a newer one never replaces it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        acc = cur.parse_readings(batch).where("accepted")
        latest = latest_by(acc, ["city"], SNAPSHOT_KEEP)
        write_batch(cur.snapshot_rows(latest, keep=SNAPSHOT_KEEP), table, batch_id)

    run_available(read_arrivals(spark, source, "current_readings", max_files), handle, checkpoint)


def current_snapshot_view(spark: SparkSession, table: str) -> DataFrame | None:
    view = merged_view(spark, table, ["city"], SNAPSHOT_KEEP)
    if view is None:
        return None
    return view.select("city", "parcel_lat", "parcel_lon", "timestamp", "temp_c", "humidity_pct",
                       "wind_speed_m_s", "pressure_hPa")


# --- hourly aggregates of current conditions ---------------------------------------------------------

def current_hourly_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files: int | None = None, lateness: str = LATE_OBSERVATIONS) -> None:
    """Hourly aggregates per farm by observation time, counting each delivery once.

    Aggregation state is kept in the checkpoint; observations up to
    `lateness` behind the newest one still update their hour. Every
    micro-batch stores the updated hours, and the view keeps the last update
    of each hour.
    """
    s = read_arrivals(spark, source, "current_readings", max_files)
    acc = cur.parse_readings(s).where("accepted").withColumn("observed_at", F.timestamp_seconds("dt"))
    acc = acc.withWatermark("observed_at", lateness).dropDuplicatesWithinWatermark(cur.DELIVERY_KEY)
    agg = acc.groupBy("city", F.window("observed_at", "1 hour").alias("w")).agg(
        F.count("*").alias("readings"), F.avg("temp_c").alias("temp_mean"), F.max("temp_c").alias("temp_max"),
        F.avg("pressure_hPa").alias("pressure_mean"),
    ).select("city", F.col("w.start").alias("hour_start"), "readings", "temp_mean", "temp_max", "pressure_mean")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("version", F.lit(batch_id).cast("bigint")), table, batch_id)

    run_available(agg, handle, checkpoint, output_mode="update")


def current_hourly_view(spark: SparkSession, table: str) -> DataFrame | None:
    view = merged_view(spark, table, ["city", "hour_start"], ["version"])
    return None if view is None else view.drop("version")


# --- image landing --------------------------------------------------------------------------------

def imagery_stream(spark: SparkSession, source: str, table: str, rejected: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Land accepted image fetches as they arrive and list rejected ones.

    The landed set keeps, per city and file name (NULL city equal to NULL),
    the copy with the latest fetched_at, then file_id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(im.latest_copies(im.accepted_images(batch)), table, batch_id)
        write_batch(im.rejected_images(batch), rejected, batch_id)

    run_available(read_arrivals(spark, source, "image_files", max_files), handle, checkpoint)


def imagery_view(spark: SparkSession, table: str) -> DataFrame | None:
    view = merged_view(spark, table, im.LANDING_KEY, ["fetched_at", "file_id"])
    if view is None:
        return None
    return view.select("city", "filename", "fetched_at",
                       F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("length"), "content")


# --- landed archive responses -----------------------------------------------------------------------

def landing_records_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Flatten archive responses as they land and upsert their hourly rows by city and timestamp.

    Invalid landings go to `quarantine` with their reason and change
    nothing; for each key the valid landing with the latest landed_at (then
    landing_id) wins, whatever order the files arrive in.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = w.parse_landings(batch)
        write_batch(w.hourly_rows(parsed.where("valid")), table, batch_id)
        write_batch(w.landing_quarantine(parsed), quarantine, batch_id)

    run_available(read_arrivals(spark, source, "weather_landing", max_files), handle, checkpoint)


def landing_records_view(spark: SparkSession, table: str) -> DataFrame | None:
    view = merged_view(spark, table, ["city", "timestamp"], ["landed_at", "landing_id", "position"])
    if view is None:
        return None
    return view.select("city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation", "landing_id")


# --- NDVI of arriving scenes --------------------------------------------------------------------------

# Scene ids (8 bytes each) up to which a micro-batch's ids are broadcast to the pixel scan.
MAX_BROADCAST_SCENES = 1_000_000


def pixels_of(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """The pixels of `scenes`, or a superset within their range of ids when there are too many to broadcast.

    The range reaches the Parquet scan, which skips row groups outside it.
    """
    ids = scenes.select("scene_id").distinct()
    low, high, n = ids.agg(F.min("scene_id"), F.max("scene_id"), F.count("*")).first()
    near = pixels.where(F.col("scene_id").between(low, high))
    return near.join(F.broadcast(ids), "scene_id", "left_semi") if n <= MAX_BROADCAST_SCENES else near


def scene_ndvi_stream(spark: SparkSession, source: str, pixels: DataFrame, sites: DataFrame, table: str,
                      checkpoint: str, max_files: int | None = None) -> None:
    """NDVI per farm for each scene as the catalogue receives it, late scenes included.

    Pixels and the farm list are static tables. Each scene is matched and
    summarised in the micro-batch that brings it; no date filter or cap.
    The pixel table's crowded scenes are found once, not per micro-batch, and
    only pixels of the micro-batch's own scenes are shuffled.
    """
    shared_dir(spark)
    hot = hot_key_parts(pixels, ["scene_id"]).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = veg.matched_scenes(batch, sites).checkpoint()
        stats = veg.zonal_stats(clip_pixels(pixels_of(pixels, kept), kept, hot=hot, reduce=distinct_pixels), repeats=False)
        out = kept.join(stats, ["city", "scene_id"], "left").select(
            "city", "scene_id", format_day("acquired_at").alias("date"), "ndvi_mean",
            F.coalesce(F.col("valid_pixels"), F.lit(0)).cast("bigint").alias("pixel_count"),
        )
        write_batch(out, table, batch_id)

    run_available(read_arrivals(spark, source, "scenes", max_files), handle, checkpoint)
    hot.unpersist()


def scene_ndvi_view(spark: SparkSession, table: str) -> DataFrame | None:
    rows = read_batches(spark, table)
    return None if rows is None else rows.drop("batch_id")
