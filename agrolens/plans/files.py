"""Jobs over JSON files as collectors export them, and ingestion with a remote transport.

These are the file-based entry points: yearly NDVI collection files and
hourly record files for the feature table, line-delimited JSON for the
Parquet conversion and the daily layers, and collection runs that call
remote services through a caller-supplied transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.time import hour_day, parse_day
from agrolens.operators import imagery as im
from agrolens.operators import requests as rq
from agrolens.operators import weather as w
from agrolens.operators.sinks import write_parquet_layer
from agrolens.operators.sites import farm_points
from agrolens.plans.features import FEATURE_COLUMNS, join_ndvi_weather, union_periods
from agrolens.session import ensure_utc
from agrolens.sources.documents import read_feature_collections, read_json_documents, read_json_records
from agrolens.sources.fetch import IMAGE_TIMEOUT_S, Transport, fetch_payloads
from agrolens.sources.images import read_images
from agrolens.sources.schemas import DAILY_RAW, HOURLY_RECORD, NDVI_COLLECTION, TABLES


def build_features(spark: SparkSession, ndvi_paths, weather_paths, out: str,
                   weather_is_document: bool = True) -> DataFrame:
    """The feature table from yearly NDVI collection files and hourly record files.

    NDVI files hold one feature collection each; weather files hold one
    indented array of records each (or, with `weather_is_document=False`,
    one record per line). Each side's yearly files are appended, then the
    sides are joined on city and day and written to `out` as Parquet.
    """
    ensure_utc(spark)
    ndvi_paths = [ndvi_paths] if isinstance(ndvi_paths, str) else list(ndvi_paths)
    weather_paths = [weather_paths] if isinstance(weather_paths, str) else list(weather_paths)
    feats = union_periods(*[read_feature_collections(spark, p, NDVI_COLLECTION) for p in ndvi_paths])
    ndvi = feats.select(F.coalesce("city", "properties.city").alias("city"),
                        parse_day(F.col("properties.date")).alias("date"), F.col("properties.ndvi_mean").alias("ndvi_mean"))
    read = read_json_documents if weather_is_document else read_json_records
    records = union_periods(*[read(spark, p, HOURLY_RECORD) for p in weather_paths])
    weather = records.select("city", hour_day("timestamp").alias("date"), "temperature", "humidity", "wind_speed",
                             "precipitation")
    write_parquet_layer(join_ndvi_weather(ndvi, weather), out)
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


def json_to_parquet(spark: SparkSession, paths, out: str, schema=None) -> DataFrame:
    """Convert line-delimited JSON to Parquet, keeping nested fields as they are."""
    write_parquet_layer(read_json_records(spark, paths, schema), out)
    return spark.read.parquet(out)


def weather_medallion_files(spark: SparkSession, paths, silver_out: str, gold_out: str) -> DataFrame:
    """Silver then gold daily layers from line-delimited daily-extreme files."""
    ensure_utc(spark)
    raw = read_json_records(spark, paths, DAILY_RAW)
    write_parquet_layer(w.silver_weather(raw), silver_out)
    write_parquet_layer(w.daily_temperature_means(spark.read.parquet(silver_out)), gold_out)
    return spark.read.parquet(gold_out)


def ingest_current_weather(spark: SparkSession, sites: DataFrame, transport: Transport, out: str,
                           partitions: int = 16) -> DataFrame:
    """Call current conditions for every farm and refresh the per-farm snapshot.

    Calls are stored once (`{out}/calls`); a farm whose call fails keeps its
    previous snapshot, and only farms with a newer accepted call are
    rewritten (`{out}/snapshot`, JSON partitioned by city). Of the stored
    calls, only those since the newest snapshot are read: this run's, and the
    last run's in case it was stopped half way.
    """
    from agrolens.plans.current import read_snapshot, upsert_snapshot

    ensure_utc(spark)
    reqs = rq.current_weather_requests(farm_points(sites))
    fetched = fetch_payloads(reqs, transport, partitions).select(
        F.monotonically_increasing_id().alias("reading_id"), "city", F.col("lat").alias("req_lat"),
        F.col("lon").alias("req_lon"), F.current_timestamp().alias("requested_at"), "status", "error",
        F.col("body").cast("string").alias("body"))
    fetched.write.mode("append").parquet(f"{out}/calls")
    calls = spark.read.schema(TABLES["current_readings"]).parquet(f"{out}/calls")
    stored = read_snapshot(spark, f"{out}/snapshot")
    newest = stored.agg(F.max("requested_at")).first()[0] if stored is not None else None
    if newest is not None:
        calls = calls.where(F.col("requested_at") >= F.lit(newest))
    return upsert_snapshot(spark, calls, f"{out}/snapshot").select(
        "city", "parcel_lat", "parcel_lon", "timestamp", "temp_c", "humidity_pct", "wind_speed_m_s", "pressure_hPa")


def ingest_imagery(spark: SparkSession, sites: DataFrame, transport: Transport, tif_dir: str | None, out: str,
                   partitions: int = 16) -> DataFrame:
    """Fetch one map tile per farm, add the folder's '*.tif' files, and land a new image snapshot.

    Tiles with any status but 200 are skipped; a transport error aborts the
    run. Each run adds its images to `{out}/images` and rewrites none. The
    snapshot returned is the latest copy per city and file name over all runs,
    so an image stays until a later run fetches it again.
    """
    ensure_utc(spark)
    tiles = rq.tile_fetch_requests(rq.tile_requests(farm_points(sites)))
    fetched = fetch_payloads(tiles, transport, partitions, timeout_s=IMAGE_TIMEOUT_S)
    routed = rq.enforce_no_abort(rq.route_image(fetched)).where(F.col("action") == "keep")
    images = routed.select("city", "filename", F.current_timestamp().alias("fetched_at"),
                           F.octet_length("body").cast("bigint").alias("length"), F.col("body").alias("content"))
    if tif_dir:
        local = read_images(spark, tif_dir).select(F.lit(None).cast("string").alias("city"), "filename",
                                                   F.current_timestamp().alias("fetched_at"), "length", "content")
        images = images.unionByName(local)
    images = images.withColumn("file_id", F.monotonically_increasing_id())
    images.write.mode("append").parquet(f"{out}/images")
    return im.latest_copies(spark.read.parquet(f"{out}/images")).drop("file_id")
