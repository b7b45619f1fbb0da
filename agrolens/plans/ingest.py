"""Collecting from remote services: plan requests, call them from Spark tasks, land the results.

The transport is supplied by the caller (a function from URL to
(status, body bytes, error)); it carries any access key, so no key ever
enters a table. Calls run in Spark tasks, and the number of partitions
bounds how many run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.operators import requests as rq
from agrolens.operators import weather as w
from agrolens.operators.sinks import land_archive_responses, write_json_records, write_parquet_layer
from agrolens.operators.sites import farm_points
from agrolens.session import ensure_utc
from agrolens.sources.fetch import ARCHIVE_TIMEOUT_S, Transport, fetch_payloads
from agrolens.sources.tables import read_table


def planned_requests(spark: SparkSession, sites: DataFrame, periods=rq.ARCHIVE_PERIODS) -> DataFrame:
    """Every request of the three feeds for the resolved farms: feed, city, url."""
    farms = farm_points(sites)
    archive = rq.weather_requests(farms, rq.periods_frame(spark, periods)).select(
        F.lit("archive").alias("feed"), "city", "url")
    current = rq.current_weather_requests(farms).select(F.lit("current").alias("feed"), "city", "url")
    tiles = rq.tile_fetch_requests(rq.tile_requests(farms)).select(F.lit("image").alias("feed"), "city", "url")
    return archive.unionByName(current).unionByName(tiles)


def fetch_all(spark: SparkSession, data_dir: str, transport: Transport, partitions: int = 16) -> DataFrame:
    """Call every planned request of the farms in `data_dir`'s location list; one row per call."""
    ensure_utc(spark)
    reqs = planned_requests(spark, read_table(spark, data_dir, "farm_sites"))
    return fetch_payloads(reqs, transport, partitions)


def ingest_weather_archive(spark: SparkSession, sites: DataFrame, transport: Transport, root: str,
                           periods=rq.ARCHIVE_PERIODS, partitions: int = 16) -> DataFrame:
    """Collect weather history per farm and period: land raw responses, then write hourly records.

    Any HTTP or transport error aborts the run before anything is landed;
    responses without usable hours are listed in `{root}/quarantine`.
    Responses are stored once (`{root}/responses`) and every later step
    reads the stored table, so task retries never repeat calls downstream.
    """
    farms = farm_points(sites)
    reqs = rq.weather_requests(farms, rq.periods_frame(spark, periods))
    fetched = fetch_payloads(reqs, transport, partitions, timeout_s=ARCHIVE_TIMEOUT_S)
    write_parquet_layer(fetched, f"{root}/responses")
    stored = rq.enforce_no_abort(rq.route_archive(spark.read.parquet(f"{root}/responses")))
    docs = stored.select("city", "start_date", "end_date", F.col("body").cast("string").alias("body"))
    land_archive_responses(docs, f"{root}/raw")
    parsed = w.parse_landings(stored.select(
        F.monotonically_increasing_id().alias("landing_id"),
        F.concat(F.lit("/data/raw/weather/"), F.col("path")).alias("path"),
        F.current_timestamp().alias("landed_at"), F.col("body").cast("string").alias("body")))
    write_parquet_layer(w.landing_quarantine(parsed), f"{root}/quarantine")
    records = w.hourly_rows(parsed.where("valid")).select(
        "city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation")
    write_json_records(records.withColumn("year", F.substring("timestamp", 1, 4)), f"{root}/records",
                       ["city", "year"])
    return records
