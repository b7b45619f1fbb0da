"""Planning remote calls and routing their outcomes."""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.geo import tile_box, tile_xy
from agrolens.functions.text import WEATHER_LANDING_ROOT, fixed_decimals, request_url, tile_file_name, weather_landing_name
from agrolens.operators.imagery import is_accepted
from agrolens.operators.weather import latest_landings, parse_landings
from agrolens.sources.fetch import ARCHIVE_TIMEOUT_S, IMAGE_TIMEOUT_S

# Hourly variables requested from the weather archive, in request order.
ARCHIVE_VARIABLES = ["temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m", "precipitation"]
ARCHIVE_ENDPOINT = "https://archive.example/v1/archive"
CURRENT_ENDPOINT = "https://current.example/data/2.5/weather"
# Yearly archive periods, both ends inclusive.
ARCHIVE_PERIODS = [("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-12-31")]
TILE_ZOOM = 12
TILE_ENDPOINT = "https://tiles.example/wms"
# Image layer, format and size of one map tile request.
TILE_LAYER = "sentinel-2-l2a"
TILE_SIZE = 512

# Months for which farms need hourly weather.
ARCHIVE_MONTHS = ("2023-01", "2024-12")


def periods_frame(spark: SparkSession, periods) -> DataFrame:
    return spark.createDataFrame([(s, e) for s, e in periods], "start_date string, end_date string").select(
        F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date")
    )


def weather_requests(farms: DataFrame, periods: DataFrame, endpoint: str = ARCHIVE_ENDPOINT,
                     variables=ARCHIVE_VARIABLES) -> DataFrame:
    """One archive request per farm and period, with its URL and landing path.

    `farms` holds city, lat, lon. The period table is a handful of rows given
    by the caller, so it is broadcast; every farm is paired with every period
    by an equi-join on a constant key.
    """
    p = periods.withColumn("_k", F.lit(1))
    df = farms.withColumn("_k", F.lit(1)).join(F.broadcast(p), "_k").drop("_k")
    url = request_url(endpoint, [
        ("latitude", fixed_decimals("lat")), ("longitude", fixed_decimals("lon")),
        ("start_date", F.date_format("start_date", "yyyy-MM-dd")),
        ("end_date", F.date_format("end_date", "yyyy-MM-dd")),
        ("hourly", F.lit(",".join(variables))), ("timezone", F.lit("UTC")),
    ])
    return df.select("city", "lat", "lon", "start_date", "end_date", url.alias("url"),
                     weather_landing_name("city", "start_date", "end_date").alias("path"))


def months(first: str, last: str) -> list[tuple[str, str]]:
    """First and last day of every calendar month from `first` to `last` ('yyyy-MM')."""
    start, end = ((int(m[:4]) * 12 + int(m[5:]) - 1) for m in (first, last))
    return [(f"{m // 12}-{m % 12 + 1:02}-01", f"{m // 12}-{m % 12 + 1:02}-{monthrange(m // 12, m % 12 + 1)[1]}") for m in range(start, end + 1)]


def owed_archive_requests(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """The archive requests (city, start_date, end_date, path) whose latest landing is missing or unusable, with past attempts.

    Only the latest response of a path is parsed. Attempts are counted per
    path before the join, so a path fetched very often is one row.
    """
    usable = parse_landings(latest_landings(landings)).select("path", F.col("valid").alias("done"))
    tried = landings.groupBy("path").agg(F.count("*").alias("attempts")).join(usable, "path")
    return _owed(requests.withColumn("path", F.concat(F.lit(WEATHER_LANDING_ROOT), "path")), tried, ["path"], "archive", ARCHIVE_TIMEOUT_S)


def owed_image_requests(tiles: DataFrame, files: DataFrame) -> DataFrame:
    """The tile requests (city, filename) for which no image was accepted yet, with past attempts."""
    tried = files.where(F.col("source") == "wms").groupBy("city", F.col("filename").alias("path")).agg(
        F.count("*").alias("attempts"), F.max(is_accepted()).alias("done"))
    no_date = F.lit(None).cast("date")
    requests = tiles.select("city", no_date.alias("start_date"), no_date.alias("end_date"), F.col("filename").alias("path"))
    return _owed(requests, tried, ["city", "path"], "image", IMAGE_TIMEOUT_S)


def _owed(requests: DataFrame, tried: DataFrame, on: list[str], feed: str, timeout_s: int) -> DataFrame:
    open_ = requests.join(tried, on, "left").where(~F.coalesce("done", F.lit(False)))
    return open_.select(F.lit(feed).alias("feed"), "city", "start_date", "end_date", "path", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                        F.lit(timeout_s).alias("timeout_s"))


def current_weather_requests(farms: DataFrame, endpoint: str = CURRENT_ENDPOINT, units: str = "metric") -> DataFrame:
    """One current-conditions request per farm; the access key is added by the transport."""
    url = request_url(endpoint, [("lat", fixed_decimals("lat")), ("lon", fixed_decimals("lon")),
                                 ("units", F.lit(units))])
    return farms.select("city", "lat", "lon", url.alias("url"))


def tile_requests(farms: DataFrame, zoom: int = TILE_ZOOM) -> DataFrame:
    """One Web Mercator tile per farm: indices, box in metres and landing file name."""
    xy = tile_xy("lat", "lon", zoom)
    df = farms.select("city", "lat", "lon", xy["x"].alias("x"), xy["y"].alias("y"))
    box = tile_box("x", "y", zoom)
    return df.select(
        "city", "x", "y", box["min_x"].alias("min_x"), box["min_y"].alias("min_y"), box["max_x"].alias("max_x"),
        box["max_y"].alias("max_y"), tile_file_name("city", "lat", "lon").alias("filename"),
    )


def tile_fetch_requests(tiles: DataFrame, endpoint: str = TILE_ENDPOINT, size: int = TILE_SIZE) -> DataFrame:
    """A WMS 1.3.0 GetMap URL for each planned tile: one JPEG of its box in metres (EPSG:3857)."""
    bbox = F.concat_ws(",", *[F.format_string("%.2f", F.col(c)) for c in ["min_x", "min_y", "max_x", "max_y"]])
    url = request_url(endpoint, [
        ("SERVICE", F.lit("WMS")), ("VERSION", F.lit("1.3.0")), ("REQUEST", F.lit("GetMap")),
        ("LAYERS", F.lit(TILE_LAYER)), ("FORMAT", F.lit("image/jpeg")), ("CRS", F.lit("EPSG:3857")),
        ("BBOX", bbox), ("WIDTH", F.lit(str(size))), ("HEIGHT", F.lit(str(size))),
    ])
    return tiles.where(F.col("x").isNotNull()).select("city", "filename", url.alias("url"))


def route_current(calls: DataFrame) -> DataFrame:
    """Current feed policy: status below 400 is kept; HTTP and transport errors are skipped."""
    return calls.withColumn(
        "action", F.when(F.col("status").isNotNull() & (F.col("status") < 400), "keep").otherwise("skip")
    )


def route_image(fetches: DataFrame) -> DataFrame:
    """Image feed policy: 200 is kept, other statuses skipped, a transport error aborts."""
    return fetches.withColumn(
        "action", F.when(F.col("status").isNull(), "abort").when(F.col("status") == 200, "keep").otherwise("skip")
    )


def route_archive(fetches: DataFrame) -> DataFrame:
    """Archive feed policy: any HTTP error or transport error aborts the run."""
    return fetches.withColumn(
        "action", F.when(F.col("status").isNotNull() & (F.col("status") < 400), "keep").otherwise("abort")
    )


def enforce_no_abort(routed: DataFrame) -> DataFrame:
    """Fail the job if any routed row says 'abort'; the check is a filter, so it always runs."""
    return routed.where(
        F.when(F.col("action") == "abort", F.raise_error(F.lit("fetch aborted by feed policy"))).otherwise(True)
    )
