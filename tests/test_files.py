"""File-based jobs: round trips through the collectors' file shapes, and ingestion runs."""

import json
import os

import pytest
from pyspark.sql import functions as F

import compare as C
from agrolens.operators import exports as ex
from agrolens.operators import vegetation as veg
from agrolens.plans import features, files
from agrolens.plans import expected_sql as sql
from agrolens.sources.documents import read_archive_responses
from agrolens.sources.locations import load_locations
from agrolens.sources.schemas import ARCHIVE_BODY
from agrolens.sources.tables import read_table


def _write_documents(df, key, folder):
    """One text file per `key` value holding that row's `value` (a whole JSON document)."""
    df.select(key, "value").write.partitionBy(key).text(folder)


def test_feature_table_from_files_equals_table_job(spark, data_root, out):
    d = os.path.join(data_root, "sf0.001")
    exports = ex.parse_exports(ex.latest_exports(read_table(spark, d, "ndvi_exports"))).where("parses")
    raw = read_table(spark, d, "ndvi_exports").join(exports.select("doc_id"), "doc_id", "left_semi")
    _write_documents(raw.select("doc_id", F.col("body").alias("value")), "doc_id", f"{out}/ndvi")
    rec = read_table(spark, d, "hourly_records").withColumn("_y", F.substring("timestamp", 1, 4))
    cols = ["city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation"]
    docs = rec.groupBy("city", "_y").agg(
        F.to_json(F.collect_list(F.struct(*cols)), {"ignoreNullFields": "false"}).alias("value"))
    docs = docs.withColumn("k", F.concat_ws("_", "city", "_y"))
    _write_documents(docs, "k", f"{out}/weather")
    got = files.build_features(spark, f"{out}/ndvi/*/*.txt", f"{out}/weather/*/*.txt", f"{out}/features")
    want = features.feature_table_build(spark, d, f"{out}/table")
    assert C.spark_rows(got) == C.spark_rows(want)


def test_json_to_parquet_and_daily_layers_from_files(spark, data_root, out):
    d = os.path.join(data_root, "odd")
    read_table(spark, d, "daily_weather").write.json(f"{out}/daily")
    conv = files.json_to_parquet(spark, f"{out}/daily", f"{out}/parquet")
    assert conv.count() == read_table(spark, d, "daily_weather").count()
    gold = files.weather_medallion_files(spark, f"{out}/daily", f"{out}/silver", f"{out}/gold")
    assert C.spark_rows(gold) == C.duck_rows(C.duck(d), sql.WEATHER_MEDALLION)


def test_load_locations_from_yaml(spark, out):
    path = f"{out}/locations.yml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("locations:\n  - {name: A, lat: 1, lon: 1}\n  - {name: B, lat: 2, lon: 2}\n"
                 "  - {name: A, lat: 3, lon: 3}\n")
    sites = load_locations(spark, path)
    assert [tuple(r) for r in sites.collect()] == [(0, "A", 1.0, 1.0), (1, "B", 2.0, 2.0), (2, "A", 3.0, 3.0)]
    with open(f"{out}/empty.yml", "w", encoding="utf-8") as fh:
        fh.write("other: 1\n")
    assert load_locations(spark, f"{out}/empty.yml").count() == 0


def test_archive_responses_from_plain_city_folders(spark, out):
    # Made-up documents for the test, in folders named like cities.
    for city in ["El Jadida", "Fès", "a+b"]:
        os.makedirs(f"{out}/raw/{city}")
        with open(f"{out}/raw/{city}/{city}_weather_2024-01-01_2024-01-31.json", "w", encoding="utf-8") as fh:
            fh.write(json.dumps({"latitude": 1.0, "hourly": {"time": ["2024-01-01T00:00"]}}) + "\n")
    got = sorted(r.city for r in read_archive_responses(spark, f"{out}/raw", ARCHIVE_BODY).collect())
    assert got == sorted(["El Jadida", "Fès", "a+b"])


def test_zonal_guard_fails_above_max_pixels(spark):
    pixels = spark.createDataFrame([(1, 0.0, 0.0, 1, 2), (1, 0.0, 0.0001, 1, 2)],
                                   "scene_id long, lat double, lon double, b4 int, b8 int")
    matches = spark.createDataFrame([("A", 1, 0.0, 0.0)], "city string, scene_id long, lat double, lon double")
    from agrolens.operators.spatial import clip_pixels

    assert veg.zonal_stats(clip_pixels(pixels, matches), max_pixels=2).count() == 1
    with pytest.raises(Exception, match="max_pixels"):
        veg.zonal_stats(clip_pixels(pixels, matches), max_pixels=1).collect()


def _make_transport():
    """A made-up transport for the test: a fixed current-conditions body, tiles by URL length.

    Built inside a function so Spark ships it to Python workers by value.
    """

    def transport(url):
        if "current.example" in url:
            return 200, b'{"dt": 1709247600, "main": {"temp": 12.5, "humidity": 40, "pressure": 1010}}', None
        return (200 if len(url) % 2 else 404), b"\xff\xd8made-up", None

    return transport


def test_current_ingest_keeps_snapshot_per_farm(spark, data_root, out):
    sites = read_table(spark, os.path.join(data_root, "sf0.001"), "farm_sites")
    snap = files.ingest_current_weather(spark, sites, _make_transport(), out, partitions=2).collect()
    farms = veg.farm_areas(sites).count()
    assert len(snap) == farms
    assert {r.timestamp for r in snap} == {"2024-02-29T23:00:00Z"}
    again = files.ingest_current_weather(spark, sites, _make_transport(), out, partitions=2).collect()
    assert len(again) == farms


def test_imagery_ingest_lands_tiles_and_local_tifs(spark, data_root, out):
    sites = read_table(spark, os.path.join(data_root, "sf0.001"), "farm_sites")
    os.makedirs(f"{out}/tif")
    for name in ["a.tif", "b.TIF"]:
        with open(f"{out}/tif/{name}", "wb") as fh:
            fh.write(b"II*\x00")
    landed = files.ingest_imagery(spark, sites, _make_transport(), f"{out}/tif", f"{out}/img", partitions=2).collect()
    local = [r for r in landed if r.city is None]
    assert [r.filename for r in local] == ["a.tif"]
    assert all(r.length == len(r.content) for r in landed)


def _archive_transport(fail_on: str | None = None):
    """A made-up archive service for the test: two hours per request; `fail_on` in a URL gives HTTP 500."""

    def transport(url):
        if fail_on and fail_on in url:
            return 500, b'{"error": true, "reason": "made up"}', None
        start = url.split("start_date=")[1][:10]
        body = ('{"latitude": 1.0, "longitude": 2.0, "hourly": {"time": ["%sT00:00", "%sT01:00"], '
                '"temperature_2m": [1.5, null], "relative_humidity_2m": [50, 51], "rain": [0, 0], '
                '"wind_speed_10m": [3, 4], "precipitation": [0, 0.2]}}') % (start, start)
        return 200, body.encode(), None

    return transport


def test_archive_ingest_lands_and_flattens(spark, out):
    from agrolens.plans.ingest import ingest_weather_archive
    from agrolens.sources.schemas import TABLES

    sites = spark.createDataFrame([(0, "Fès", 33.0, -5.0), (1, "a+b", 34.0, -6.0), (2, "x", None, 1.0)],
                                  TABLES["farm_sites"])
    records = ingest_weather_archive(spark, sites, _archive_transport(), out, partitions=2).collect()
    assert len(records) == 2 * 2 * 2
    assert {r.city for r in records} == {"Fès", "a+b"}
    assert sum(r.temperature is None for r in records) == 4
    from agrolens.sources.documents import read_landed_responses

    assert read_landed_responses(spark, f"{out}/raw").count() == 4
    with pytest.raises(Exception, match="aborted"):
        ingest_weather_archive(spark, sites, _archive_transport("latitude=34.0000"), f"{out}/again", partitions=2)


def test_image_snapshot_replaces_same_names_only(spark, out):
    import datetime as dt

    from agrolens.operators.sinks import land_images

    schema = "city string, filename string, fetched_at timestamp, file_id bigint, length bigint, content binary"
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = spark.createDataFrame([("A", "a.jpg", t0, 1, 1, b"1"), (None, "x.tif", t0, 2, 1, b"2"), ("B", "b.jpg", t1, 3, 1, b"3")],
                                schema)
    land_images(old, f"{out}/v1")
    new = spark.createDataFrame([("A", "a.jpg", t1, 4, 2, b"44"), (None, "x.tif", t1, 5, 2, b"55"), ("B", "b.jpg", t0, 6, 2, b"66")], schema)
    snap = land_images(new, f"{out}/v2", spark.read.parquet(f"{out}/v1"))
    got = sorted((r.city or "", r.filename, bytes(r.content)) for r in snap.collect())
    assert got == [("", "x.tif", b"55"), ("A", "a.jpg", b"44"), ("B", "b.jpg", b"3")]
