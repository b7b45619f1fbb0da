"""Jobs that update stored tables keep what earlier runs stored."""

import glob
import json

from agrolens.operators.exports import current_export_features
from agrolens.operators.sinks import write_partitions
from agrolens.plans.current import upsert_snapshot
from agrolens.plans.files import ingest_imagery
from agrolens.plans.weather import merge_landed_hourly, refresh_hourly_records


def landing(number: int, month: str, landed_at: str, temperature: float):
    # Made-up archive response of one hour.
    body = {"hourly": {"time": [f"2024-{month}-01T00:00"], "temperature_2m": [temperature], "relative_humidity_2m": [50],
                       "rain": [0.0], "wind_speed_10m": [1.0], "precipitation": [0.0]}}
    end = {"01": "31", "02": "29"}[month]
    return number, f"/data/raw/weather/Farm/Farm_weather_2024-{month}-01_2024-{month}-{end}.json", landed_at, json.dumps(body)


def merged(spark, table, *rows):
    df = spark.createDataFrame(rows, "landing_id bigint, path string, landed_at string, body string")
    out = merge_landed_hourly(spark, df.withColumn("landed_at", df["landed_at"].cast("timestamp")), table)
    return {(r["timestamp"], r["temperature"], r["landing_id"]) for r in out.collect()}


def test_merging_one_month_keeps_the_others(spark, out):
    table = f"{out}/hourly"
    january, february = landing(5, "01", "2024-03-05", 1.0), landing(6, "02", "2024-03-06", 2.0)
    merged(spark, table, january)
    both = {("2024-01-01T00:00", 1.0, 5), ("2024-02-01T00:00", 2.0, 6)}
    assert merged(spark, table, february) == both
    assert merged(spark, table, landing(4, "01", "2024-03-01", 9.0)) == both  # an older landing that comes late
    assert merged(spark, table, january, february) == both


def test_feature_city_comes_from_its_properties(spark):
    body = {"type": "FeatureCollection", "features": [{"id": "a", "city": "Wrong", "properties": {"city": "Right", "date": "2024-01-01", "ndvi_mean": 0.5}}]}
    df = spark.createDataFrame([(1, "p", json.dumps(body))], "doc_id bigint, path string, body string").selectExpr("*", "timestamp'2024-01-02' AS exported_at")
    assert [r.city for r in current_export_features(df).collect()] == ["Right"]


def test_images_stay_when_later_fetches_fail(spark, out):
    # Made-up services: the first answers every tile, the second none.
    sites = spark.createDataFrame([(1, "Farm", 33.0, -7.0)], "ordinal int, name string, lat double, lon double")
    first = ingest_imagery(spark, sites, lambda url: (200, b"tile", None), None, f"{out}/img", 1).collect()
    second = ingest_imagery(spark, sites, lambda url: (404, None, None), None, f"{out}/img", 1).collect()
    assert [bytes(r.content) for r in first] == [b"tile"]
    assert second == first


def test_a_rerun_rewrites_no_snapshot(spark, out):
    # A made-up call at a time that needs microseconds.
    body = {"coord": {"lat": 1.0, "lon": 2.0}, "dt": 1704067200, "main": {"temp": 1.0, "humidity": 50, "pressure": 1000}, "wind": {"speed": 1.0}}
    calls = spark.createDataFrame([(1, "Farm", 1.0, 2.0, 200, None, json.dumps(body))],
                                  "reading_id bigint, city string, req_lat double, req_lon double, status int, error string, body string")
    calls = calls.selectExpr("*", "timestamp'2024-01-01 00:00:00.123456' AS requested_at")
    assert upsert_snapshot(spark, calls, f"{out}/snapshot").count() == 1
    files = sorted(glob.glob(f"{out}/snapshot/city=Farm/*.json"))
    upsert_snapshot(spark, calls, f"{out}/snapshot")
    assert files and sorted(glob.glob(f"{out}/snapshot/city=Farm/*.json")) == files


def test_partition_files_follow_the_data(spark, out):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "cast(id % 5 AS string) AS city")
    write_partitions(rows, f"{out}/t", ["city"])
    assert len(glob.glob(f"{out}/t/city=*/*.parquet")) == 5


def test_many_small_partitions_are_written_by_several_tasks(spark, out):
    rows = spark.range(0, 200, 1, 4).selectExpr("id", "cast(id AS string) AS city")
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(least, None)
    write_partitions(rows, f"{out}/t", ["city"])
    files = glob.glob(f"{out}/t/city=*/part-*.parquet")
    assert len(files) == 200 and len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
    assert spark.conf.get(least, None) == before


def test_refreshed_records_keep_hours_no_landing_offers(spark, out):
    stored = spark.createDataFrame([("Farm", "2024-01-01T00:00", 7.0), ("Farm", "2023-01-01T00:00", 8.0), ("Farm", "2023-01-01T00:00", 8.0)],
                                   "city string, timestamp string, temperature double")
    stored = stored.selectExpr("*", "0D AS humidity", "0D AS wind_speed", "0D AS precipitation")
    for row in [landing(5, "01", "2024-03-05", 1.0), landing(6, "02", "2024-03-06", 2.0)]:
        df = spark.createDataFrame([row], "landing_id bigint, path string, landed_at string, body string")
        got = refresh_hourly_records(spark, stored, df.withColumn("landed_at", df["landed_at"].cast("timestamp")), f"{out}/t")
    assert sorted((r.timestamp, r.temperature, r.landing_id) for r in got.collect()) == [
        ("2023-01-01T00:00", 8.0, None), ("2023-01-01T00:00", 8.0, None), ("2024-01-01T00:00", 1.0, 5), ("2024-02-01T00:00", 2.0, 6)]


def test_refresh_takes_the_last_of_a_repeated_time_and_no_missing_one(spark, out):
    # A made-up response that gives one hour twice and one without a time.
    body = {"hourly": {"time": ["2024-01-01T00:00", None, "2024-01-01T00:00"], "temperature_2m": [1.0, 2.0, 3.0], "relative_humidity_2m": [50] * 3,
                       "wind_speed_10m": [1.0] * 3, "precipitation": [0.0] * 3}}
    path = landing(1, "01", "", 0.0)[1]
    landings = spark.createDataFrame([(1, path, json.dumps(body))], "landing_id bigint, path string, body string").selectExpr("*", "timestamp'2024-02-01' AS landed_at")
    stored = spark.createDataFrame([("Farm", "2024-01-01T00:00", 7.0)], "city string, timestamp string, temperature double")
    stored = stored.selectExpr("*", "0D AS humidity", "0D AS wind_speed", "0D AS precipitation")
    for _ in range(2):
        got = refresh_hourly_records(spark, stored, landings, f"{out}/t")
        assert [(r.timestamp, r.temperature, r.landing_id) for r in got.collect()] == [("2024-01-01T00:00", 3.0, 1)]
