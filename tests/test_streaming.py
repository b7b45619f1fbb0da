"""Streaming jobs: files arrive in two waves with a restart between; results equal the batch jobs."""

import datetime as dt
import json
import os
import random

import duckdb
from pyspark.sql import functions as F

import compare as C
from agrolens.plans import current, imagery, weather
from agrolens.plans import expected_sql as sql
from agrolens.sources.tables import read_table
from agrolens.sources.schemas import TABLES
from agrolens.streaming import alerts, jobs
from agrolens.streaming.batches import write_batch


def _arrive(spark, data_dir, table, arrival, source, wave):
    """Write the rows of `table` in the given half (0 or 1) of its arrival quarters, oldest first."""
    df = read_table(spark, data_dir, table).withColumn(
        "_q", F.concat(F.year(arrival), F.lit("-Q"), F.quarter(arrival)))
    quarters = sorted(r[0] for r in df.select("_q").distinct().collect() if r[0] is not None)
    half = len(quarters) // 2
    for q in (quarters[:half] if wave == 0 else quarters[half:]):
        df.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{source}/{q}")


def _two_waves(spark, data_dir, table, arrival, out, run):
    for wave in (0, 1):
        _arrive(spark, data_dir, table, arrival, f"{out}/source", wave)
        run(f"{out}/source")


def test_snapshot_stream_equals_batch_snapshot(spark, data_root, out):
    d = os.path.join(data_root, "sf0.001")
    _two_waves(spark, d, "current_readings", "requested_at", out,
               lambda src: jobs.current_snapshot_stream(spark, src, f"{out}/t", f"{out}/ck", 1))
    got = C.spark_rows(jobs.current_snapshot_view(spark, f"{out}/t"))
    assert got == C.spark_rows(current.current_weather_ingest(spark, d, f"{out}/batch"))


def test_hourly_stream_counts_each_delivery_once(spark, data_root, out):
    d = os.path.join(data_root, "sf0.001")
    _two_waves(spark, d, "current_readings", "requested_at", out,
               lambda src: jobs.current_hourly_stream(spark, src, f"{out}/t", f"{out}/ck", 1))
    got = C.spark_rows(jobs.current_hourly_view(spark, f"{out}/t"))
    assert got == C.duck_rows(C.duck(d), sql.CURRENT_WEATHER_HOURLY_STREAM)


def test_image_stream_equals_batch_landing(spark, data_root, out):
    d = os.path.join(data_root, "sf0.01")
    _two_waves(spark, d, "image_files", "fetched_at", out,
               lambda src: jobs.imagery_stream(spark, src, f"{out}/t", f"{out}/rej", f"{out}/ck", 1))
    got = C.spark_rows(jobs.imagery_view(spark, f"{out}/t"))
    assert got == C.spark_rows(imagery.imagery_ingest(spark, d, f"{out}/batch"))


def test_landing_stream_equals_merged_table(spark, data_root, out):
    d = os.path.join(data_root, "sf0.001")
    _two_waves(spark, d, "weather_landing", "landed_at", out,
               lambda src: jobs.landing_records_stream(spark, src, f"{out}/t", f"{out}/q", f"{out}/ck", 1))
    got = C.spark_rows(jobs.landing_records_view(spark, f"{out}/t"))
    assert got == C.spark_rows(weather.hourly_table_merge(spark, d, f"{out}/batch"))


def test_scene_stream_covers_late_scenes(spark, data_root, out):
    d = os.path.join(data_root, "sf0.001")
    pixels, sites = read_table(spark, d, "pixels"), read_table(spark, d, "farm_sites")
    _two_waves(spark, d, "scenes", "ingested_at", out,
               lambda src: jobs.scene_ndvi_stream(spark, src, pixels, sites, f"{out}/t", f"{out}/ck", 2))
    got = C.spark_rows(jobs.scene_ndvi_view(spark, f"{out}/t"))
    assert got == C.duck_rows(C.duck(d), sql.SCENE_STREAM_NDVI)


def test_replayed_batch_is_not_applied_twice(spark, out):
    rows = spark.createDataFrame([("A", 1)], "city string, v int")
    write_batch(rows, f"{out}/t", 7)
    write_batch(rows, f"{out}/t", 7)
    assert spark.read.parquet(f"{out}/t").count() == 1


def test_late_copy_never_replaces_newer_one(spark, out):
    import datetime as dt

    from agrolens.streaming.batches import merged_view

    new = spark.createDataFrame([("A", "f", dt.datetime(2024, 2, 1), 2)], "city string, filename string, fetched_at timestamp, file_id long")
    old = spark.createDataFrame([("A", "f", dt.datetime(2024, 1, 1), 1)], "city string, filename string, fetched_at timestamp, file_id long")
    write_batch(new, f"{out}/t", 0)
    write_batch(old, f"{out}/t", 1)
    view = merged_view(spark, f"{out}/t", ["city", "filename"], ["fetched_at", "file_id"]).collect()
    assert [r.file_id for r in view] == [2]


def test_compaction_keeps_the_view_unchanged(spark, data_root, out):
    from agrolens.streaming.batches import compact

    d = os.path.join(data_root, "sf0.001")
    keys, order = ["city", "timestamp"], ["landed_at", "landing_id"]
    _arrive(spark, d, "weather_landing", "landed_at", f"{out}/source", 0)
    jobs.landing_records_stream(spark, f"{out}/source", f"{out}/t", f"{out}/q", f"{out}/ck", 1)
    first = compact(spark, f"{out}/t", keys, order)
    assert first is not None and compact(spark, f"{out}/t", keys, order) == first
    _arrive(spark, d, "weather_landing", "landed_at", f"{out}/source", 1)
    jobs.landing_records_stream(spark, f"{out}/source", f"{out}/t", f"{out}/q", f"{out}/ck", 1)
    want = C.spark_rows(weather.hourly_table_merge(spark, d, f"{out}/batch"))
    assert C.spark_rows(jobs.landing_records_view(spark, f"{out}/t")) == want
    assert compact(spark, f"{out}/t", keys, order) >= first
    assert C.spark_rows(jobs.landing_records_view(spark, f"{out}/t")) == want


def test_alerts_follow_late_readings_in_any_order_and_across_restarts(spark, tmp_path):
    """Made-up readings, every half day over 40 days, arrive in several orders; some observations come up to six days late."""
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    calls = []
    for i in range(160):
        city, temp = f"farm {i % 2}", rng.choice([-5.0, -1.0, -1.0, 0.0, 12.0, 31.0, 35.0, None])
        seen = start + dt.timedelta(hours=6 * i)
        asked = seen + dt.timedelta(days=rng.choice([0, 0, 0, 2, 6]))
        body = json.dumps({"dt": seen.timestamp(), "main": {"temp": temp}})
        calls += [(2 * i, city, 1.0, 1.0, asked, 200, None, body)] + [(2 * i + 1, city, 1.0, 1.0, asked, 200, None, body)] * (i % 5 == 0)
    rows = spark.createDataFrame(calls, TABLES["current_readings"])
    rows.write.parquet(f"{tmp_path}/all/current_readings.parquet")
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW current_readings AS SELECT * FROM read_parquet('{tmp_path}/all/current_readings.parquet/*.parquet')")
    want = C.duck_rows(con, sql.TEMPERATURE_ALERTS)
    assert {r[2] for r in want} == {"frost", "heat"} and max(r[5] for r in want) > 1
    by_request = sorted(calls, key=lambda c: c[4])
    for n, order in enumerate((by_request, by_request[::-1], rng.sample(calls, len(calls)))):
        base = f"{tmp_path}/{n}"
        for wave in range(3):  # a stop and a restart between waves
            part = order[wave * len(order) // 3 : (wave + 1) * len(order) // 3]
            spark.createDataFrame(part, TABLES["current_readings"]).repartition(2).write.parquet(f"{base}/source/{wave}")
            alerts.temperature_alert_stream(spark, f"{base}/source", f"{base}/table", f"{base}/checkpoint", 1, late_days=50, slice_days=9)
        got = C.spark_rows(alerts.temperature_alert_view(spark, f"{base}/table"))
        assert got == want, C.diff(got, want)
        assert alerts.late_alert_readings(spark, f"{base}/table").count() == 0


def test_readings_after_the_last_date_are_listed_and_change_nothing(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    body = lambda day, temp: json.dumps({"dt": at(day).timestamp(), "main": {"temp": temp}})
    calls = [(1, "a", at(0), body(0, -3)), (2, "a", at(60), body(60, -4)), (3, "a", at(61), body(1, 5)), (4, "a", at(61), body(59, 5))]
    for i, (reading, city, asked, text) in enumerate(calls):  # one wave per made-up call
        row = [(reading, city, 1.0, 1.0, asked, 200, None, text)]
        spark.createDataFrame(row, TABLES["current_readings"]).write.parquet(f"{tmp_path}/source/{i}")
        alerts.temperature_alert_stream(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/checkpoint", slice_days=2)
    assert [r.reading_id for r in alerts.late_alert_readings(spark, f"{tmp_path}/table").collect()] == [3]
    assert sorted(r.first_reading_id for r in alerts.temperature_alert_view(spark, f"{tmp_path}/table").collect()) == [1, 2]


def test_alert_state_does_not_grow_with_every_farm(spark, tmp_path):
    """Many made-up farms with one reading each share state entries, and each still gets its own alert."""
    asked = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"dt": asked.timestamp(), "main": {"temp": -2}})
    calls = [(i, f"farm {i}", 1.0, 1.0, asked, 200, None, body) for i in range(900)]
    spark.createDataFrame(calls, TABLES["current_readings"]).write.parquet(f"{tmp_path}/source/0")
    alerts.temperature_alert_stream(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    found = alerts.temperature_alert_view(spark, f"{tmp_path}/table").collect()
    assert sorted((r.first_reading_id, r.city, r.readings) for r in found) == [(i, f"farm {i}", 1) for i in range(900)]
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() <= alerts.FARM_GROUPS
