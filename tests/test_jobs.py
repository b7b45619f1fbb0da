"""Job-level properties: restarts, increments, sinks, approximations, remote calls and plans."""

import os

import pytest
from pyspark.sql import functions as F

import compare as C
from agrolens.operators import vegetation as veg
from agrolens.operators.sinks import (
    feature_collection_documents,
    land_archive_responses,
    write_json_records,
    write_missing_units,
)
from agrolens.plans import features, model, vegetation, weather
from agrolens.plans import expected_sql as sql
from agrolens.plans.ingest import planned_requests
from agrolens.sources.documents import read_landed_responses
from agrolens.sources.fetch import fetch_payloads
from agrolens.sources.images import read_images
from agrolens.sources.tables import read_table


def _dir(data_root, scale="sf0.01"):
    return os.path.join(data_root, scale)


def test_feature_table_resumes_after_stops(spark, data_root, out):
    d = _dir(data_root, "sf0.1")
    rows = features.feature_rows(spark, d).withColumn("year", F.year("date")).persist()
    want = C.spark_rows(rows.select(*features.FEATURE_COLUMNS))
    units = sorted(map(tuple, rows.select("city", "year").distinct().collect()))
    assert len(units) >= 2
    table = f"{out}/features"
    first = rows.join(spark.createDataFrame(units[:1], "city string, year int"), ["city", "year"], "left_semi")
    write_missing_units(spark, first, table, ["city", "year"], features.FEATURE_SCHEMA)
    # A stop in the middle of a later write: the unit is recorded as intended,
    # and only part of its rows reached the table.
    partial = rows.join(spark.createDataFrame(units[1:2], "city string, year int"), ["city", "year"], "left_semi")
    spark.createDataFrame(units[1:2], "city string, year int").write.mode("append").parquet(f"{table}/_intent")
    partial.limit(1).write.mode("append").partitionBy("city", "year").parquet(table)
    for _ in range(2):
        stored = write_missing_units(spark, rows, table, ["city", "year"], features.FEATURE_SCHEMA)
        assert C.spark_rows(stored.select(*features.FEATURE_COLUMNS)) == want


def test_ndvi_series_increment_adds_only_missing_city_years(spark, data_root, out):
    d = _dir(data_root)
    scenes, pixels, sites = (read_table(spark, d, t) for t in ("scenes", "pixels", "farm_sites"))
    series = veg.ndvi_scene_series(scenes, pixels, sites).withColumn("year", F.substring("date", 1, 4).cast("int"))
    series = series.persist()
    table = f"{out}/series"
    some = series.where(F.col("year") == 2023)
    some.write.partitionBy("city", "year").parquet(table)
    before = {f for f in os.listdir(table) if not f.startswith((".", "_"))}
    got = vegetation.extend_ndvi_series(spark, scenes, pixels, sites, table)
    want = C.duck_rows(C.duck(d), sql.NDVI_SCENE_SERIES)
    assert C.spark_rows(got) == want
    again = vegetation.extend_ndvi_series(spark, scenes, pixels, sites, table)
    assert C.spark_rows(again) == want
    assert before <= {f for f in os.listdir(table) if not f.startswith((".", "_"))}


def test_new_ndvi_series_table_has_one_folder_per_run(spark, data_root, out):
    d = _dir(data_root)
    scenes, pixels, sites = (read_table(spark, d, t) for t in ("scenes", "pixels", "farm_sites"))
    want = C.duck_rows(C.duck(d), sql.NDVI_SCENE_SERIES)
    table = f"{out}/series"
    vegetation.extend_ndvi_series(spark, scenes.where(F.year("acquired_at") == 2023), pixels, sites, table)
    first = sorted(os.listdir(f"{table}/run=0"))
    for _ in range(2):
        assert C.spark_rows(vegetation.extend_ndvi_series(spark, scenes, pixels, sites, table)) == want
        assert sorted(os.listdir(table)) == ["run=0", "run=1"]
        # A run that stopped before its end lacks this mark and is done again.
        os.remove(f"{table}/run=1/_SUCCESS")
    assert sorted(os.listdir(f"{table}/run=0")) == first


def test_json_records_rewrite_only_their_partition(spark, out):
    path = f"{out}/records"
    df = spark.createDataFrame([("A", "2023", 1.0), ("A", "2024", 2.0), ("B", "2024", 3.0)], "city string, year string, v double")
    write_json_records(df, path, ["city", "year"])
    write_json_records(spark.createDataFrame([("A", "2024", 9.0)], "city string, year string, v double"), path,
                       ["city", "year"])
    got = sorted(map(tuple, spark.read.json(path).select("city", F.col("year").cast("string"), "v").collect()))
    assert got == [("A", "2023", 1.0), ("A", "2024", 9.0), ("B", "2024", 3.0)]


def test_landed_responses_keep_city_names(spark, out):
    # Made-up documents for the test; city names with an accent, a space and a plus sign.
    names = ["El Jadida", "Fès", "a+b"]
    body = '{"latitude": 1.0, "hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1]}}'
    df = spark.createDataFrame([(n, "2024-01-01", "2024-01-31", body) for n in names],
                               "city string, start_date string, end_date string, body string")
    land_archive_responses(df, f"{out}/raw")
    back = read_landed_responses(spark, f"{out}/raw")
    assert sorted(r.city for r in back.collect()) == sorted(names)
    assert all(r.is_object for r in back.collect())


def test_tif_listing_is_case_sensitive_and_flat(spark, out):
    folder = f"{out}/images"
    os.makedirs(f"{folder}/sub")
    for name in ["a.tif", "b.TIF", "c.tiff", "d.jpg", "sub/e.tif"]:
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(b"\x00\x01")
    assert [r.filename for r in read_images(spark, folder).collect()] == ["a.tif"]


def test_feature_collection_documents_write_nulls(spark):
    df = spark.createDataFrame([("A", 2024, "2024-01-02", 2, None), ("A", 2024, "2024-01-01", 1, 0.5)],
                               "city string, year int, date string, scene_id long, ndvi_mean double")
    doc = feature_collection_documents(df, ["city", "year"], ["city", "date", "ndvi_mean"], ["date", "scene_id"])
    text = doc.first().document
    assert text.startswith('{"type":"FeatureCollection","features":[{"type":"Feature","geometry":null')
    assert text.index("2024-01-01") < text.index("2024-01-02") and '"ndvi_mean":null' in text


def test_ndvi_quantiles_within_rank_tolerance(spark, data_root):
    d = _dir(data_root)
    got = {(r.city, r.year): r for r in vegetation.ndvi_quantiles_city_year(spark, d).collect()}
    px = veg.valid_pixel_ndvi(read_table(spark, d, "scenes"), read_table(spark, d, "pixels"),
                              read_table(spark, d, "farm_sites"))
    groups = {}
    for r in px.collect():
        groups.setdefault((r.city, r.year), []).append(r.ndvi)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].pixels == n
        for q, v in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_pixel_coverage_within_five_percent(spark, data_root):
    d = _dir(data_root)
    got = {r.city: r.positions for r in vegetation.pixel_coverage_approx(spark, d).collect()}
    exact = vegetation.clipped_pixels(spark, d).groupBy("city").agg(
        F.countDistinct("lat", "lon").alias("n")).collect()
    assert set(got) == {r.city for r in exact}
    for r in exact:
        assert abs(got[r.city] - r.n) <= 0.05 * r.n


def test_temperature_quantiles_counts_match_expected_sql(spark, data_root):
    d = _dir(data_root)
    got = {(r.city, r.month): r.hours for r in weather.temperature_quantiles_city_month(spark, d).collect()}
    want = {(r[0], r[1]): r[2] for r in C.duck(d).sql(sql.TEMPERATURE_HOURS_CITY_MONTH).fetchall()}
    assert got == want


def test_fetch_records_every_call_and_never_crashes(spark, data_root):
    # A made-up transport for the test: the outcome depends only on the URL.
    def transport(url):
        n = len(url) % 4
        if n == 0:
            raise ConnectionError("made up")
        return (200 if n == 1 else 404), b"{}", None

    reqs = planned_requests(spark, read_table(spark, _dir(data_root), "farm_sites"))
    got = fetch_payloads(reqs, transport, partitions=4).collect()
    assert len(got) == reqs.count()
    for r in got:
        n = len(r.url) % 4
        if n == 0:
            assert r.status is None and r.error == "ConnectionError"
        else:
            assert r.status == (200 if n == 1 else 404) and r.error is None


def test_model_scores_held_out_days(spark, data_root):
    d = _dir(data_root, "sf0.1")
    if not os.path.isdir(d):
        pytest.skip("no sf0.1 tables")
    scored = model.ndvi_from_weather_model(spark, d).collect()
    assert scored, "some farm-days are held out"
    rmse = (sum(r.residual ** 2 for r in scored) / len(scored)) ** 0.5
    base = (sum((r.baseline - r.ndvi_mean) ** 2 for r in scored) / len(scored)) ** 0.5
    assert rmse == rmse and rmse <= 1.05 * base
    rows = model.training_rows(features.feature_table_daily(spark, d))
    split = {(r.city, r.date): r.split for r in rows.collect()}
    assert {(r.city, r.date) for r in scored} == {k for k, v in split.items() if v == "holdout"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [vegetation.zonal_pixel_stats, vegetation.scene_farm_matches,
                                 weather.hourly_gaps, features.city_year_summary,
                                 weather.weather_stress_days])
def test_plans_have_no_cartesian_or_python(spark, data_root, job):
    plan = _plan(job(spark, _dir(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_bodies_are_parsed_once(spark, data_root):
    from agrolens.operators import weather as w

    plan = _plan(w.archive_records(read_table(spark, _dir(data_root, "sf0.001"), "weather_landing")))
    assert plan.count("from_json") == 1


def test_pixel_join_is_salted_and_keeps_dedup_local(spark, data_root):
    d = _dir(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(vegetation.zonal_pixel_stats(spark, d))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "_salt" in plan and "SortMergeJoin" in plan


def test_hourly_merge_rewrites_only_cities_with_new_landings(spark, data_root, out):
    d = _dir(data_root)
    landings = read_table(spark, d, "weather_landing")
    want = C.duck_rows(C.duck(d), sql.HOURLY_TABLE_MERGE)
    cols = ["city", "timestamp", "temperature", "humidity", "wind_speed", "precipitation", "landing_id"]
    first = landings.where(F.col("landed_at") < F.lit("2024-06-01").cast("timestamp"))
    weather.merge_landed_hourly(spark, first, f"{out}/t")
    # A stop before the ledger was written: the partitions are redone.
    spark.createDataFrame([], "landing_id bigint").write.mode("overwrite").parquet(f"{out}/t/_merged")
    got = weather.merge_landed_hourly(spark, landings, f"{out}/t").select(*cols)
    assert C.spark_rows(got) == want
    listing = sorted(os.listdir(f"{out}/t"))
    again = weather.merge_landed_hourly(spark, landings, f"{out}/t").select(*cols)
    assert C.spark_rows(again) == want
    assert sorted(os.listdir(f"{out}/t")) == listing


def test_weather_stress_days_on_hand_made_rows(spark, out):
    # Made-up hourly readings for one farm: thresholds hit exactly, repeats, gaps and bad timestamps.
    rows = [
        ("Farm A", "2024-01-05T03:00", -0.5, 80.0, 2.0, 0.4),
        ("Farm A", "2024-01-05T03:00", -0.5, 80.0, 2.0, 0.4),   # exact repeat, counted once
        ("Farm A", "2024-01-05T14:00", 4.0, 60.0, 3.0, 0.4),    # 0.8 mm: not a wet day
        ("Farm A", "2024-01-06T02:00", 0.0, 90.0, 1.0, 1.0),    # exactly 0 °C is no frost; 1 mm is wet
        ("Farm A", "2024-01-07T09:00", None, 70.0, 1.0, None),  # no temperature, no rain figure
        ("Farm A", "2024-01-08T25:00", -9.0, 70.0, 1.0, 9.0),   # invalid hour, dropped
        ("Farm A", "n/a", -9.0, 70.0, 1.0, 9.0),                # invalid timestamp, dropped
        ("Farm A", "2024-07-01T13:00", 30.0, 30.0, 4.0, 0.0),   # exactly 30 °C is no heat
        ("Farm A", "2024-07-02T13:00", 30.5, 30.0, 4.0, 0.0),
        ("Farm A", "2024-07-02T14:00", 31.0, 28.0, 4.0, 0.0),
        ("Farm B", "2024-07-02T14:00", -1.0, 28.0, 4.0, 2.5),
    ]
    schema = "city string, timestamp string, temperature double, humidity double, wind_speed double, " \
             "precipitation double"
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/hourly_records.parquet")
    got = {(r.city, r.month): (r.days, r.frost_days, r.heat_days, r.wet_days, r.precipitation_sum)
           for r in weather.weather_stress_days(spark, out).collect()}
    assert got.keys() == {("Farm A", "2024-01"), ("Farm A", "2024-07"), ("Farm B", "2024-07")}
    days, frost, heat, wet, rain = got[("Farm A", "2024-01")]
    assert (days, frost, heat, wet) == (3, 1, 0, 1) and abs(rain - 1.8) < 1e-9
    assert got[("Farm A", "2024-07")] == (2, 0, 1, 0, 0.0)
    assert got[("Farm B", "2024-07")] == (1, 1, 0, 1, 2.5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scene_filter_before_pixels_equals_filtering_the_series(spark, data_root, scale):
    d = _dir(data_root, scale)
    scenes, pixels, sites = (read_table(spark, d, t) for t in ("scenes", "pixels", "farm_sites"))
    cond = F.col("cloud_cover") <= 20.0
    early = veg.ndvi_scene_series(scenes, pixels, sites, keep=("cloud_cover",), where=cond)
    late = veg.ndvi_scene_series(scenes, pixels, sites, keep=("cloud_cover",)).where(cond)
    assert C.spark_rows(early) == C.spark_rows(late)


def test_wet_day_does_not_depend_on_summation_order(spark, out):
    # Made-up hourly rain for one day: 0.7 + 0.2 + 0.1 is 0.9999999999999999, while 0.1 + 0.2 + 0.7 is 1.0.
    rows = [("Farm C", f"2024-05-01T0{h}:00", 12.0, 50.0, 1.0, p) for h, p in enumerate([0.1, 0.2, 0.7])]
    schema = "city string, timestamp string, temperature double, humidity double, wind_speed double, " \
             "precipitation double"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{out}/hourly_records.parquet")
    assert [r.wet_days for r in weather.weather_stress_days(spark, out).collect()] == [1]


def test_pixels_are_made_distinct_before_they_are_repeated_per_farm(spark, data_root):
    plan = _plan(vegetation.monthly_ndvi_by_city(spark, _dir(data_root, "sf0.001")))
    keys = [line.split("functions=")[0] for line in plan.splitlines() if "Aggregate(keys=" in line and "b4#" in line.split("functions=")[0]]
    assert keys and not any("city#" in k for k in keys)
