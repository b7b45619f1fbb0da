"""Operators on small hand-built rows, including NULLs, repeats and boundary cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from agrolens.functions import (
    epoch_to_iso,
    filter_date_range,
    format_day,
    normalized_difference,
    parse_day,
    tile_box,
    tile_xy,
)
from agrolens.operators import current as cur
from agrolens.operators import requests as rq
from agrolens.operators import sites as st
from agrolens.operators import vegetation as veg
from agrolens.operators import weather as w
from agrolens.operators.common import cap_per_group, latest_by
from agrolens.operators.spatial import clip_pixels
from agrolens.plans.features import join_ndvi_weather, union_periods
from agrolens.sources.schemas import TABLES


def test_normalized_difference(spark):
    df = spark.createDataFrame([(3000, 1000), (1000, 3000), (0, 0), (100, -40), (None, 5)], "b8 int, b4 int")
    got = [r[0] for r in df.select(normalized_difference("b8", "b4")).collect()]
    assert got == [0.5, -0.5, None, None, None]


def test_tile_indices_and_box(spark):
    df = spark.createDataFrame(
        [(33.5731, -7.5898), (34.0209, -6.8416), (31.634, -7.9999), (0.0, 0.0), (89.0, 0.0), (0.0, 180.0)],
        "lat double, lon double")
    xy = [tuple(r) for r in df.select(tile_xy("lat", "lon", 12).alias("t")).select("t.x", "t.y").collect()]
    assert xy == [(1961, 1642), (1970, 1635), (1956, 1668), (2048, 2048), (None, None), (None, None)]
    box = spark.createDataFrame([(1961, 1642)], "x long, y long").select(tile_box("x", "y", 12).alias("b")).first()["b"]
    assert [round(v, 2) for v in box] == [-851202.75, 3962495.55, -841418.81, 3972279.49]


def test_day_parsing_and_formatting(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("x",), ("",), ("31/12/2024",), ("2024-1-5",)],
                               "d string")
    assert [r[0] for r in df.select(parse_day("d")).collect()] == [dt.date(2024, 2, 29), None, None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 12, 30, 11, 0),)], "t timestamp")
    assert ts.select(format_day("t")).first()[0] == "2024-12-30"
    assert spark.range(1).select(epoch_to_iso(F.lit(1709247600))).first()[0] == "2024-02-29T23:00:00Z"


def test_date_range_end_is_exclusive_unless_asked(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 11, 0),)], "acquired_at timestamp")
    assert filter_date_range(df, "acquired_at", "2023-01-01", "2023-12-31").count() == 0
    assert filter_date_range(df, "acquired_at", "2023-01-01", "2023-12-31", inclusive_end=True).count() == 1


def test_cap_keeps_earliest_then_lowest_id(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(3, t), (1, t), (2, t)], "scene_id long, acquired_at timestamp").withColumn("k", F.lit(1))
    kept = cap_per_group(df, ["k"], ["acquired_at", "scene_id"], 2)
    assert sorted(r.scene_id for r in kept.collect()) == [1, 2]
    assert cap_per_group(df, ["k"], ["acquired_at", "scene_id"], None).count() == 3


def test_registry_later_entry_wins_even_without_coordinates(spark):
    sites = spark.createDataFrame(
        [(0, "A", 1.0, 1.0), (1, "B", 2.0, 2.0), (2, "A", 3.0, 3.0), (3, "B", None, 5.0), (4, "a", 9.0, 9.0)],
        TABLES["farm_sites"])
    reg = {r.name: (r.ordinal, r.lat, r.lon) for r in st.site_registry(sites).collect()}
    assert reg == {"A": (2, 3.0, 3.0), "B": (3, None, 5.0), "a": (4, 9.0, 9.0)}
    farms = {r.city for r in st.farm_points(sites).collect()}
    assert farms == {"A", "a"}


def test_strict_lookup_fails_on_unknown_name(spark):
    sites = spark.createDataFrame([(0, "A", 1.0, 1.0), (1, "B", 2.0, 2.0), (2, "A", 3.0, 3.0)], TABLES["farm_sites"])
    found = st.lookup_locations(spark.createDataFrame([("A",)], "city string"), sites).first()
    assert (found.lat, found.lon) == (3.0, 3.0)
    with pytest.raises(Exception, match="unknown location"):
        st.lookup_locations(spark.createDataFrame([("Z",)], "city string"), sites).collect()
    lenient = st.lookup_locations(spark.createDataFrame([("Z",)], "city string"), sites, strict=False).first()
    assert lenient.lat is None


def test_join_fans_out_and_drops_null_keys(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ndvi = spark.createDataFrame([("A", d1, 0.5), ("A", d1, None), ("A", d2, 0.7), (None, d1, 0.1)],
                                 "city string, date date, ndvi_mean double")
    weather = spark.createDataFrame(
        [("A", d1, 1.0, 1.0, 1.0, 1.0)] * 3 + [("B", d1, 2.0, 2.0, 2.0, 2.0), (None, d1, 3.0, 3.0, 3.0, 3.0)],
        "city string, date date, temperature double, humidity double, wind_speed double, precipitation double")
    rows = join_ndvi_weather(ndvi, weather).collect()
    assert len(rows) == 6 and all(r.city == "A" and r.date == d1 for r in rows)
    assert sum(r.ndvi_mean is None for r in rows) == 3


def test_union_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([("A", 1.0)], "city string, v double")
    b = spark.createDataFrame([(1.0, "A")], "v double, city string")
    assert [tuple(r) for r in union_periods(a, b).collect()] == [("A", 1.0), ("A", 1.0)]


def test_daily_means_skip_nulls_and_group_null_dates(spark):
    d = dt.date(2024, 1, 1)
    silver = spark.createDataFrame([(d, 20.0, 10.0), (d, 30.0, None), (d, None, 6.0), (None, 1.0, 1.0)],
                                   "date date, temp_max double, temp_min double")
    got = {r.date: (r.avg_temp_max, r.avg_temp_min) for r in w.daily_temperature_means(silver).collect()}
    assert got == {d: (25.0, 8.0), None: (1.0, 1.0)}


def _landings(spark, bodies):
    rows = [(i, f"/data/raw/weather/C{i}/C{i}_weather_2024-01-01_2024-01-31.json", dt.datetime(2024, 2, 1), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLES["weather_landing"])


# Made-up archive response bodies for the test, including ragged, NULL and empty arrays.
RAGGED = [
    '{"hourly": {"time": ["t0", "t1"], "temperature_2m": [1.0], "rain": [0.1, 0.2], "relative_humidity_2m": [5, 6],'
    ' "wind_speed_10m": [1, 2], "precipitation": [0, 0]}}',
    '{"hourly": {"time": ["t0"], "temperature_2m": [1.0, 2.0], "rain": [0.1], "relative_humidity_2m": [5],'
    ' "wind_speed_10m": [1], "precipitation": [0]}}',
    '{"hourly": {"time": ["t0"], "temperature_2m": null, "rain": [0.1], "relative_humidity_2m": [5],'
    ' "wind_speed_10m": [1], "precipitation": [0]}}',
    '{"hourly": {"time": [], "temperature_2m": [], "rain": [], "relative_humidity_2m": [],'
    ' "wind_speed_10m": [], "precipitation": []}}',
    '{"error": true, "reason": "made up"}',
    '{"hourly": {"time": ["t0"], "temperature_2m": [1.0]',
]


def test_curated_rows_zip_to_longest_array(spark):
    parsed = w.parse_landings(_landings(spark, RAGGED))
    rows = w.curate_hourly(parsed).collect()
    assert len(rows) == 4
    assert {(r.timestamp, r.temperature) for r in rows if r.temperature is None or r.timestamp is None} == \
        {(None, 2.0), ("t1", None)}


def test_strict_and_lenient_hourly_rows(spark):
    parsed = w.parse_landings(_landings(spark, RAGGED))
    strict = w.hourly_rows(parsed.where("valid")).groupBy("landing_id").count().collect()
    assert {r.landing_id: r["count"] for r in strict} == {1: 1}
    lenient = w.hourly_rows(parsed.where("is_object")).groupBy("landing_id").count().collect()
    assert {r.landing_id: r["count"] for r in lenient} == {0: 2, 1: 1, 2: 1}
    verdicts = {r.landing_id: r.verdict for r in parsed.select("landing_id", "verdict").collect()}
    assert verdicts == {0: "ragged", 1: "ragged", 2: "missing_array", 3: "ok", 4: "no_hourly", 5: "malformed"}


def test_zonal_mean_is_mean_of_pixel_indices(spark):
    pixels = spark.createDataFrame([(1, 0.0, 0.0, 1000, 3000), (1, 0.0, 0.0, 100, 100), (1, 0.0, 0.0, 0, 0)],
                                   TABLES["pixels"])
    matches = spark.createDataFrame([("A", 1, 0.0, 0.0), ("A", 2, 0.0, 0.0)], "city string, scene_id long, lat double, lon double")
    stats = {r.scene_id: r for r in veg.zonal_stats(clip_pixels(pixels, matches)).collect()}
    assert stats[1].ndvi_mean == pytest.approx(0.25) and stats[1].valid_pixels == 2 and stats[1].area_pixels == 3
    assert 2 not in stats


def test_clip_boundary_at_three_km(spark):
    pixels = spark.createDataFrame([(1, 0.026, 0.0, 1, 2), (1, 0.027, 0.0, 1, 2), (1, 0.026, 0.0, 1, 2)],
                                   TABLES["pixels"])
    matches = spark.createDataFrame([("A", 1, 0.0, 0.0)], "city string, scene_id long, lat double, lon double")
    kept = clip_pixels(pixels, matches).collect()
    assert [r.lat for r in kept] == [0.026, 0.026]


def test_scene_matching_against_brute_force(spark, data_root):
    from agrolens.functions.geo import box_distance_m
    from agrolens.sources.tables import read_table

    data_dir = f"{data_root}/sf0.01"
    scenes = read_table(spark, data_dir, "scenes")
    sites = read_table(spark, data_dir, "farm_sites")
    grid = veg.matched_scenes(scenes, sites).select("city", "scene_id")
    farms = st.farm_points(sites)
    brute = scenes.crossJoin(farms).where(
        box_distance_m("lat", "lon", "min_lat", "max_lat", "min_lon", "max_lon") <= 3000).select("city", "scene_id")
    assert sorted(map(tuple, grid.collect())) == sorted(map(tuple, brute.collect()))


def test_scene_matching_with_overlapping_areas_and_farm_inside_box(spark):
    sites = spark.createDataFrame([(0, "A", 10.0, 10.0), (1, "B", 10.001, 10.001), (2, "C", 10.2, 10.2)],
                                  TABLES["farm_sites"])
    t = dt.datetime(2024, 3, 1)
    scenes = spark.createDataFrame(
        [(1, t, 9.99, 10.01, 9.99, 10.01, 1.0, "T", t), (2, t, 10.05, 10.06, 10.05, 10.06, None, "T", t),
         (3, t, 10.099, 10.101, 10.099, 10.101, 2.0, "T", t)], TABLES["scenes"])
    got = sorted(map(tuple, veg.matched_scenes(scenes, sites).select("city", "scene_id").collect()))
    assert got == [("A", 1), ("B", 1)]


def test_latest_copy_treats_null_keys_as_equal(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, None, "a.tif", t1), (2, None, "a.tif", t2), (3, "X", "a.tif", t1)],
                               "file_id long, city string, filename string, fetched_at timestamp")
    got = sorted(r.file_id for r in latest_by(df, ["city", "filename"], ["fetched_at", "file_id"]).collect())
    assert got == [2, 3]


def test_fetch_routing_policies(spark):
    calls = spark.createDataFrame([(200,), (203,), (404,), (None,)], "status int")
    assert [r.action for r in rq.route_archive(calls).collect()] == ["keep", "keep", "abort", "abort"]
    assert [r.action for r in rq.route_image(calls).collect()] == ["keep", "skip", "skip", "abort"]
    assert [r.action for r in rq.route_current(calls).collect()] == ["keep", "keep", "skip", "skip"]
    with pytest.raises(Exception, match="aborted"):
        rq.enforce_no_abort(rq.route_archive(calls)).collect()


def test_current_call_acceptance(spark):
    # Made-up response bodies for the test: valid, truncated, wrong types, no main object.
    rows = [
        (1, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 1), 200, None, '{"dt": 1704070800, "main": {"temp": 5}}'),
        (2, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 2), 200, None, '{"dt": 1704074400, "main": {"temp": 6}'),
        (3, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 3), 200, None, '{"dt": "x", "main": {"temp": 7}}'),
        (4, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 4), 200, None, '{"dt": 1704081600, "main": "hot"}'),
        (5, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 5), 500, None, '{"dt": 1704085200, "main": {"temp": 9}}'),
        (6, "A", 1.0, 2.0, dt.datetime(2024, 1, 1, 6), None, "ReadTimeout", None),
    ]
    df = cur.parse_readings(spark.createDataFrame(rows, TABLES["current_readings"]))
    assert [r.reading_id for r in df.where("accepted").collect()] == [1]
    snap = cur.current_snapshot(spark.createDataFrame(rows, TABLES["current_readings"])).collect()
    assert len(snap) == 1 and snap[0].timestamp == "2024-01-01T01:00:00Z" and snap[0].parcel_lat == 1.0


def test_weather_request_urls(spark):
    farms = spark.createDataFrame([("Fès a+b", 33.5731, -7.5898)], "city string, lat double, lon double")
    r = rq.weather_requests(farms, rq.periods_frame(spark, [("2024-01-01", "2024-12-31")])).first()
    assert r.url == ("https://archive.example/v1/archive?latitude=33.5731&longitude=-7.5898&start_date=2024-01-01"
                     "&end_date=2024-12-31&hourly=temperature_2m,relative_humidity_2m,rain,wind_speed_10m,"
                     "precipitation&timezone=UTC")
    assert r.path == "Fès a+b/Fès a+b_weather_2024-01-01_2024-12-31.json"
    c = rq.current_weather_requests(farms).first()
    assert c.url == "https://current.example/data/2.5/weather?lat=33.5731&lon=-7.5898&units=metric"
    assert not math.isnan(c.lat)


def test_hot_scenes_are_split_without_changing_results(spark, data_root):
    from agrolens.operators.common import hot_key_parts
    from agrolens.sources.tables import read_table

    d = f"{data_root}/sf0.01"
    scenes, pixels, sites = (read_table(spark, d, t) for t in ("scenes", "pixels", "farm_sites"))
    kept = veg.matched_scenes(scenes, sites)
    whole = veg.zonal_stats(clip_pixels(pixels, kept))
    split = veg.zonal_stats(clip_pixels(pixels, kept, rows_per_task=500))
    assert hot_key_parts(pixels, ["scene_id"], 500).count() > 0
    key = lambda r: (r.city, r.scene_id, r.area_pixels, r.valid_pixels, r.ndvi_min, r.ndvi_max, round(r.ndvi_mean or 0, 9))
    assert sorted(map(key, whole.collect())) == sorted(map(key, split.collect()))


def test_a_task_clips_few_pixels_whatever_the_shuffle_partitions(spark):
    scenes = spark.range(40).selectExpr(
        "id as scene_id", "timestamp'2024-05-01 10:00:00' as acquired_at", "30.0D as min_lat", "30.01D as max_lat",
        "-8.01D as min_lon", "-8.0D as max_lon", "5.0D as cloud_cover")
    # One scene holds a third of all pixels.
    pixels = spark.range(12000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) as scene_id", "30.0D + id * 1e-7 as lat", "-8.005D as lon", "1000.0D as b4", "3000.0D as b8")
    sites = spark.createDataFrame([(0, "Farm", 30.0, -8.005)], "ordinal bigint, name string, lat double, lon double")
    seen = veg.valid_pixel_ndvi(scenes, pixels, sites, rows_per_task=500)
    per_task = [r["count"] for r in seen.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 12000 and max(per_task) <= 2000
    series = veg.ndvi_scene_series(scenes, pixels, sites, rows_per_task=500)
    plan = series._jdf.queryExecution().toString()
    assert plan.count(", 24), REPARTITION_BY_NUM") >= 2
    assert series.agg(F.sum("pixel_count")).first()[0] == 12000


def test_cluster_settings_scale_with_input():
    from agrolens.session import cluster_settings

    big = cluster_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_settings(10 * 2**20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.session.timeZone"] == "UTC"


def test_huge_scene_boxes_use_the_coarse_grid(spark):
    sites = spark.createDataFrame([(0, "A", 10.0, 10.0), (1, "B", -30.0, 100.0), (2, "C", 50.0, -120.0)],
                                  TABLES["farm_sites"])
    t = dt.datetime(2024, 3, 1)
    # A made-up damaged footprint covering most of the globe, next to a normal chip.
    scenes = spark.createDataFrame(
        [(1, t, -80.0, 80.0, -170.0, 170.0, 1.0, "T", t), (2, t, 9.99, 10.01, 9.99, 10.01, 1.0, "T", t)],
        TABLES["scenes"])
    got = sorted(map(tuple, veg.matched_scenes(scenes, sites).select("city", "scene_id").collect()))
    assert got == [("A", 1), ("A", 2), ("B", 1), ("C", 1)]
