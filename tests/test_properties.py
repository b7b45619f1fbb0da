"""Properties that hold for any input: ranges, containment, fan-out counts, partitioning."""

import math
import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import compare as C
from agrolens.functions import normalized_difference, tile_box, tile_xy
from agrolens.operators import vegetation as veg
from agrolens.plans.features import join_ndvi_weather
from agrolens.sources.tables import read_table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

band = st.one_of(st.none(), st.integers(min_value=-500, max_value=20000))


@SETTINGS
@given(st.lists(st.tuples(band, band), min_size=1, max_size=40))
def test_ndvi_is_within_unit_range_and_null_only_when_invalid(spark, bands):
    df = spark.createDataFrame(bands, "b8 int, b4 int")
    for (b8, b4), (v,) in zip(bands, df.select(normalized_difference("b8", "b4")).collect()):
        valid = b8 is not None and b4 is not None and b8 >= 0 and b4 >= 0 and b8 + b4 > 0
        assert (v is not None) == valid
        if v is not None:
            assert -1.0 <= v <= 1.0


point = st.tuples(st.floats(min_value=-85.0, max_value=85.0), st.floats(min_value=-180.0, max_value=179.999))


@SETTINGS
@given(st.lists(point, min_size=1, max_size=40), st.integers(min_value=1, max_value=16))
def test_point_lies_in_its_own_tile_box(spark, points, zoom):
    df = spark.createDataFrame(points, "lat double, lon double")
    xy = df.select("lat", "lon", tile_xy("lat", "lon", zoom).alias("t"))
    rows = xy.select("lat", "lon", tile_box("t.x", "t.y", zoom).alias("b")).collect()
    r = 6378137.0
    for lat, lon, b in (tuple(row) for row in rows):
        x = r * math.radians(lon)
        y = r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
        eps = 1e-6 * max(1.0, abs(x), abs(y))
        assert b.min_x - eps <= x <= b.max_x + eps
        assert b.min_y - eps <= y <= b.max_y + eps


key = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["2024-01-01", "2024-01-02", None]))


@SETTINGS
@given(st.lists(key, max_size=12), st.lists(key, max_size=12))
def test_join_returns_sum_of_m_times_n(spark, ndvi_keys, weather_keys):
    ndvi = spark.createDataFrame([(c, d, 0.5) for c, d in ndvi_keys], "city string, date string, ndvi_mean double")
    weather = spark.createDataFrame([(c, d, 1.0, 1.0, 1.0, 1.0) for c, d in weather_keys],
                                    "city string, date string, temperature double, humidity double, "
                                    "wind_speed double, precipitation double")
    m = Counter(k for k in ndvi_keys if None not in k)
    n = Counter(k for k in weather_keys if None not in k)
    assert join_ndvi_weather(ndvi, weather).count() == sum(m[k] * n[k] for k in m)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scenes, pixels, sites = (read_table(spark, d, t) for t in ("scenes", "pixels", "farm_sites"))
    one = veg.ndvi_scene_series(scenes.coalesce(1), pixels.coalesce(1), sites.coalesce(1))
    many = veg.ndvi_scene_series(scenes.repartition(7), pixels.repartition(13, "lat"), sites.repartition(3))
    assert C.spark_rows(one) == C.spark_rows(many)
