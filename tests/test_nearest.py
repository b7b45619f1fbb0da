"""Nearest places against a full comparison, on made-up points all over the globe."""

import math
import random

from agrolens.functions.geo import EARTH_RADIUS_M
from agrolens.operators.nearest import nearest_place


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def check(spark, queries, places):
    got = nearest_place(spark.createDataFrame(queries, "lat double, lon double"), spark.createDataFrame(places, "lat double, lon double"))
    rows = {(r.lat, r.lon): r for r in got.collect()}
    asked = {q for q in queries if None not in q}
    assert set(rows) == asked
    for q in asked:
        known = {p for p in places if None not in p}
        least = min(distance(q, p) for p in known)
        want = min(p for p in known if distance(q, p) < least + 0.001)
        assert (rows[q].near_lat, rows[q].near_lon) == want
        assert abs(rows[q].distance_m - distance(q, want)) < 1e-3
    return got


def test_equals_full_comparison_everywhere(spark):
    rng = random.Random(5)
    anywhere = lambda: (round(rng.uniform(-90, 90), 2), round(rng.uniform(-180, 180), 2))
    crowd = [(round(40 + rng.random() / 5, 2), round(3 + rng.random() / 5, 2)) for _ in range(300)]
    edges = [(90.0, 0.0), (-90.0, 50.0), (10.0, 179.99), (10.0, -179.99), (0.0, 180.0), (89.9, -120.0), (None, 1.0)]
    check(spark, [anywhere() for _ in range(150)] + edges + crowd[:30], [anywhere() for _ in range(40)] + crowd)


def test_far_places_across_the_date_line(spark):
    check(spark, [(10.0, 179.5), (-60.0, 10.0), (35.0, 0.0)], [(10.0, -179.0), (10.0, 177.0), (70.0, 100.0)])


def test_ties_go_to_the_lower_latitude_then_longitude(spark):
    got = check(spark, [(0.0, 0.0), (5.0, 5.0)], [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0), (5.0, 5.0), (5.0, 5.0)])
    assert {(r.lat, r.near_lat, r.near_lon) for r in got.collect()} == {(0.0, -1.0, 0.0), (5.0, 5.0, 5.0)}
    assert nearest_place(got.limit(0), got).count() == 0 and nearest_place(got, got.limit(0)).count() == 0
