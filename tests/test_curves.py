"""Smoothing, change points and similar seasons against dense or exhaustive computations on made-up curves."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from agrolens.operators import curves, seasons

START = dt.date(2023, 12, 20)


def test_smoothing_equals_a_dense_solver():
    rng = np.random.default_rng(1)
    for n in [1, 2, 3, 4, *rng.integers(5, 60, 60)]:
        at = np.unique(np.append(rng.integers(0, n, 8), [0, n - 1]))
        values = rng.random(len(at))
        bends = np.diff(np.eye(n), 2, axis=0) if n > 2 else np.zeros((0, n))
        target = np.zeros(n)
        target[at] = values
        want = np.linalg.solve(np.diag(np.isin(np.arange(n), at).astype(float)) + 1000 * bends.T @ bends, target)
        assert np.abs(curves.smooth(at, values, 1000.0) - want).max() < 1e-8


def test_smoothed_curve_has_every_day(spark):
    seen = [("a", START + dt.timedelta(days=d), 0.1 + d / 1000) for d in (0, 3, 40, 41, 300)] + [("b", START, 0.4)]
    got = curves.smoothed_curve(spark.createDataFrame(seen, "city string, date date, ndvi double")).collect()
    rows = {(r.city, (r.date - START).days): r for r in got}
    assert len(got) == len(rows) == 302
    assert all(abs(rows["a", d].ndvi - (0.1 + d / 1000)) < 1e-9 for d in range(301))
    assert {d for c, d in rows if c == "a" and rows[c, d].observed is not None} == {0, 3, 40, 41, 300} and rows["b", 0].ndvi == 0.4


def cheapest_cut(values, cost):
    """All ways to cut, the latest last segment first among equals."""
    def total(starts):
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + cost for a, b in zip(starts, [*starts[1:], len(values)]))

    ways = [[0, *c] for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k)]
    least = min(map(total, ways))
    return max((w for w in ways if total(w) < least + 1e-9), key=lambda w: w[::-1])


def test_segments_equal_exhaustive_search():
    rng = np.random.default_rng(2)
    for n in [1, 2, 3, *rng.integers(4, 12, 60)]:
        values = np.round(rng.choice([0.2, 0.5, 0.8], n) + rng.normal(0, 0.05, n) * rng.integers(0, 2), 3)
        assert curves.segment_starts(values, 0.02) == cheapest_cut(values, 0.02)
    assert curves.segment_starts(np.full(50, 0.3), 0.02) == [0]


def test_change_points_report_jumps(spark):
    levels = [0.7] * 5 + [0.2] * 4
    seen = [("a", START + dt.timedelta(days=9 * i), v) for i, v in enumerate(levels)]
    first, second = curves.change_points(spark.createDataFrame(seen, "city string, date date, ndvi double")).orderBy("segment_start").collect()
    assert (first.observations, first.change, second.observations, round(second.change, 9)) == (5, None, 4, -0.5)
    assert second.segment_start == START + dt.timedelta(days=45) and first.segment_end == START + dt.timedelta(days=36)


def plain_distance(x, y):
    table = {}
    for i in range(len(x)):
        for j in range(max(0, i - 3), min(len(y), i + 4)):
            before = [table[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in table]
            table[i, j] = abs(x[i] - y[j]) + (min(before) if before else 0)
    return table[len(x) - 1, len(y) - 1]


@pytest.mark.parametrize("block", [4, 9, 400])
def test_neighbours_equal_a_full_comparison(spark, block):
    rng = random.Random(block)
    rows = []
    for year, farms in ((2023, 40), (2024, 4)):
        for i in range(farms):
            top, peak = rng.choice([0.3, 0.6, 0.9]), rng.randint(10, 25)
            rows.append((f"farm {i}", year, [round(top * math.exp(-(((d - peak) / 6) ** 2)), 2) for d in range(37)]))
    rows += [("twin b", 2023, rows[0][2]), ("twin a", 2023, rows[0][2])]
    got = seasons.similar_seasons(spark.createDataFrame(rows, "city string, year int, series array<double>"), 5, block).collect()
    found = {(r.city, r.year, r.rank): (r.neighbour, round(r.distance, 9)) for r in got}
    want = {}
    for city, year, x in rows:
        others = sorted((round(plain_distance(x, y), 9), name) for name, y_year, y in rows if y_year == year and name != city)
        want |= {(city, year, i): (name, d) for i, (d, name) in enumerate(others[:5], 1)}
    assert len(got) == len(found) and found == want


def test_lower_bounds_spare_most_alignments():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.random((20, 1)), 20, axis=0) + rng.random((400, 37)) / 100
    names = [str(i) for i in range(400)]
    limit = np.array([d for _, _, d in seasons.closest(names, x, np.full(400, np.inf), names, x, 5)[0]]).reshape(400, 5)[:, -1]
    top, compared = seasons.closest(names, x, limit, names, x, 5)
    assert compared.sum() < 0.2 * 400 * 399 and len(top) == 2000


def test_outlines_are_drawn_once_per_comparison_and_pairs_count_both_ways(monkeypatch):
    x = np.random.default_rng(3).random((60, 37))
    names, calls, reach = [str(i) for i in range(60)], [], seasons.reach
    monkeypatch.setattr(seasons, "reach", lambda *a: calls.append(1) or reach(*a))
    top, _ = seasons.closest(names[:30], x[:30], np.full(30, np.inf), names[30:], x[30:], 5)
    assert len(top) == 150 and len(calls) <= 2
    limit = seasons.neighbour_limits(x, 5)
    a, b, found = seasons.aligned_pairs(names[:30], x[:30], limit[:30], names[30:], x[30:], limit[30:])
    got = {(i, j): d for i, j, d in zip(a.tolist(), b.tolist(), found.tolist()) if d < np.inf}
    for i in range(30):
        for j in range(30):
            d = plain_distance(x[i], x[30 + j])
            if d <= max(limit[i], limit[30 + j]):
                assert abs(got[i, j] - d) < 1e-9
