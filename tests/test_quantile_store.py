"""Stored quantiles after many runs against the exact ranks of all values."""

import bisect
import os
import random

from pyspark.sql import functions as F

from agrolens.operators.quantile_store import extend_quantiles, stored_quantiles
from agrolens.plans.vegetation import ndvi_quantile_store, zonal_pixel_stats

NAMES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def test_ranks_stay_exact_enough_over_many_runs(spark, out):
    rng = random.Random(12)
    seen, want = {"a": [], "b": []}, {}
    for run in range(12):
        name = f"{run:02}"
        new = [("a", round(rng.gauss(run / 20, 0.1), 2)) for _ in range(4000)] + ([("b", 0.5)] if run == 4 else [])
        for _ in range(2 if run == 7 else 1):  # one run is repeated, as after a stop
            extend_quantiles(spark.createDataFrame(new, "city string, ndvi double"), out, name)
        for city, value in new:
            bisect.insort(seen[city], value)
        want |= {(city, name): list(seen[city]) for city in {c for c, _ in new}}
    got = {(r.city, r.run): r for r in stored_quantiles(spark, out, NAMES).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key].pixels == len(values)
        for name, q in NAMES.items():
            below, upto = bisect.bisect_left(values, got[key][name]), bisect.bisect_right(values, got[key][name])
            assert below / len(values) <= q + 0.01 and upto / len(values) >= q - 0.01


def test_last_run_covers_every_valid_pixel(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = {r.city: r.n for r in ndvi_quantile_store(spark, data).groupBy("city").agg(F.max("pixels").alias("n")).collect()}
    want = {r.city: r.n for r in zonal_pixel_stats(spark, data).groupBy("city").agg(F.sum("valid_pixels").alias("n")).where("n > 0").collect()}
    assert got == want


def test_a_run_stores_only_its_own_values(spark, out):
    for run, values in (("01", range(5000)), ("02", [1])):
        extend_quantiles(spark.createDataFrame([("a", float(v)) for v in values], "city string, ndvi double"), out, run)
    stored = {r.run: r for r in spark.read.schema("city string, pixels bigint, sketch binary, run string").parquet(out).collect()}
    assert stored["02"].pixels == 1 and len(stored["02"].sketch) < 100
    assert {r.run: r.pixels for r in stored_quantiles(spark, out, NAMES).collect()} == {"01": 5000, "02": 5001}
