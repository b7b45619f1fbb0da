"""Growing-season jobs on small made-up rows with results worked out by hand, and laws on the given tables."""

import datetime as dt
import time

import pytest

from agrolens.plans import features
from agrolens.sources.fetch import fetch_payloads
from agrolens.sources.images import read_images


def test_incomplete_window_is_unknown(spark):
    rows = [("full", 1, 1.0), ("full", 2, 2.0), ("gap", 1, 1.0), ("gap", 2, None)]
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "k string, lag int, rain double").groupBy("k").agg(features.complete_window(F.sum, "rain", 2).alias("s"))
    assert dict(map(tuple, df.collect())) == {"full": 3.0, "gap": None}


def test_hanging_call_becomes_a_row(spark):
    def slow(url):  # a made-up service that never answers in time
        time.sleep(30)
    start = time.time()
    [row] = fetch_payloads(spark.createDataFrame([("u",)], "url string"), slow, 1, timeout_s=0.2).collect()
    assert (row.status, row.error) == (None, "TimeoutError") and time.time() - start < 20


def test_hidden_and_empty_images_are_read(spark, tmp_path):
    for name, content in {"a.tif": b"1", "_x.tif": b"22", "empty.tif": b"", "b.TIF": b"3"}.items():
        (tmp_path / name).write_bytes(content)
    got = {r.filename: (r.length, bytes(r.content)) for r in read_images(spark, str(tmp_path)).collect()}
    assert got == {"a.tif": (1, b"1"), "_x.tif": (2, b"22"), "empty.tif": (0, b"")}
