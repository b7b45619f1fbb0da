"""The versioned image store: old snapshots stay readable, unchanged images are written once."""

import datetime as dt
import glob
import os

from agrolens.operators import snapshots
from agrolens.operators.weather import latest_landings
from agrolens.plans.imagery import imagery_ingest, imagery_snapshot_runs
from agrolens.sources.schemas import TABLES

import compare as C


def fetch(number, day, name, content, status=200, city="Farm"):
    """A made-up fetch in 2024."""
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return {"file_id": number, "city": city, "filename": name, "source": "wms", "status": status, "error": None, "fetched_at": at, "content": content}


def held(df):
    return {(r.city, r.filename): (r.file_id, None if r.content is None else bytes(r.content)) for r in df.collect()}


def test_any_run_can_be_rebuilt(spark, out):
    runs = {
        "1": [fetch(1, 0, "a", b"one"), fetch(2, 1, "a", b"two"), fetch(3, 0, "b", b"bee"), fetch(4, 0, "a", b"alone", city=None)],
        "2": [fetch(5, 40, "b", None, status=500)],
        "3": [fetch(6, 70, "a", b"three"), fetch(7, 70, "c", None), fetch(8, -1, "b", b"older")],
    }
    for name in [*runs, "3"]:  # the last run is repeated, as after a stop
        snapshots.store_run(spark.createDataFrame(runs[name], TABLES["image_files"]), out, name)
    first = {("Farm", "a"): (2, b"two"), ("Farm", "b"): (3, b"bee"), (None, "a"): (4, b"alone")}
    assert held(snapshots.snapshot_after(spark, out, "1")) == held(snapshots.snapshot_after(spark, out, "2")) == first
    assert held(snapshots.snapshot_after(spark, out)) == {**first, ("Farm", "a"): (6, b"three"), ("Farm", "c"): (7, None)}
    changes = {r.run: (r.added, r.replaced, r.grown) for r in snapshots.run_changes(spark, out).collect()}
    assert changes == {"1": (3, 0, 11), "3": (1, 1, 2)}
    assert [(r.file_id, r.status) for r in spark.read.parquet(f"{out}/rejected/run=2").collect()] == [(5, 500)]


def test_last_snapshot_equals_one_ingest(spark, data_root, out):
    data = os.path.join(data_root, "sf0.01")
    report = imagery_snapshot_runs(spark, data, out).orderBy("month").collect()
    last = snapshots.snapshot_after(spark, out)
    assert C.spark_rows(last.select("city", "filename", "fetched_at", "length", "content")) == C.spark_rows(imagery_ingest(spark, data))
    assert report[-1].stored_files == last.count() == sum(r.added for r in report)
    assert len(glob.glob(f"{out}/changes/run=*")) == len(report)


def test_documents_and_images_are_never_sorted(spark, data_root):
    from agrolens.operators.imagery import landed_images
    from agrolens.sources.tables import read_table

    data = os.path.join(data_root, "sf0.01")
    for df, large in ((landed_images(read_table(spark, data, "image_files")), "content"), (latest_landings(read_table(spark, data, "weather_landing")), "body")):
        plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        steps = [s for s in plan.split("\n\n") if s.lstrip().startswith("(")]
        sorts = [s for s in steps if ") Sort" in s.splitlines()[0] or ") Window" in s.splitlines()[0]]
        assert sorts and not [s for s in sorts if f"{large}#" in s]
