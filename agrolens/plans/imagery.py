"""Image landing jobs over recorded fetches and local files.

Each job takes the folder holding the lake's tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.time import month_text
from agrolens.operators import imagery as im
from agrolens.operators import snapshots
from agrolens.operators.sinks import land_images, write_parquet_layer
from agrolens.session import ensure_utc, run_dir
from agrolens.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "image_files")


def imagery_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   existing: str | None = None) -> DataFrame:
    """Land accepted image fetches and local '.tif' files, keeping the latest copy per city and file name.

    Writes a new snapshot to `out_dir`/snapshot (carrying over the images of
    the `existing` snapshot, when given, that have no later copy) and the
    rejected fetches to `out_dir`/rejected.
    """
    files = _files(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "imagery_ingest")
    prior = spark.read.parquet(existing) if existing else None
    snap = land_images(im.landed_images(files), f"{out_dir}/snapshot", prior)
    write_parquet_layer(im.rejected_images(files), f"{out_dir}/rejected")
    return snap.select("city", "filename", "fetched_at", "length", "content")


def image_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of landed images with byte length and MD5, to verify uploads."""
    return im.image_manifest(_files(spark, data_dir))


def local_tif_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local image files a '*.tif' listing of one folder returns."""
    sel = im.local_tif_files(_files(spark, data_dir))
    return sel.select("file_id", "filename",
                      F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("length"))


def imagery_snapshot_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """What the image store holds after each monthly collection run.

    Each run sees its own month's fetches and what the runs before it stored
    (see `store_run`). Runs build on each other, so they go one after the other.
    """
    files = _files(spark, data_dir).withColumn("month", month_text("fetched_at"))
    store = store or run_dir(spark, "imagery_snapshot_runs")
    runs = files.groupBy("month").agg(F.count("*").alias("attempts"), F.count_if(~im.is_accepted()).alias("rejected"))
    runs = runs.checkpoint(eager=True)
    for month, in sorted(runs.select("month").collect()):
        snapshots.store_run(files.where(F.col("month") == month).drop("month"), store, month)
    changes = snapshots.run_changes(spark, store)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per run
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return runs.join(changes, runs["month"] == changes["run"], "left").select(
        "month", "attempts", "rejected", F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"), total("added").alias("stored_files"), total("grown").alias("stored_bytes"))
