"""A versioned image store that keeps only what each collection run changed.

`{store}/changes/run=...` holds the images a run added or replaced, and
`{store}/rejected/run=...` its failed fetches. The snapshot after any run is
the newest copy of every image up to then, so old snapshots stay readable and
an image that does not change is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.operators.common import latest_by
from agrolens.operators.imagery import LANDING_KEY, VERSION, accepted_images, latest_copies, rejected_images
from agrolens.operators.sinks import path_exists

CHANGES = ("city string, filename string, fetched_at timestamp, file_id bigint, length bigint, old_length bigint, "
           "content binary, run string")


def _changes(spark: SparkSession, store: str) -> DataFrame:
    """All stored changes; `run` names sort in the order of the runs."""
    if not path_exists(spark, f"{store}/changes"):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{store}/changes")


def store_run(files: DataFrame, store: str, run: str) -> None:
    """Add the fetches `files` of one run to the store.

    Of each city and file name (NULL city equal to NULL) the latest accepted
    copy is stored if the runs before hold none or an older one; failed
    fetches never touch stored images. Repeating a run replaces what it stored.
    Runs must be given in the order of their names. Only keys and versions of
    stored images are read, never their contents.
    """
    spark = files.sparkSession
    new = latest_copies(accepted_images(files)).withColumn("length", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint"))
    held = _changes(spark, store).where(F.col("run") < run).select(*LANDING_KEY, *VERSION, "length")
    held = latest_by(held, LANDING_KEY, VERSION).select(
        *[F.col(c).alias(f"held_{c}") for c in LANDING_KEY], F.struct(*VERSION).alias("held_version"), F.col("length").alias("old_length"))
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in LANDING_KEY]
    changed = new.join(held.hint("shuffle_hash"), same, "left").where(F.col("held_version").isNull() | (F.struct(*VERSION) > F.col("held_version")))
    changed = changed.select(*LANDING_KEY, *VERSION, "length", "old_length", "content")
    changed.write.mode("overwrite").parquet(f"{store}/changes/run={run}")
    rejected_images(files).write.mode("overwrite").parquet(f"{store}/rejected/run={run}")


def snapshot_after(spark: SparkSession, store: str, run: str | None = None) -> DataFrame:
    """The images held after `run`, or after the last one: city, filename, fetched_at, file_id, length and content."""
    changes = _changes(spark, store)
    if run is not None:
        changes = changes.where(F.col("run") <= run)
    return latest_copies(changes).drop("run", "old_length")


def run_changes(spark: SparkSession, store: str) -> DataFrame:
    """Per run that changed something: images added, images replaced, and bytes by which the snapshot grew."""
    return _changes(spark, store).groupBy("run").agg(
        F.count_if(F.col("old_length").isNull()).alias("added"), F.count("old_length").alias("replaced"),
        F.sum(F.col("length") - F.coalesce("old_length", F.lit(0))).alias("grown"))
