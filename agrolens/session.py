"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Scene days, hour buckets and epoch conversions are defined in UTC; a
    session left in a local zone would shift them.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    On a cluster this is `spark.checkpoint.dir`, which must name shared
    storage. Only a session that sets none (a local test session) gets a
    fresh temporary folder, which is then registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="agrolens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/agrolens/{job}/{uuid.uuid4().hex}"


# Bytes one shuffle partition or scan split should hold on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings for running the jobs over `input_bytes` of lake data on `total_cores` cores.

    Shuffle partitions are sized so each holds about `target_partition_bytes`
    (never fewer than two per core), scans split files at the same size, and
    adaptive execution may coalesce small partitions and split skewed ones
    at run time. Apply them when building the session, for example
    `SparkSession.builder.config(map=cluster_settings(100 * 2**40, 8000))`.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }
