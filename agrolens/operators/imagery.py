"""Image fetches and local image files: acceptance, landing and manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.operators.common import latest_by, latest_rows

LANDING_KEY = ["city", "filename"]
# The greatest of these marks the copy in force.
VERSION = ["fetched_at", "file_id"]


def local_tif_files(files: DataFrame, suffix: str = ".tif") -> DataFrame:
    """Local files a '*.tif' listing of one folder returns: exact suffix, no subfolder."""
    return files.where(
        (F.col("source") == "local") & F.col("filename").endswith(suffix) & ~F.col("filename").contains("/")
    )


def is_accepted() -> Column:
    """Whether a row is a fetched tile with status 200 or a local '.tif' file of the folder itself."""
    wms = (F.col("source") == "wms") & F.coalesce(F.col("status") == 200, F.lit(False))
    local = (F.col("source") == "local") & F.col("filename").endswith(".tif") & ~F.col("filename").contains("/")
    return wms | local


def accepted_images(files: DataFrame) -> DataFrame:
    return files.where(is_accepted())


def rejected_images(files: DataFrame) -> DataFrame:
    """Fetches and files that are not landed, with their status or error."""
    return files.where(~is_accepted()).select("file_id", "city", "filename", "source", "status", "error")


def latest_copies(images: DataFrame) -> DataFrame:
    """One row per (city, filename), NULL city equal to NULL: the latest fetched_at, then file_id."""
    return latest_rows(images, LANDING_KEY, VERSION)


def landed_images(files: DataFrame) -> DataFrame:
    """Landed images: city, filename, fetched_at, file_id, length, content (bytes unchanged)."""
    return latest_copies(accepted_images(files)).select(
        "city", "filename", "fetched_at", "file_id",
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("length"), "content",
    )


def image_manifest(files: DataFrame) -> DataFrame:
    """Landed images with file_id, byte length and lower-case hex MD5 (of empty bytes when empty).

    Checksums are taken where the images are read; no image is shuffled.
    """
    content = F.coalesce(F.col("content"), F.lit(b"").cast("binary"))
    sums = accepted_images(files).select(
        "city", "filename", "fetched_at", "file_id", F.octet_length(content).cast("bigint").alias("length"),
        F.md5(content).alias("md5"),
    )
    return latest_by(sums, LANDING_KEY, VERSION).drop("fetched_at")
