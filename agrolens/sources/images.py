"""Image files as binary rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_images(spark: SparkSession, path: str, glob: str = "*.tif") -> DataFrame:
    """Files of one folder whose names match `glob` (case-sensitive, not recursive).

    Returns filename, length and content; bytes are never decoded. Empty
    files and names starting with '_' or '.' are included: Spark's own reader
    passes over them, so tasks read those few by their address.
    """
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    seen = df.where(F.col("length") > 0).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
        F.col("length").cast("bigint").alias("length"),
        "content",
    )
    passed_over = [(uri,) for uri in _passed_over(spark, path, glob)]
    if not passed_over:
        return seen
    return seen.unionByName(spark.createDataFrame(passed_over, "uri string").mapInPandas(_read_files, seen.schema))


def _passed_over(spark: SparkSession, path: str, glob: str) -> list[str]:
    """Addresses of matching files that are empty or have a hidden name."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, glob)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    return [f.getPath().toString() for f in files
            if f.isFile() and (f.getLen() == 0 or f.getPath().getName().startswith(("_", ".")))]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for uri in batch["uri"]:
            store, name = fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "file://", 1))
            with store.open_input_stream(name) as f:
                content = f.read()
            yield pd.DataFrame({"filename": [name.rsplit("/", 1)[-1]], "length": [len(content)], "content": [content]})
