"""Reading the lake's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `{root}/{name}.parquet`, with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def read_parquet_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer this package wrote (silver, gold, features...)."""
    return spark.read.parquet(path)
