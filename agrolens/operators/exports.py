"""NDVI series exported as feature-collection documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.time import parse_day
from agrolens.operators.common import latest_by
from agrolens.sources.documents import is_json_object, with_parsed
from agrolens.sources.schemas import NDVI_COLLECTION


def parse_exports(exports: DataFrame) -> DataFrame:
    """Export documents with the parsed collection and whether the body is valid JSON."""
    df = with_parsed(exports, "body", NDVI_COLLECTION)
    return df.withColumn("parses", is_json_object("body", "doc")).drop("body")


def latest_exports(exports: DataFrame) -> DataFrame:
    """Per export path, only the latest document (exported_at, then doc_id)."""
    return latest_by(exports, ["path"], ["exported_at", "doc_id"])


def export_features(parsed: DataFrame, top_level_city: bool = True) -> DataFrame:
    """One typed row per feature of every parsing document.

    city is the feature's top-level city when it has one and
    `top_level_city` is set, else properties.city;
    date is a DATE only for a valid 'yyyy-MM-dd' text.
    """
    df = parsed.where("parses").select("doc_id", F.posexplode("doc.features").alias("position", "f"))
    return df.select(
        "doc_id", F.col("position").cast("int").alias("position"), F.col("f.id").alias("feature_id"),
        (F.coalesce("f.city", "f.properties.city") if top_level_city else F.col("f.properties.city")).alias("city"),
        parse_day(F.col("f.properties.date")).alias("date"),
        F.col("f.properties.ndvi_mean").alias("ndvi_mean"),
    )


def export_quarantine(parsed: DataFrame) -> DataFrame:
    """Export documents whose body is not valid JSON."""
    return parsed.where(~F.col("parses")).select("doc_id", "path", F.lit("malformed").alias("reason"))


def current_export_features(exports: DataFrame) -> DataFrame:
    """Features of the latest document of each export path: city, date, ndvi_mean."""
    feats = export_features(parse_exports(latest_exports(exports)), top_level_city=False)
    return feats.select("city", "date", "ndvi_mean")


def clean_ndvi(features: DataFrame) -> DataFrame:
    """Project city, date and ndvi_mean from exported features; no row is dropped."""
    return features.select("city", "date", "ndvi_mean")
