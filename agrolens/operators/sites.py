"""The farm location list: registry, areas, audits and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.geo import AREA_RADIUS_M, buffer_point, haversine_m


def site_registry(sites: DataFrame) -> DataFrame:
    """One entry per exact farm name: the entry with the highest ordinal.

    Its ordinal, lat and lon are taken together, even when the winning entry
    lacks coordinates. Each field is a separate `max_by`, which keeps the
    aggregation buffer fixed-width so Spark combines it map-side.
    """
    return sites.groupBy("name").agg(
        F.max("ordinal").alias("ordinal"),
        F.max_by("lat", "ordinal").alias("lat"),
        F.max_by("lon", "ordinal").alias("lon"),
    )


def farm_points(sites: DataFrame) -> DataFrame:
    """Resolved farms with coordinates, as (city, lat, lon)."""
    reg = site_registry(sites)
    return reg.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("name").alias("city"), "lat", "lon"
    )


def farm_areas(sites: DataFrame, radius_m: float = AREA_RADIUS_M, margin_deg: float = 0.01) -> DataFrame:
    """Each resolved farm with its circular area's bounding box (widened by `margin_deg`)."""
    pts = farm_points(sites)
    box = buffer_point("lat", "lon", radius_m, margin_deg)
    return pts.select(
        "city", "lat", "lon",
        box["min_lat"].alias("a_min_lat"), box["max_lat"].alias("a_max_lat"),
        box["min_lon"].alias("a_min_lon"), box["max_lon"].alias("a_max_lon"),
    )


def site_moves(sites: DataFrame) -> DataFrame:
    """Farms named more than once, with first and last coordinates and the distance moved."""
    g = sites.groupBy("name").agg(
        F.count("*").alias("entries"),
        F.min_by("lat", "ordinal").alias("first_lat"),
        F.min_by("lon", "ordinal").alias("first_lon"),
        F.max_by("lat", "ordinal").alias("last_lat"),
        F.max_by("lon", "ordinal").alias("last_lon"),
    ).where(F.col("entries") >= 2)
    return g.withColumn("moved_m", haversine_m("first_lat", "first_lon", "last_lat", "last_lon"))


def lookup_locations(df: DataFrame, sites: DataFrame, key: str = "city", strict: bool = True) -> DataFrame:
    """Add lat and lon for each row's farm name in `key`.

    An unknown name fails the job when `strict` (like a missing dictionary
    key); otherwise it gets NULL coordinates. The check is a filter, so the
    optimizer cannot prune it away.
    """
    reg = site_registry(sites).select(F.col("name").alias("_name"), F.col("lat"), F.col("lon"),
                                      F.lit(True).alias("_known"))
    out = df.join(reg, df[key] == reg["_name"], "left")
    if strict:
        out = out.where(
            F.when(F.col("_known").isNull(), F.raise_error(F.concat(F.lit("unknown location: "), F.col(key))))
            .otherwise(F.lit(True))
        )
    return out.drop("_name", "_known")


def unknown_names(named: DataFrame, sites: DataFrame, key: str = "city") -> DataFrame:
    """Distinct values of `key` with no farm_sites entry of exactly that name, with row counts."""
    names = sites.select(F.col("name").alias(key)).distinct()
    counts = named.groupBy(key).agg(F.count("*").alias("rows"))
    return counts.join(names, key, "left_anti")
