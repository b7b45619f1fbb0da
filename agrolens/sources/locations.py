"""The farm location list from a YAML configuration file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolens.sources.schemas import TABLES


def load_locations(spark: SparkSession, path: str) -> DataFrame:
    """Farms listed under the `locations` key of a YAML file, as a farm_sites table.

    Each entry has name, lat and lon; `ordinal` is its position in the list,
    so a later entry with the same name wins in `site_registry`. A file
    without a `locations` key gives no rows. The file is a small
    configuration document read on the driver.
    """
    import yaml

    with open(path, encoding="utf-8") as fh:
        doc = yaml.safe_load(fh) or {}
    entries = doc.get("locations") or []
    rows = [
        (i, str(e.get("name")), _num(e.get("lat")), _num(e.get("lon")))
        for i, e in enumerate(entries)
        if isinstance(e, dict) and e.get("name") is not None
    ]
    return spark.createDataFrame(rows, TABLES["farm_sites"])


def _num(v):
    return None if v is None else float(v)
