"""Readers for the lake's tables, JSON documents, images, location files and remote calls."""

from agrolens.sources.documents import (
    is_json_object,
    parse_json,
    read_archive_responses,
    read_feature_collections,
    read_json_documents,
    read_json_records,
    read_landed_responses,
    with_parsed,
)
from agrolens.sources.fetch import fetch_payloads
from agrolens.sources.images import read_images
from agrolens.sources.locations import load_locations
from agrolens.sources.tables import read_parquet_layer, read_table, table_path

__all__ = [
    "is_json_object", "parse_json", "read_archive_responses", "read_feature_collections",
    "read_json_documents", "read_json_records", "read_landed_responses", "with_parsed", "fetch_payloads",
    "read_images", "load_locations", "read_parquet_layer", "read_table", "table_path",
]
