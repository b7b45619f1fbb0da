"""Declared schemas for every table and nested document the jobs read.

Declaring schemas avoids an inference pass per read and keeps measure
columns DOUBLE even when a file holds only whole numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt"

_D = T.DoubleType()
_S = T.StringType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


HOURLY_VARIABLES = ["temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m", "precipitation"]

HOURLY_ARRAYS = T.StructType(
    [_f("time", T.ArrayType(_S))] + [_f(v, T.ArrayType(_D)) for v in HOURLY_VARIABLES]
)

# An hourly-archive response body.
ARCHIVE_BODY = T.StructType(
    [
        _f("latitude", _D),
        _f("longitude", _D),
        _f("timezone", _S),
        _f("elevation", _D),
        _f("hourly", HOURLY_ARRAYS),
        _f(CORRUPT, _S),
    ]
)

# A current-conditions response body; only the fields the jobs use.
CURRENT_BODY = T.StructType(
    [
        _f("dt", _D),
        _f("main", T.StructType([_f("temp", _D), _f("humidity", _D), _f("pressure", _D)])),
        _f("wind", T.StructType([_f("speed", _D)])),
        _f(CORRUPT, _S),
    ]
)

NDVI_PROPERTIES = T.StructType([_f("city", _S), _f("date", _S), _f("ndvi_mean", _D)])
CLOUD_PROPERTIES = T.StructType([_f("city", _S), _f("date", _S), _f("cloud_cover", _D)])


def feature_collection(properties: T.StructType) -> T.StructType:
    """A GeoJSON-like collection whose features carry only properties."""
    feature = T.StructType(
        [_f("type", _S), _f("id", _S), _f("city", _S), _f("geometry", _S), _f("properties", properties)]
    )
    return T.StructType([_f("type", _S), _f("features", T.ArrayType(feature)), _f(CORRUPT, _S)])


NDVI_COLLECTION = feature_collection(NDVI_PROPERTIES)
CLOUD_COLLECTION = feature_collection(CLOUD_PROPERTIES)

# Flat hourly records as the collectors export them.
HOURLY_RECORD = T.StructType(
    [_f("city", _S), _f("timestamp", _S), _f("temperature", _D), _f("humidity", _D), _f("wind_speed", _D),
     _f("precipitation", _D)]
)

# Daily extremes per grid point, as delivered.
DAILY_RAW = T.StructType(
    [_f("latitude", _D), _f("longitude", _D), _f("date", _S), _f("temperature_2m_max", _D),
     _f("temperature_2m_min", _D)]
)

# The lake's tables.
TABLES = {
    "farm_sites": T.StructType([_f("ordinal", T.LongType()), _f("name", _S), _f("lat", _D), _f("lon", _D)]),
    "weather_landing": T.StructType(
        [_f("landing_id", T.LongType()), _f("path", _S), _f("landed_at", T.TimestampType()), _f("body", _S)]
    ),
    "hourly_records": HOURLY_RECORD,
    "daily_weather": DAILY_RAW,
    "current_readings": T.StructType(
        [_f("reading_id", T.LongType()), _f("city", _S), _f("req_lat", _D), _f("req_lon", _D),
         _f("requested_at", T.TimestampType()), _f("status", T.IntegerType()), _f("error", _S), _f("body", _S)]
    ),
    "scenes": T.StructType(
        [_f("scene_id", T.LongType()), _f("acquired_at", T.TimestampType()), _f("min_lat", _D), _f("max_lat", _D),
         _f("min_lon", _D), _f("max_lon", _D), _f("cloud_cover", _D), _f("tile_code", _S),
         _f("ingested_at", T.TimestampType())]
    ),
    "pixels": T.StructType(
        [_f("scene_id", T.LongType()), _f("lat", _D), _f("lon", _D), _f("b4", T.IntegerType()),
         _f("b8", T.IntegerType())]
    ),
    "ndvi_exports": T.StructType(
        [_f("doc_id", T.LongType()), _f("path", _S), _f("exported_at", T.TimestampType()), _f("body", _S)]
    ),
    "image_files": T.StructType(
        [_f("file_id", T.LongType()), _f("city", _S), _f("filename", _S), _f("source", _S),
         _f("status", T.IntegerType()), _f("error", _S), _f("fetched_at", T.TimestampType()),
         _f("content", T.BinaryType())]
    ),
}
