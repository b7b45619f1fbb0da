"""Text columns: request URLs, landing names and path parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Root folder under which archive responses land, one subfolder per city.
WEATHER_LANDING_ROOT = "/data/raw/weather/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(c, digits: int = 4) -> Column:
    """A number written with exactly `digits` decimals."""
    return F.format_string(f"%.{digits}f", _col(c))


def shortest_decimal(c) -> Column:
    """A double in its shortest plain decimal form: 33.5731, 29.0, 0.0009 (never 9.0E-4).

    The decimal cast keeps the shortest round-trip digits of the double;
    trailing zeros are then trimmed. NaN, infinities and magnitudes beyond
    1e19 fall back to Spark's own text.
    """
    c = _col(c)
    plain = c.cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    return F.when(~F.isnan(c) & (F.abs(c) < 1e19), plain).otherwise(c.cast("string"))


def request_url(endpoint: str, params) -> Column:
    """`endpoint?k1=v1&k2=v2...` from (name, Column) pairs, in the given order.

    Values are used as given; callers format numbers and keep list values
    comma-joined.
    """
    parts = []
    for i, (name, value) in enumerate(params):
        parts.append(F.lit(("?" if i == 0 else "&") + name + "="))
        parts.append(_col(value))
    return F.concat(F.lit(endpoint), *parts)


def city_from_landing_path(c) -> Column:
    """City folder name that follows the weather landing root, exactly as written."""
    return F.regexp_extract(_col(c), r"^/data/raw/weather/([^/]+)/", 1)


def period_from_landing_path(c) -> Column:
    """(start_date, end_date) from a '{city}_weather_{start}_{end}.json' file name."""
    c = _col(c)
    pat = r"_weather_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
    start = F.regexp_extract(c, pat, 1)
    end = F.regexp_extract(c, pat, 2)
    return F.struct(
        F.try_to_date(F.nullif(start, F.lit("")), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.nullif(end, F.lit("")), "yyyy-MM-dd").alias("end_date"),
    )


def weather_landing_name(city, start, end) -> Column:
    """'{city}/{city}_weather_{start}_{end}.json', the city unchanged."""
    city = _col(city)
    return F.concat(
        city, F.lit("/"), city, F.lit("_weather_"), F.date_format(_col(start), "yyyy-MM-dd"), F.lit("_"),
        F.date_format(_col(end), "yyyy-MM-dd"), F.lit(".json"),
    )


def tile_file_name(city, lat, lon) -> Column:
    """'{city}_satellite_{lat}_{lon}.jpg' with coordinates in shortest form."""
    return F.concat(_col(city), F.lit("_satellite_"), shortest_decimal(lat), F.lit("_"), shortest_decimal(lon), F.lit(".jpg"))


def export_file_name(kind: str, city, year) -> Column:
    """'{kind}_{city lower}_{year}.json', as yearly exports are named."""
    return F.concat(F.lit(kind + "_"), F.lower(_col(city)), F.lit("_"), _col(year).cast("string"), F.lit(".json"))
