"""Column expressions shared by all jobs; each is a native Spark expression."""

from agrolens.functions.geo import (
    AREA_RADIUS_M,
    EARTH_RADIUS_M,
    box_distance_m,
    buffer_point,
    grid_cell,
    grid_cells,
    haversine_m,
    tile_box,
    tile_xy,
)
from agrolens.functions.text import (
    city_from_landing_path,
    export_file_name,
    fixed_decimals,
    period_from_landing_path,
    request_url,
    shortest_decimal,
    tile_file_name,
    weather_landing_name,
)
from agrolens.functions.time import (
    epoch_to_iso,
    epoch_to_timestamp,
    filter_date_range,
    format_day,
    hour_day,
    in_periods,
    month_text,
    parse_day,
    parse_day_prefix,
    parse_hour,
)
from agrolens.functions.vegetation import normalized_difference, valid_bands

__all__ = [
    "AREA_RADIUS_M", "EARTH_RADIUS_M", "box_distance_m", "buffer_point", "grid_cell", "grid_cells",
    "haversine_m", "tile_box", "tile_xy", "city_from_landing_path", "export_file_name", "fixed_decimals",
    "period_from_landing_path", "request_url", "shortest_decimal", "tile_file_name", "weather_landing_name",
    "epoch_to_iso", "epoch_to_timestamp", "filter_date_range", "format_day", "hour_day", "in_periods",
    "month_text", "parse_day", "parse_day_prefix", "parse_hour", "normalized_difference", "valid_bands",
]
