"""agrolens: farm weather and satellite-vegetation analytics on Spark.

The package turns the raw feeds of a farm data lake (archive weather
responses, hourly records, daily extremes, current-conditions calls, a
satellite scene catalogue with its pixel samples, NDVI exports and image
fetches) into typed tables: NDVI time series per farm, weather layers, a
feature table joining vegetation to weather, and data-quality reports.

Everything is a plain function over DataFrames and Columns; nothing runs at
import time. Paths, periods and parameters are arguments.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
