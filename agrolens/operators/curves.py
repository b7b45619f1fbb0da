"""NDVI curves of farms: smoothing and lasting jumps.

Observations are one row per farm and day. A farm has at most one a day, so
its curve fits into one task whatever the number of pixels behind it; farms
are spread over tasks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weight of the curve's bends against its distance from the observations.
STIFFNESS = 1000.0
# Cost of one more segment, in squared NDVI.
SEGMENT_COST = 0.02
# Totals and distances closer than this are equal.
SAME = 1e-9


def smooth(at: np.ndarray, values: np.ndarray, stiffness: float) -> np.ndarray:
    """The daily curve closest to `values` on the days `at` (ascending, from 0) with the least bending.

    It minimises the squared distances plus `stiffness` times the squared
    second differences. The normal equations have five diagonals and are
    solved by an LDL factorisation in time proportional to the days.
    """
    n = int(at[-1]) + 1
    level = values.mean()
    diagonal, right = np.zeros(n), np.zeros(n)
    diagonal[at], right[at] = 1.0, values - level
    first, second = np.zeros(n), np.zeros(n)
    if n > 2:
        for i, weight in enumerate((1.0, 4.0, 1.0)):
            diagonal[i : n - 2 + i] += stiffness * weight
        first[: n - 2] -= 2 * stiffness
        first[1 : n - 1] -= 2 * stiffness
        second[: n - 2] = stiffness
    d, a, b, z = diagonal.tolist(), first.tolist(), second.tolist(), right.tolist()
    for i in range(n):  # a and b become the factors next to the diagonal
        if i + 1 < n:
            factor = a[i] / d[i]
            d[i + 1] -= factor * a[i]
            z[i + 1] -= factor * z[i]
            if i + 2 < n:
                a[i + 1] -= factor * b[i]
                far = b[i] / d[i]
                d[i + 2] -= far * b[i]
                z[i + 2] -= far * z[i]
                b[i] = far
            a[i] = factor
    for i in range(n - 1, -1, -1):
        z[i] = z[i] / d[i] - (a[i] * z[i + 1] if i + 1 < n else 0.0) - (b[i] * z[i + 2] if i + 2 < n else 0.0)
    return np.array(z) + level


def segment_starts(values: np.ndarray, cost: float) -> list[int]:
    """Where the segments start that fit `values` with the least squared distance from their means plus `cost` each.

    Optimal partitioning: the best way to cut the first t values ends with a
    segment that starts behind a best way to cut fewer. A start that is
    already worse than the best total by more than a segment's cost can never
    win again and is dropped, so steady curves take little more than linear
    time. Of equal totals the one with the latest last segment wins.
    """
    v = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(v)), np.append(0.0, np.cumsum(v * v))
    best, came = np.zeros(len(v) + 1), np.zeros(len(v) + 1, int)
    starts = np.zeros(0, int)
    for t in range(1, len(v) + 1):
        starts = np.append(starts, t - 1)
        total = best[starts] + squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        best[t] = total.min() + cost
        came[t] = starts[total < total.min() + SAME][-1]
        starts = starts[total <= best[t] + SAME]
    cuts = [len(v)]
    while cuts[-1]:
        cuts.append(int(came[cuts[-1]]))
    return cuts[:0:-1]


def observations(series: DataFrame) -> DataFrame:
    """One row per city and day with a non-null NDVI: city, date and the day's mean `ndvi`."""
    return series.where(F.col("ndvi_mean").isNotNull()).groupBy("city", F.to_date("date").alias("date")).agg(F.avg("ndvi_mean").alias("ndvi"))


def smoothed_curve(seen: DataFrame, stiffness: float = STIFFNESS) -> DataFrame:
    """The smooth daily curve of each city from its first to its last observation: city, date, observed and ndvi (see `smooth`)."""
    def curve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        days = pd.to_datetime(rows["date"])
        at = (days - days.iloc[0]).dt.days.to_numpy()
        z = smooth(at, rows["ndvi"].to_numpy(), stiffness)
        observed = np.full(len(z), np.nan)
        observed[at] = rows["ndvi"]
        dates = [rows["date"].iloc[0] + dt.timedelta(days=i) for i in range(len(z))]
        return pd.DataFrame({"city": rows["city"].iloc[0], "date": dates, "observed": observed, "ndvi": z})

    made = seen.groupBy("city").applyInPandas(curve, "city string, date date, observed double, ndvi double")
    return made.withColumn("observed", F.nanvl("observed", F.lit(None).cast("double")))


def change_points(seen: DataFrame, cost: float = SEGMENT_COST) -> DataFrame:
    """The steady segments of each city's curve and the jump at the start of each (see `segment_starts`)."""
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date").reset_index(drop=True)
        starts = segment_starts(rows["ndvi"].to_numpy(), cost)
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame({"city": rows["city"][0], "segment_start": [p["date"].iloc[0] for p in parts], "segment_end": [p["date"].iloc[-1] for p in parts],
                            "observations": [len(p) for p in parts], "ndvi_mean": [p["ndvi"].mean() for p in parts]})

    made = seen.groupBy("city").applyInPandas(cut, "city string, segment_start date, segment_end date, observations bigint, ndvi_mean double")
    before = F.lag("ndvi_mean").over(Window.partitionBy("city").orderBy("segment_start"))
    return made.withColumn("change", F.col("ndvi_mean") - before)
