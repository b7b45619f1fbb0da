"""Farms whose NDVI seasons ran alike, even if somewhat earlier or later.

Two seasons are compared by elastic alignment. Comparing all farms with all
others would grow with their square, so seasons of similar greenness share a
block. Within it each season finds good neighbours, and only blocks that can
hold better ones are compared at all; within these, so are only seasons whose
lower bound is good enough. The result is that of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.session import shared_dir

# A season's series has a value every ten days, and two series may be shifted against each other by three values.
DAYS = np.arange(1, 362, 10)
SHIFT = 3
# Seasons in a block, and pairs that are aligned at a time.
BLOCK, PAIRS = 1000, 4096
# Distances are equal if they are in this many decimals.
DECIMALS = 9


def alignment_distance(x: np.ndarray, y: np.ndarray, shift: int = SHIFT, limit: np.ndarray | None = None, rest: np.ndarray | None = None) -> np.ndarray:
    """For each pair of rows the smallest sum of absolute differences over all alignments that never differ by more than `shift`.

    With `limit`, one value per pair, pairs farther apart than that may come out as infinitely far. `rest` then tells
    for each pair and place what the places after it cost at least.
    """
    found, at = np.full(len(x), np.inf), np.arange(len(x))
    x, y = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)
    n, width = len(x), 2 * shift + 2
    # Two rows of the table of costs, written in place; its column j is kept at j % width.
    cells, step = np.empty((2, width, len(at))), np.empty(len(at))
    for i in range(n):
        above, row = cells[(i + 1) % 2], cells[i % 2]
        first, end = max(0, i - shift), min(n, i + shift + 1)
        for j in range(first, end):
            came = [above[p % width] for p in (j, j - 1) if i and max(0, i - 1 - shift) <= p < min(n, i + shift)]
            came += [row[(j - 1) % width]] if j > first else []
            best = row[j % width]
            np.abs(np.subtract(x[i], y[j], out=step), out=step)
            if not came:
                best[:] = step
                continue
            np.minimum(came[0], came[-1], out=best)
            if len(came) == 3:
                np.minimum(best, came[1], out=best)
            best += step
        if limit is not None and i % 6 == 5:
            # Costs only grow along an alignment, so a pair whose every way is too long by now is out.
            near = np.minimum.reduce([row[j % width] for j in range(first, end)]) + rest[:, i] <= limit
            if near.mean() < 0.8:
                at, limit, rest, x, y = at[near], limit[near], rest[near], x.compress(near, axis=1), y.compress(near, axis=1)
                cells, step = cells.compress(near, axis=2), np.empty(len(at))
    found[at] = cells[(n - 1) % 2, (n - 1) % width]
    return found


def reach(low: np.ndarray, high: np.ndarray, shift: int = SHIFT) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value that each place can be aligned with."""
    n = low.shape[-1]
    near = [slice(max(0, i - shift), i + shift + 1) for i in range(n)]
    return np.stack([low[..., s].min(axis=-1) for s in near], -1), np.stack([high[..., s].max(axis=-1) for s in near], -1)


def _least(low: np.ndarray, high: np.ndarray, reach_low: np.ndarray, reach_high: np.ndarray) -> np.ndarray:
    """No alignment of a series within [low, high] with one of that reach costs less than this."""
    return np.maximum(0, np.maximum(reach_low - high, low - reach_high)).sum(axis=-1)


def aligned_pairs(names: list[str], x: np.ndarray, limit: np.ndarray, others: list[str], y: np.ndarray, other_limit: np.ndarray) -> tuple[np.ndarray, ...]:
    """(rows of x, rows of y, distances) of the pairs under different names that may lie within the limit of either row.

    Pairs that turn out to lie farther apart may have an infinite distance.
    """
    slack = 10.0 ** -(DECIMALS - 1)
    limit, other_limit = limit + slack, other_limit + slack
    near, outline, others = reach(y, y), reach(x, x), np.array(others, object)
    a, b = [], []
    for i, row in enumerate(x):
        far = np.maximum(limit[i], other_limit)
        rows = np.flatnonzero((_least(row, row, *near) <= far) & (others != names[i]))
        rows = rows[_least(y[rows], y[rows], outline[0][i], outline[1][i]) <= far[rows]]
        a.append(np.full(len(rows), i))
        b.append(rows)
    a, b = np.concatenate(a), np.concatenate(b)
    far = np.maximum(limit[a], other_limit[b])
    found = []
    for p in (slice(i, i + PAIRS) for i in range(0, len(a), PAIRS)):
        left, low, high = x[a[p]], near[0][b[p]], near[1][b[p]]
        cost = np.maximum(0, np.maximum(low - left, left - high))
        rest = cost[:, ::-1].cumsum(axis=1)[:, ::-1] - cost
        found.append(alignment_distance(left, y[b[p]], limit=far[p], rest=rest))
    return a, b, np.concatenate(found or [np.zeros(0)])


def _nearest(a: np.ndarray, b: np.ndarray, found: np.ndarray, others: list[str], k: int) -> list[tuple]:
    """(a, b, distance) of the k smallest distances of each a, equal ones by the name of b."""
    known = found < np.inf
    a, b, found = a[known], b[known], found[known]
    order = np.lexsort((np.argsort(np.argsort(np.array(others, object)))[b], np.round(found, DECIMALS), a))
    a, b, found = a[order], b[order], found[order]
    top = np.arange(len(a)) - np.searchsorted(a, a) < k
    return list(zip(a[top].tolist(), b[top].tolist(), found[top].tolist()))


def closest(names: list[str], x: np.ndarray, limit: np.ndarray, others: list[str], y: np.ndarray, k: int) -> tuple[list[tuple], np.ndarray]:
    """(row of x, row of y, distance) of each row's k closest rows of y under another name, and how many were aligned.

    Rows farther than `limit` may be missing.
    """
    a, b, found = aligned_pairs(names, x, limit, others, y, np.full(len(y), -np.inf))
    return _nearest(a, b, found, others, k), np.bincount(a, minlength=len(x))


def neighbour_limits(x: np.ndarray, k: int) -> np.ndarray:
    """For each row a distance within which it has k other rows of x; infinite if there are fewer."""
    n, tried = len(x), min(4 * k, len(x) - 1)
    if n <= k:
        return np.full(n, np.inf)
    # Rows that are close day by day are good candidates; only these are aligned.
    near = []
    for i in range(n):
        straight = np.abs(x - x[i]).sum(axis=1)
        straight[i] = np.inf
        near.append(np.argpartition(straight, tried - 1)[:tried])
    a, b = np.repeat(np.arange(n), tried), np.concatenate(near)
    found = np.concatenate([alignment_distance(x[a[i : i + PAIRS]], x[b[i : i + PAIRS]]) for i in range(0, len(a), PAIRS)])
    return np.sort(found.reshape(n, tried), axis=1)[:, k - 1]


def season_series(seen: DataFrame) -> DataFrame:
    """Per city and year the values of days 1, 11, ..., 361, on straight lines between observations and level outside them."""
    days = seen.groupBy("city", F.year("date").alias("year")).agg(F.sort_array(F.collect_list(F.struct(F.dayofyear("date").alias("day"), "ndvi"))).alias("seen"))

    def series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["series"] = [np.interp(DAYS, d, v).tolist() for d, v in zip(rows.pop("days"), rows.pop("values"))]
            yield rows

    return days.select("city", "year", F.col("seen.day").alias("days"), F.col("seen.ndvi").alias("values")).mapInPandas(series, "city string, year int, series array<double>")


def similar_seasons(series: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each city and year the k other cities whose series of that year aligns best: city, year, rank, neighbour, distance.

    Of equal distances the lower name comes first.
    """
    shared_dir(series.sparkSession)
    series = series.checkpoint()
    parts = max(1, -(-series.count() // block))
    level = F.aggregate("series", F.lit(0.0), lambda a, x: a + x)
    ranged = series.repartitionByRange(parts, "year", level, "city").withColumn("block", F.spark_partition_id())

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        x, names = np.stack(rows["series"]), rows["city"].tolist()
        # A season that found k neighbours here needs none farther than the last of them.
        limit = neighbour_limits(x, k)
        low, high = x.min(axis=0), x.max(axis=0)
        near = reach(low, high)
        return pd.DataFrame([{"year": rows["year"].iloc[0], "block": rows["block"].iloc[0], "names": names, "values": x.tobytes(), "limits": limit.tobytes(),
                              "limit": limit.max(), "low": low.tolist(), "high": high.tolist(), "reach_low": near[0].tolist(), "reach_high": near[1].tolist()}])

    arrays = ", ".join(f"{c} array<double>" for c in ("low", "high", "reach_low", "reach_high"))
    blocks = ranged.groupBy("year", "block").applyInPandas(gather, f"year int, block int, names array<string>, values binary, limits binary, limit double, {arrays}")
    blocks = blocks.checkpoint()
    outlines = blocks.select("year", "block", "reach_low", "reach_high").withColumnRenamed("block", "other")
    gap = F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("reach_low", "reach_high"),
                     lambda a, b: F.greatest(F.lit(0.0), b["reach_low"] - a["high"], a["low"] - b["reach_high"]))
    near = blocks.select("year", "block", "limit", "low", "high").join(outlines, "year")
    near = near.where(F.aggregate(gap, F.lit(0.0), lambda a, x: a + x) <= F.col("limit") + 10.0 ** -(DECIMALS - 1))
    # Distances are the same in both directions, so two blocks meet once if either needs the other.
    near = near.select("year", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("other")).distinct()
    pairs = near.join(blocks.select("year", "block", "names", "values", "limits"), ["year", "block"]).join(
        blocks.select("year", F.col("block").alias("other"), F.col("names").alias("other_names"), F.col("values").alias("other_values"), F.col("limits").alias("other_limits")), ["year", "other"])

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        r = pair.iloc[0]
        names, others = list(r["names"]), list(r["other_names"])
        x, y = (np.frombuffer(r[c]).reshape(-1, len(DAYS)) for c in ("values", "other_values"))
        a, b, found = aligned_pairs(names, x, np.frombuffer(r["limits"]), others, y, np.frombuffer(r["other_limits"]))
        rows = [(names[i], r["year"], others[j], d) for i, j, d in _nearest(a, b, found, others, k)]
        if r["block"] != r["other"]:
            rows += [(others[j], r["year"], names[i], d) for j, i, d in _nearest(b, a, found, names, k)]
        return pd.DataFrame(rows, columns=["city", "year", "neighbour", "distance"])

    found = pairs.groupBy("year", "block", "other").applyInPandas(compare, "city string, year int, neighbour string, distance double")
    season = Window.partitionBy("city", "year")
    rank = F.row_number().over(season.orderBy(F.round("distance", DECIMALS), "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("city", "year", "rank", "neighbour", "distance")
