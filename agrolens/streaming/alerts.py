"""Frost and heat alerts per farm, kept up to date from the stream of current-conditions calls.

The stream keeps state per group of farms and slice of time, some weeks long:
the slice's readings. A farm alone has few of them, and a state entry costs far
more than a reading. Whatever a micro-batch brings, late or not, only the farms'
slices it touches are cut into runs again, and each gets a new version in the result
table. The view takes every slice's newest version and joins runs that go on
from one slice into the next. No task sees a farm's whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agrolens.operators.current import DELIVERY_KEY, observed_at, parse_readings
from agrolens.streaming.batches import merged_view, run_available, write_batch
from agrolens.streaming.jobs import read_arrivals

# An alert holds readings that all lie below the first or all above the second limit (°C).
FROST_BELOW_C, HEAT_ABOVE_C = 0.0, 30.0
# An observation may reach the service this long after it was made, and a call the stream this long after a newer one.
LATE_DAYS = 7
# Length of a slice. Longer ones mean fewer state entries, shorter ones less to rewrite per reading.
SLICE_DAYS = 28
# Groups that farms are dealt into. Fewer mean fewer state entries, more mean smaller ones and more tasks at a time.
FARM_GROUPS = 256
DAY_S = 86_400

SLICE_KEY = ["city", "slice", "late_reading_id"]
HELD = ["reading_id", "dt", "temp_c", "city", "delivery"]
STATE = "reading_id array<bigint>, dt array<double>, temp_c array<double>, city array<string>, delivery array<string>"
RUNS = ["kind", "first_reading_id", "started", "ended", "readings", "extreme_c"]
SLICE = ("city string, slice bigint, late_reading_id bigint, kind array<string>, first_reading_id array<bigint>, started array<double>, "
         "ended array<double>, readings array<bigint>, extreme_c array<double>")


def cut_into_runs(readings: list[tuple[int, float, float]], frost_below: float, heat_above: float) -> list[tuple]:
    """Unbroken runs of frost, heat or neither (kind None) of readings (id, time, temperature), with the fields RUNS, in order of time."""
    def kind(reading: tuple) -> str | None:
        return "frost" if reading[2] < frost_below else "heat" if reading[2] > heat_above else None

    runs = []
    for name, run in groupby(sorted(readings, key=lambda r: (r[1], r[0])), kind):
        ids, times, temperatures = zip(*run)
        extreme = min(temperatures) if name == "frost" else max(temperatures)
        runs.append((name, ids[0], times[0], times[-1], len(ids), extreme))
    return runs


def temperature_alert_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None,
                             frost_below: float = FROST_BELOW_C, heat_above: float = HEAT_ABOVE_C, late_days: int = LATE_DAYS, slice_days: int = SLICE_DAYS,
                             farm_groups: int = FARM_GROUPS) -> None:
    """Update the runs of every farm and slice that newly arrived calls observe.

    Accepted calls with a temperature count, each delivery once, under its
    lowest reading_id. A slice's readings stay in the checkpoint until no call
    can be due for it any more: a timer removes them `late_days` after the
    slice's end, by the time of the newest call less `late_days`. A reading
    that comes later still changes nothing; `late_alert_readings` lists it.
    `slice_days` and `farm_groups` must stay the same for one checkpoint.
    """
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        at = int(key[1])
        closes, now = ((at + 1) * slice_days + late_days) * DAY_S * 1000, state.getCurrentWatermarkMs()
        new = [row for f in frames for row in zip(*(f[c].tolist() for c in HELD))]
        if closes <= now:
            if state.exists:
                state.remove()
            yield pd.DataFrame([(row[3], at, row[0], *[None] * len(RUNS)) for row in new], columns=[*SLICE_KEY, *RUNS])
            return
        # Of one delivery recorded more than once, the lowest id stays.
        held = {row[-1]: row for row in sorted([*new, *(zip(*state.get) if state.exists else ())], reverse=True)}
        state.update(tuple(map(list, zip(*held.values()))))
        state.setTimeoutTimestamp(closes)
        touched = {row[3]: [] for row in new}
        for row in held.values():
            if row[3] in touched:
                touched[row[3]].append(row[:3])
        runs = ((city, cut_into_runs(readings, frost_below, heat_above)) for city, readings in touched.items())
        yield pd.DataFrame([(city, at, None, *map(list, zip(*found))) for city, found in runs], columns=[*SLICE_KEY, *RUNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("version", F.lit(batch_id).cast("bigint")), table, batch_id)

    calls = read_arrivals(spark, source, "current_readings", max_files).withWatermark("requested_at", f"{late_days} days")
    calls = parse_readings(calls).where("accepted and temp_c is not null").withColumn("slice", F.floor(F.col("dt") / (slice_days * DAY_S)))
    delivery = F.md5(F.to_json(F.struct(*DELIVERY_KEY)))
    slices = calls.select("city", "slice", "requested_at", "reading_id", "dt", "temp_c", delivery.alias("delivery"))
    slices = slices.withColumn("farms", F.pmod(F.xxhash64("city"), F.lit(farm_groups))).groupBy("farms", "slice")
    run_available(slices.applyInPandasWithState(update, SLICE, STATE, "update", GroupStateTimeout.EventTimeTimeout), handle, checkpoint, "update")


def join_slices(slices: DataFrame) -> DataFrame:
    """Alerts from one row of runs per farm and slice.

    Runs within a slice are final. Only its first and last run can go on in
    a neighbouring slice, so a farm's window holds two rows per slice at most.
    """
    runs = slices.select("city", "slice", F.posexplode(F.arrays_zip(*RUNS)).alias("i", "run"), F.size("kind").alias("n"))
    runs = runs.select("city", "slice", "i", "n", "run.*")
    inner = (F.col("i") > 0) & (F.col("i") < F.col("n") - 1)
    farm = Window.partitionBy("city").orderBy("slice", "i")
    after_inner = (F.col("i") > 0) & (F.col("n") > 2)
    starts = after_inner | ~F.col("kind").eqNullSafe(F.lag("kind").over(farm))
    edges = runs.where(~inner).withColumn("starts", starts).withColumn("chain", F.sum(F.col("starts").cast("int")).over(farm))
    order: Column = F.struct("slice", "i")
    joined = edges.where(F.col("kind").isNotNull()).groupBy("city", "kind", "chain").agg(
        F.min_by("first_reading_id", order).alias("first_reading_id"), F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("readings").alias("readings"), F.when(F.col("kind") == "frost", F.min("extreme_c")).otherwise(F.max("extreme_c")).alias("extreme_c"))
    alerts = runs.where(inner & F.col("kind").isNotNull()).select("city", *RUNS).unionByName(joined.drop("chain"))
    return alerts.select("first_reading_id", "city", "kind", observed_at("started").alias("started_at"),
                         observed_at("ended").alias("ended_at"), "readings", "extreme_c")


def temperature_alert_view(spark: SparkSession, table: str) -> DataFrame | None:
    """All alerts as of the newest micro-batch, open ones included."""
    slices = merged_view(spark, table, SLICE_KEY, ["version"])
    return None if slices is None else join_slices(slices.where(F.col("late_reading_id").isNull()))


def late_alert_readings(spark: SparkSession, table: str) -> DataFrame | None:
    """Readings that came after their slice of time was closed: city and reading_id."""
    slices = merged_view(spark, table, SLICE_KEY, ["version"])
    return None if slices is None else slices.where(F.col("late_reading_id").isNotNull()).select("city", F.col("late_reading_id").alias("reading_id"))
