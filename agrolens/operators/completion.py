"""Gap-free hourly weather from records with holes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.time import parse_hour

MEASURES = ["temperature", "humidity", "wind_speed", "precipitation"]
# Rain falls or doesn't; a value between two hours says nothing about it.
INTERPOLATED = MEASURES[:3]
# Longest time between two known values that a straight line may bridge.
MAX_GAP_HOURS = 6
HOUR_S, SLICE_HOURS = 3600, 30 * 24
# Hours that one task lists and fills.
HOURS_PER_TASK = 500_000


def hour_of(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / HOUR_S) * HOUR_S


def known_hours(records: DataFrame, landed: DataFrame, reach: int, length: int) -> DataFrame:
    """One row per city, slice of time and hour, with values from `records` or else from `landed`.

    A slice is `length` seconds long and also lists the hours up to `reach`
    seconds before and after it, all between the city's first and last record.
    Columns: city, slice, hour (epoch seconds), the measures and `landed`
    (whether one came from there). Hours without any reading have null measures.

    Slices are dealt out before their hours are listed, over as many tasks as
    the number of hours needs; all that follows happens within a slice.
    """
    raw = records.select("city", parse_hour("timestamp").alias("at"), "timestamp", *MEASURES).where(F.col("at").isNotNull()).distinct()
    own = raw.groupBy("city", hour_of(F.col("at")).alias("hour")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    at = parse_hour("timestamp")
    extra = landed.where(F.minute(at) == 0).select("city", F.unix_seconds(at).alias("hour"), *[F.col(m).alias(f"landed_{m}") for m in MEASURES])
    valid = records.select("city", hour_of(parse_hour("timestamp")).alias("hour")).where(F.col("hour").isNotNull())
    ends = valid.groupBy("city").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    total = ends.agg(F.sum((F.col("last") - F.col("first")) / HOUR_S + 1)).first()[0] or 0
    tasks = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // HOURS_PER_TASK))
    slices = ends.withColumn("slice", F.explode(F.sequence(F.floor(F.col("first") / length), F.floor(F.col("last") / length))))
    slices = slices.select("city", "slice", F.greatest("first", F.col("slice") * length - reach).alias("low"),
                           F.least("last", (F.col("slice") + 1) * length - HOUR_S + reach).alias("high"))
    near = F.array_distinct(F.array(*[F.floor((F.col("hour") + d) / length) for d in (-reach, 0, reach)]))
    known = own.unionByName(extra, True).withColumn("slice", F.explode(near))
    dealt = known.unionByName(slices, True).repartition(tasks, "city", "slice")
    listed = F.when(F.col("hour").isNull(), F.sequence("low", "high", F.lit(HOUR_S))).otherwise(F.array("hour"))
    rows = dealt.select("city", "slice", F.col("low").isNotNull().alias("due"), F.explode(listed).alias("hour"), *MEASURES, *[f"landed_{m}" for m in MEASURES])
    hours = rows.groupBy("city", "slice", "hour").agg(F.max("due").alias("due"), *[F.max(m).alias(m) for m in [*MEASURES, *[f"landed_{m}" for m in MEASURES]]])
    from_landed = [F.col(m).isNull() & F.col(f"landed_{m}").isNotNull() for m in MEASURES]
    return hours.where("due").select("city", "slice", "hour", *[F.coalesce(m, f"landed_{m}").alias(m) for m in MEASURES], F.greatest(*from_landed).alias("landed"))


def complete_hours(records: DataFrame, landed: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Hourly weather without missing hours: one row per city and hour from its first to its last valid record.

    Each measure is, by the first rule that gives a value: the mean of the
    hour's records, exact repeats counted once; the value of `landed`, a table
    with one row per city and timestamp, at exactly that hour; or, except for
    precipitation, the value on the straight line between the nearest earlier
    and later values, if these are at most `max_gap_hours` apart. `filled`
    tells whether a value came from the second or third rule.

    Time is cut into slices of 30 days or more. Hours near a slice's edge are
    known to both neighbours, so each hour finds all values in reach within
    its own slice, and no task holds a farm's whole history.
    """
    reach, length = max_gap_hours * HOUR_S, max(SLICE_HOURS, max_gap_hours) * HOUR_S
    rows = known_hours(records, landed, reach, length)
    order = Window.partitionBy("city", "slice").orderBy("hour")

    def between(m: str) -> Column:
        known = F.when(F.col(m).isNotNull(), F.struct(F.col("hour").alias("at"), F.col(m).alias("value")))
        before = F.last(known, True).over(order.rangeBetween(-reach, -1))
        after = F.first(known, True).over(order.rangeBetween(1, reach))
        line = before["value"] + (after["value"] - before["value"]) * (F.col("hour") - before["at"]) / (after["at"] - before["at"])
        return F.when(F.col(m).isNull() & (after["at"] - before["at"] <= reach), line)

    lines = {m: f"line_{m}" for m in INTERPOLATED}
    rows = rows.withColumns({name: between(m) for m, name in lines.items()}).where(F.floor(F.col("hour") / length) == F.col("slice"))
    values = [F.coalesce(m, lines[m]).alias(m) if m in lines else F.col(m) for m in MEASURES]
    filled = F.greatest("landed", *[F.col(name).isNotNull() for name in lines.values()])
    return rows.select("city", F.timestamp_seconds("hour").alias("hour_start"), *values, filled.alias("filled"))
