"""Data-quality checks over hourly records and daily extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.time import parse_hour
from agrolens.operators.common import next_in_order

MEASURES = ["temperature", "humidity", "wind_speed", "precipitation"]
RECORD_COLUMNS = ["city", "timestamp"] + MEASURES


def quarantine_hourly(records: DataFrame) -> DataFrame:
    """Rows that cannot be placed in time ('bad_timestamp') or carry no measure ('no_measure')."""
    no_measure = None
    for m in MEASURES:
        c = F.col(m).isNull()
        no_measure = c if no_measure is None else (no_measure & c)
    reason = F.when(parse_hour("timestamp").isNull(), "bad_timestamp").when(no_measure, "no_measure")
    return records.select(*RECORD_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_hourly(records: DataFrame) -> DataFrame:
    """The complement of `quarantine_hourly`: rows placed in time with at least one measure."""
    any_measure = None
    for m in MEASURES:
        c = F.col(m).isNotNull()
        any_measure = c if any_measure is None else (any_measure | c)
    return records.where(parse_hour("timestamp").isNotNull() & any_measure)


def duplicate_keys(records: DataFrame) -> DataFrame:
    """(city, timestamp) keys held by several rows, with the number of distinct value sets."""
    versions = records.groupBy("city", "timestamp", *MEASURES).agg(F.count("*").alias("_n"))
    g = versions.groupBy("city", "timestamp").agg(F.sum("_n").alias("rows"), F.count("*").alias("versions"))
    return g.where(F.col("rows") > 1).select(
        "city", "timestamp", F.col("rows").cast("bigint").alias("rows"), "versions",
        (F.col("versions") > 1).alias("conflicting"),
    )


def hourly_quality(records: DataFrame) -> DataFrame:
    """Per city and year of a valid hour (NULL for invalid ones): repeats, bad times, NULLs, coverage.

    Exact repeats are counted per distinct row first, so the per-group
    aggregate only sums partial counts and never holds a whole group.
    """
    df = records.withColumn("_hour", parse_hour("timestamp")).withColumn("year", F.year("_hour"))
    per_row = df.groupBy("city", "year", *RECORD_COLUMNS[1:], "_hour").agg(F.count("*").alias("_n"))
    g = per_row.groupBy("city", "year").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count("*")).alias("repeated_rows"),
        F.sum(F.when(F.col("_hour").isNull(), F.col("_n")).otherwise(0)).alias("bad_timestamps"),
        *[F.sum(F.when(F.col(m).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{m}") for m in MEASURES],
        F.count_distinct("_hour").alias("_hours"),
        F.min("_hour").alias("_first"),
        F.max("_hour").alias("_last"),
    )
    expected = ((F.unix_seconds("_last") - F.unix_seconds("_first")) / 3600).cast("bigint") + 1
    valid_year = F.col("year").isNotNull()
    return g.select(
        "city", F.col("year").cast("int").alias("year"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ["rows", "repeated_rows", "bad_timestamps"] + [f"null_{m}" for m in MEASURES]],
        F.when(valid_year, F.col("_hours")).cast("bigint").alias("hours"),
        F.when(valid_year, expected).cast("bigint").alias("expected_hours"),
        F.when(valid_year, expected - F.col("_hours")).cast("bigint").alias("missing_hours"),
    )


def hourly_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing whole hours between each city's first and last valid hour.

    Present hours are made distinct, then each finds the next present hour
    month by month (see `next_in_order`); a jump of more than an hour is a gap.
    """
    hours = records.select("city", parse_hour("timestamp").alias("hour")).where(F.col("hour").isNotNull())
    hours = hours.select("city", F.date_trunc("hour", "hour").alias("hour")).distinct()
    nxt = next_in_order(hours, ["city"], "hour", F.date_trunc("month", "hour"), out="next_hour")
    gap = nxt.where(F.col("next_hour").isNotNull()).withColumn(
        "missing_hours", ((F.unix_seconds("next_hour") - F.unix_seconds("hour")) / 3600).cast("bigint") - 1
    ).where(F.col("missing_hours") > 0)
    return gap.select(
        "city", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("next_hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"), "missing_hours",
    )


def daily_conflicts(daily: DataFrame) -> DataFrame:
    """Grid-point days repeated with disagreeing extremes, or with max below min."""
    key = ["latitude", "longitude", "date"]
    inv = (F.col("temperature_2m_max") < F.col("temperature_2m_min"))
    per_version = daily.groupBy(*key, "temperature_2m_max", "temperature_2m_min").agg(
        F.count("*").alias("_n"), F.first(F.coalesce(inv, F.lit(False))).alias("_inv")
    )
    g = per_version.groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count("*").alias("versions"),
        F.sum(F.when(F.col("_inv"), F.col("_n")).otherwise(0)).alias("inverted"),
    )
    return g.where(((F.col("rows") > 1) & (F.col("versions") > 1)) | (F.col("inverted") > 0)).select(
        *key, F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"),
        F.col("inverted").cast("bigint").alias("inverted"),
    )
