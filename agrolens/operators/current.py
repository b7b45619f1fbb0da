"""Current-conditions calls: acceptance, snapshots, history and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.time import epoch_to_iso
from agrolens.operators.common import latest_by, next_in_order, salted_join
from agrolens.sources.documents import with_parsed
from agrolens.sources.schemas import CURRENT_BODY

# Seconds a reading's observation may trail its request before it counts as stale.
LATE_AFTER_S = 3600
# Hours without an accepted call after which a farm's snapshot is stale.
STALE_AFTER_H = 24
# Columns that identify one delivery recorded more than once.
DELIVERY_KEY = ["city", "requested_at", "status", "body"]


def parse_readings(readings: DataFrame) -> DataFrame:
    """Calls with parsed body fields and `usable` / `accepted` flags.

    A body is usable when it parses with a numeric `dt` and a `main` object;
    a call is accepted when it is usable and its status is 200 to 299.
    """
    df = with_parsed(readings, "body", CURRENT_BODY, "_doc")
    usable = F.coalesce(F.col("_doc.dt").isNotNull() & F.col("_doc.main").isNotNull(), F.lit(False))
    ok_status = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    return df.select(
        *readings.columns,
        F.col("_doc.dt").alias("dt"),
        F.col("_doc.main.temp").alias("temp_c"),
        F.col("_doc.main.humidity").alias("humidity_pct"),
        F.col("_doc.main.pressure").alias("pressure_hPa"),
        F.col("_doc.wind.speed").alias("wind_speed_m_s"),
        usable.alias("usable"),
        (usable & ok_status).alias("accepted"),
    )


def observed_at(dt="dt"):
    return F.timestamp_seconds(F.col(dt))


def snapshot_rows(accepted: DataFrame, keep=()) -> DataFrame:
    """Accepted calls in the snapshot's shape (coordinates from the request), plus `keep` columns."""
    return accepted.select(
        "city", F.col("req_lat").alias("parcel_lat"), F.col("req_lon").alias("parcel_lon"),
        epoch_to_iso("dt").alias("timestamp"), "temp_c", "humidity_pct", "wind_speed_m_s", "pressure_hPa",
        *keep,
    )


def current_snapshot(readings: DataFrame) -> DataFrame:
    """Per city, the snapshot from its latest accepted call (requested_at, then reading_id)."""
    acc = parse_readings(readings).where("accepted")
    return snapshot_rows(latest_by(acc, ["city"], ["requested_at", "reading_id"]))


def deliveries(readings: DataFrame) -> DataFrame:
    """One row per delivery: calls equal in city, requested_at, status and body, lowest reading_id kept."""
    return readings.groupBy(*DELIVERY_KEY).agg(F.min("reading_id").alias("reading_id"))


def snapshot_history(readings: DataFrame) -> DataFrame:
    """Every accepted delivery with the span [valid_from, valid_to) it was the snapshot.

    The next call per city is found day by day, so a farm with a very long
    history never sits in a single task.
    """
    acc = parse_readings(deliveries(readings)).where("accepted")
    acc = acc.withColumn("_order", F.struct("requested_at", "reading_id"))
    nxt = next_in_order(acc, ["city"], "_order", F.to_date("requested_at"), out="_next")
    return nxt.select(
        "city", "reading_id", F.col("requested_at").alias("valid_from"),
        F.col("_next.requested_at").alias("valid_to"), observed_at().alias("observed_at"),
        "temp_c", "humidity_pct", "pressure_hPa", "wind_speed_m_s",
    )


def late_readings(readings: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Accepted calls whose observation (dt) trails the request by more than `late_after_s`."""
    acc = parse_readings(readings).where("accepted")
    lag_us = F.unix_micros("requested_at") - (F.col("dt") * 1_000_000).cast("bigint")
    return acc.where(lag_us > late_after_s * 1_000_000).select(
        "reading_id", "city", "requested_at", observed_at().alias("observed_at"),
        (lag_us / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def fetch_failures(readings: DataFrame) -> DataFrame:
    """Calls per city and UTC month, split into accepted, HTTP errors, transport errors, unusable."""
    p = parse_readings(readings)
    st = F.col("status")
    return p.groupBy("city", F.date_format("requested_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(st >= 400).alias("http_errors"),
        F.count_if(st.isNull()).alias("transport_errors"),
        F.count_if((st < 400) & ~F.col("usable")).alias("unusable"),
    )


def stale_snapshots(readings: DataFrame, stale_after_h: int = STALE_AFTER_H) -> DataFrame:
    """Cities with no accepted call, or none within `stale_after_h` of the newest call in the data.

    The per-city last accepted time is joined back to every call with a
    salted join, so one very busy city is still counted by many tasks.
    """
    p = parse_readings(readings).select("reading_id", "city", "requested_at", "accepted")
    per_city = p.groupBy("city").agg(
        F.max(F.when(F.col("accepted"), F.col("requested_at"))).alias("last_accepted"),
        F.count("*").alias("calls"),
    )
    # `now` is a single row, so broadcasting it is bounded; the constant key
    # makes this a hash join rather than a nested loop.
    now = p.agg(F.max("requested_at").alias("_now")).withColumn("_k", F.lit(1))
    stale = per_city.withColumn("_k", F.lit(1)).join(F.broadcast(now), "_k").drop("_k")
    stale = stale.where(
        F.col("last_accepted").isNull()
        | (F.col("last_accepted") < F.col("_now") - F.make_interval(hours=F.lit(stale_after_h)))
    ).select("city", "last_accepted", "calls")
    j = salted_join(p, stale.select("city", "last_accepted"), "city", salt_source=["reading_id"])
    failed = j.where(
        ~F.col("accepted") & (F.col("last_accepted").isNull() | (F.col("requested_at") > F.col("last_accepted")))
    )
    counts = failed.groupBy("city", "_salt").agg(F.count("*").alias("_n")).groupBy("city").agg(
        F.sum("_n").alias("failed_since")
    )
    out = stale.join(counts, "city", "left")
    return out.select("city", "last_accepted", "calls",
                      F.coalesce(F.col("failed_since"), F.lit(0)).cast("bigint").alias("failed_since"))
