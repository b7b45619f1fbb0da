"""Gap-free hourly weather against a plain loop over made-up hours."""

import datetime as dt
import random

from agrolens.operators.completion import INTERPOLATED, MEASURES, complete_hours

START = dt.datetime(2024, 1, 30)


def text(hour):
    return (START + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M")


def by_plain_loop(records, landed, gap):
    out = {}
    for city in {r[0] for r in records}:
        own = {}
        for r in {r for r in records if r[0] == city}:
            own.setdefault(dt.datetime.fromisoformat(r[1]).replace(minute=0), []).append(r[2:])
        known, hour = {}, min(own)
        while hour <= max(own):
            other = next((x[2:] for x in landed if x[:2] == (city, hour.strftime("%Y-%m-%dT%H:%M"))), (None,) * 4)
            row = []
            for i in range(4):
                values = [v[i] for v in own.get(hour, []) if v[i] is not None]
                row.append((sum(values) / len(values), False) if values else (other[i], other[i] is not None))
            known[hour] = row
            hour += dt.timedelta(hours=1)
        hours = sorted(known)
        for k, hour in enumerate(hours):
            row = list(known[hour])
            for i, m in enumerate(MEASURES):
                if row[i][0] is None and m in INTERPOLATED:
                    before = next((h for h in reversed(hours[:k]) if known[h][i][0] is not None), None)
                    after = next((h for h in hours[k + 1 :] if known[h][i][0] is not None), None)
                    if before and after and after - before <= dt.timedelta(hours=gap):
                        a, b = known[before][i][0], known[after][i][0]
                        row[i] = (a + (b - a) * ((hour - before) / (after - before)), True)
            out[city, hour] = tuple(None if v is None else round(v, 6) for v, _ in row) + (any(f for _, f in row),)
    return out


def test_equals_plain_loop_across_slices(spark):
    rng = random.Random(8)
    value = lambda: rng.choice([None, None, round(rng.uniform(-5, 30), 1)])
    # Two months with holes of all lengths, readings at odd minutes, repeats and conflicting copies.
    kept = [(c, text(h)) for c in ("a", "b") for h in range(1500) if rng.random() < 0.35]
    records = [(c, t[:-2] + rng.choice(["00", "00", "30"]), value(), value(), value(), value()) for c, t in kept]
    records += records[:50] + [(c, t, 1.0, None, 2.0, 0.5) for c, t in kept[100:120]]
    landed = [(c, text(h), value(), value(), value(), value()) for c in ("a", "b", "x") for h in range(-5, 1510) if rng.random() < 0.1]
    schema = "city string, timestamp string, " + ", ".join(f"{m} double" for m in MEASURES)
    bad = [("a", "2024-02-30T05:00", 9.0, 9.0, 9.0, 9.0)]
    tables = [spark.createDataFrame(rows, schema) for rows in (records + bad, landed)]
    for gap in (6, 30 * 24 + 5):
        rows = complete_hours(*tables, max_gap_hours=gap).collect()
        got = {(r.city, r.hour_start): tuple(None if r[m] is None else round(r[m], 6) for m in MEASURES) + (r.filled,) for r in rows}
        assert len(rows) == len(got) and got == by_plain_loop(records, landed, gap)
    assert complete_hours(tables[0].limit(0), tables[1]).count() == 0


def test_a_long_history_is_listed_by_many_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from agrolens.operators import completion

    monkeypatch.setattr(completion, "HOURS_PER_TASK", 2000)
    schema = "city string, timestamp string, " + ", ".join(f"{m} double" for m in MEASURES)
    records = spark.createDataFrame([("a", "2020-01-01T00:00", 1.0, 1.0, 1.0, 1.0), ("a", "2023-12-31T23:00", 1.0, 1.0, 1.0, 1.0)], schema)
    hours = complete_hours(records, records.limit(0)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in hours) == 1461 * 24 and max(r["count"] for r in hours) < 1461 * 24 / 3
