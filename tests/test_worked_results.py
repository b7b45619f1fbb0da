"""Results worked out by hand on small made-up tables with nulls, repeats and ties."""

import json
from datetime import date, datetime

import pytest

from agrolens.plans import current, weather
from agrolens.sources.schemas import TABLES


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def reading(number, city, requested_at, status, body):
    return number, city, None, None, at(requested_at), status, None, body if body is None else json.dumps(body)


def landing(number, city, landed_at, hours):
    path = f"/data/raw/weather/{city}/{city}_weather_2024-01-01_2024-01-31.json"
    if hours is None:
        return number, path, at(landed_at), '{"hourly": '
    n = len(hours)
    body = {"hourly": {"time": [*hours], "temperature_2m": [*hours.values()], "relative_humidity_2m": [50.0] * n,
                       "rain": [0.0] * n, "wind_speed_10m": [1.0] * n, "precipitation": [0.0] * n}}
    return number, path, at(landed_at), json.dumps(body)


MEASURES = {"temp": 5.0, "humidity": 40, "pressure": 1000}
FIRST = {"dt": 1706695200, "main": MEASURES, "wind": {"speed": 2.5}}
ROWS = {
    "current_readings": [
        reading(1, "A", "2024-01-31T10:00", 200, FIRST),
        reading(2, "A", "2024-01-31T10:00", 200, FIRST),  # delivered again
        reading(3, "A", "2024-01-31T10:00", 200, FIRST | {"main": MEASURES | {"temp": 6.0}}),  # another at the same time
        reading(4, "A", "2024-02-01T09:00", 500, None),
        reading(5, "A", "2024-02-01T10:00", None, None),
        reading(6, "A", "2024-02-01T11:00", 200, {"dt": "soon", "main": {}}),
        reading(7, "A", "2024-02-01T12:00", 304, FIRST),
        reading(8, "B", "2024-02-02T12:00", 200, {"dt": 1706875200, "main": {}}),
        reading(9, "C", "2024-02-02T00:00", 200, None),
        reading(10, "D", "2024-02-01T12:00", 200, FIRST),  # exactly a day before the newest call
    ],
    "hourly_records": [
        ("X", "2023-12-31T22:00", 1.0, 50.0, 1.0, 0.0),
        ("X", "2023-12-31T22:00", 1.0, 50.0, 1.0, 0.0),
        ("X", "2023-12-31T23:00", None, 50.0, 1.0, None),
        ("X", "2024-01-01T02:00", 3.0, 50.0, 1.0, 0.0),
        ("X", "2024-01-01T02:00", 4.0, 50.0, 1.0, 0.0),
        ("X", "2024-01-01T04:00", None, 50.0, None, 0.0),
        ("X", "2024-02-30T00:00", 9.0, None, 1.0, 0.0),  # no such day
        ("Y", "2024-01-01T00:00", 1.0, 50.0, 1.0, 0.0),
    ],
    "weather_landing": [
        landing(1, "X", "2024-02-01", {"2024-01-01T02:00": 9.0, "2024-01-01T05:00": 9.0}),
        landing(2, "X", "2024-02-02", {"2024-01-01T02:00": 3.0, "2024-01-01T04:00": None, "2024-01-01T06:00": 1.0}),
        landing(3, "Y", "2024-02-02", {"2024-01-01T00:00": 1.0}),
        landing(4, "Y", "2024-02-02", None),  # landed at the same time, cut off
        landing(5, "Z", "2024-02-02", {"2024-01-01T00:00": 1.0}),
    ],
    "daily_weather": [
        (1.0, 2.0, "2024-01-01", 10.0, 5.0), (1.0, 2.0, "2024-01-01", 10.0, 5.0),
        (1.0, 2.0, "2024-01-02", 10.0, 5.0), (1.0, 2.0, "2024-01-02", 10.0, None),
        (1.0, 2.0, "2024-01-03", 4.0, 5.0),
        (1.0, 2.0, "2024-01-04", None, 5.0),
        (1.0, 2.0, "2024-01-05", None, None), (1.0, 2.0, "2024-01-05", None, None),
    ],
}
EXPECTED = [
    (current.current_weather_history, [
        ("A", 1, at("2024-01-31T10:00"), at("2024-01-31T10:00"), at("2024-01-31T10:00"), 5.0, 40.0, 1000.0, 2.5),
        ("A", 3, at("2024-01-31T10:00"), None, at("2024-01-31T10:00"), 6.0, 40.0, 1000.0, 2.5),
        ("B", 8, at("2024-02-02T12:00"), None, at("2024-02-02T12:00"), None, None, None, None),
        ("D", 10, at("2024-02-01T12:00"), None, at("2024-01-31T10:00"), 5.0, 40.0, 1000.0, 2.5)]),
    (current.stale_snapshot_cities, [("A", at("2024-01-31T10:00"), 7, 4), ("C", None, 1, 1)]),
    (current.fetch_failure_summary, [
        ("A", "2024-01", 3, 3, 0, 0, 0), ("A", "2024-02", 4, 0, 1, 1, 1), ("B", "2024-02", 1, 1, 0, 0, 0),
        ("C", "2024-02", 1, 0, 0, 0, 1), ("D", "2024-02", 1, 1, 0, 0, 0)]),
    (weather.hourly_gaps, [
        ("X", at("2024-01-01T00:00"), at("2024-01-01T01:00"), 2), ("X", at("2024-01-01T03:00"), at("2024-01-01T03:00"), 1)]),
    (weather.hourly_quality_report, [
        ("X", None, 1, 0, 1, 0, 1, 0, 0, None, None, None), ("X", 2023, 3, 1, 0, 1, 0, 0, 1, 2, 2, 0),
        ("X", 2024, 3, 0, 0, 1, 0, 1, 0, 2, 3, 1), ("Y", 2024, 1, 0, 0, 0, 0, 0, 0, 1, 1, 0)]),
    (weather.landing_revision_summary, [
        ("X", date(2024, 1, 1), date(2024, 1, 31), 2, at("2024-02-01"), at("2024-02-02"), 2, True),
        ("Y", date(2024, 1, 1), date(2024, 1, 31), 2, at("2024-02-02"), at("2024-02-02"), 4, False)]),
    (weather.records_vs_landing_reconciliation, [
        ("X", "2023-12", 2, 0, 0, 0), ("X", "2024-01", 0, 1, 2, 1), ("Y", "2024-01", 1, 0, 0, 0), ("Z", "2024-01", 0, 1, 0, 0)]),
    (weather.daily_weather_conflicts, [(1.0, 2.0, "2024-01-02", 2, 2, 0), (1.0, 2.0, "2024-01-03", 1, 1, 1)]),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job, rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_result_worked_out_by_hand(spark, lake, job, rows):
    assert sorted(map(tuple, job(spark, lake).collect()), key=str) == sorted(rows, key=str)
