"""Hourly series, corrected forecasts and withdrawn loads, on made-up observations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from pluvio import schemas
from pluvio.operators import accuracy, daily, series, staging
from pluvio.plans import load
from pluvio.sources import warehouse

UTC = dt.timezone.utc
DAY = dt.datetime(2030, 6, 10, tzinfo=UTC)


def _raw(spark, rows, schema=schemas.RAW_CURRENT):
    """Raw rows from (city_name, time, ingested_at, measurements)."""
    full = [{"city_name": c, "dt": int(at.timestamp()), "dt_utc": at, "ingested_at": ingested, **more}
            for c, at, ingested, more in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in full], schema)


def test_hours_lie_between_readings(spark):
    random = np.random.default_rng(1)
    readings = {}  # minutes from the start, over three weeks: short, long and too long gaps
    at = -900
    while at < 22 * 1440:
        readings[at] = float(random.integers(-50, 400)) / 10
        at += int(random.choice([60, 90, 360, 780, 781, 1500]))
    rows = [("Nebelhafen", DAY + dt.timedelta(minutes=m), DAY, {"temp": t, "humidity": 40 if m == 0 else None})
            for m, t in readings.items()]
    rows += rows[:40]  # reloads change nothing
    rows += [("Sandfurt", DAY, DAY, {"temp": 1.0, "pressure": 1000}), ("Sandfurt", DAY, DAY, {"temp": 2.0, "pressure": 1000})]
    end = (DAY + dt.timedelta(days=20)).date()
    got = {(r.city_name, r.hour_utc.replace(tzinfo=UTC)): r for r in series.hourly_series(_raw(spark, rows), DAY.date(), end).collect()}
    assert len(got) == 2 * 21 * 24
    times = sorted(readings)
    for hour in range(21 * 24):
        minute = 60 * hour
        before = max((t for t in times if t <= minute), default=None)
        after = min((t for t in times if t >= minute), default=None)
        wanted = None
        if before is not None and after is not None and after - before <= 780:
            wanted = np.interp(minute, [before, after], [readings[before], readings[after]])
        found = got["Nebelhafen", DAY + dt.timedelta(minutes=minute)].temp_c
        assert found == (None if wanted is None else pytest.approx(wanted))
    here = got["Sandfurt", DAY]
    assert (here.temp_c, here.humidity_pct, here.pressure_hpa) == (1.5, None, 1000.0)
    assert got["Sandfurt", DAY + dt.timedelta(hours=1)].temp_c is None


def test_forecasts_are_corrected_by_a_line(spark):
    seen, forecasts = [], []
    for i in range(40):
        at = DAY + dt.timedelta(hours=6 * i)
        for city, count in (("Nebelhafen", 40), ("Sandfurt", 29), ("Steinau", 40)):
            if i < count:
                said = 7.0 if city == "Steinau" else float(i % 9)
                forecasts += 2 * [(city, at, at - dt.timedelta(hours=3), {"temp": said})]
                seen.append((city, at, at, {"temp": 2 + 0.5 * (i % 9)}))
    latest = DAY + dt.timedelta(hours=6 * 39, seconds=5400)
    for city in ("Nebelhafen", "Sandfurt", "Steinau", "Neustadt"):
        forecasts += 2 * [(city, latest + dt.timedelta(hours=3), latest, {"temp": 20.0})]
    seen.append(("Nebelhafen", latest + dt.timedelta(hours=3), latest, {"temp": -90.0}))  # not known by then
    got = accuracy.forecast_correction(_raw(spark, forecasts, schemas.RAW_FORECAST), _raw(spark, seen)).collect()
    assert {r.city_name: (r.temp_c, round(r.corrected_temp_c, 9), r.learned_from) for r in got} == {
        "Nebelhafen": (20.0, 12.0, 40), "Sandfurt": (20.0, 20.0, 29), "Steinau": (20.0, 20.0, 40),
        "Neustadt": (20.0, 20.0, 0)}
    assert len(got) == 4


def test_withdrawn_rows_can_be_put_back(spark, tmp_path):
    first, second = DAY, DAY + dt.timedelta(days=1)
    rows = [("Nebelhafen", first, first, {"temp": 1.0}), ("Nebelhafen", first, second, {"temp": 9.0}),
            ("Nebelhafen", first, second, {"temp": 9.0}), ("Sandfurt", second, second, {"temp": 5.0}),
            ("Sandfurt", second + dt.timedelta(days=1), second + dt.timedelta(days=1), {"temp": 6.0})]
    folder, out = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    _raw(spark, rows).write.parquet(f"{folder}/raw_current.parquet")
    _raw(spark, rows[3:], schemas.RAW_FORECAST).write.parquet(f"{folder}/raw_forecast.parquet")

    def run():
        found = load.withdraw_ingestion(spark, folder, second, second + dt.timedelta(hours=12), out).collect()
        return {(r.table_name, r.event_date): (r.rows_removed, r.rows_left) for r in found}

    def stored(path, schema=schemas.RAW_CURRENT):
        return Counter(map(str, warehouse.read_raw(spark, path, schema).collect()))

    assert run() == {("raw_current", first.date()): (2, 1), ("raw_current", second.date()): (1, 0),
                     ("raw_forecast", second.date()): (1, 0)}
    left = warehouse.read_raw(spark, f"{out}/raw_current", schemas.RAW_CURRENT)
    assert left.count() == 2
    summary = spark.read.parquet(f"{out}/city_weather_daily").select(*daily.DAILY_COLUMNS)
    assert Counter(map(str, summary.collect())) == Counter(
        map(str, daily.city_weather_daily(staging.stg_current(left)).select(*daily.DAILY_COLUMNS).collect()))
    assert run() == {}
    for name, schema in (("raw_current", schemas.RAW_CURRENT), ("raw_forecast", schemas.RAW_FORECAST)):
        (apart,) = (tmp_path / "warehouse" / "withdrawn").glob(f"*/{name}")
        warehouse.append_raw(warehouse.read_raw(spark, str(apart), schema), f"{out}/{name}")
        assert stored(f"{out}/{name}", schema) == stored(f"{folder}/{name}.parquet", schema)
