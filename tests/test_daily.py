"""The daily summary: a hand-computed group, tie rules and an independent oracle."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from pluvio import schemas
from pluvio.operators import daily, staging
from pluvio.plans import marts


NOON = 1908014400  # 2030-06-18 12:00 UTC


def _raw_row(dt_s, temp, feels, humidity, pressure, category="Clouds", ingested=None):
    """A reading made up for these tests."""
    return {
        "city_name": "Nebelhafen", "city_id": 7, "lat": 51.25, "lon": -4.5, "country": "XX",
        "dt": dt_s, "dt_utc": dt.datetime.fromtimestamp(dt_s, dt.timezone.utc),
        "temp": temp, "feels_like": feels, "temp_min": temp, "temp_max": temp,
        "pressure": pressure, "humidity": humidity, "wind_speed": 2.5, "wind_deg": 90,
        "wind_gust": 4.25, "visibility": 6000, "cloudiness": 40, "weather_id": 802,
        "weather_main": category, "weather_desc": "scattered clouds", "weather_icon": "03d",
        "sunrise": NOON - 8 * 3600, "sunset": NOON + 8 * 3600 + 1800,
        "ingested_at": ingested or dt.datetime(2030, 6, 18, 13, tzinfo=dt.timezone.utc),
        "pipeline_city_query": "Nebelhafen",
    }


def test_hand_computed_group(spark):
    rows = [_raw_row(NOON, 20.0, 19.0, 60, 1010),
            _raw_row(NOON + 600, 23.0, 22.0, 50, 1012),
            _raw_row(NOON + 600, 23.0, 22.0, 50, 1012)]
    raw = spark.createDataFrame(rows, schemas.RAW_CURRENT)
    out = daily.city_weather_daily(staging.stg_current(raw)).collect()
    assert len(out) == 1
    r = out[0]
    # (20 + 23 + 23) / 3 = 22; (19 + 22 + 22) / 3 = 21; 160 / 3 = 53.33; 3034 / 3 = 1011.33
    assert (r.avg_temp_c, r.min_temp_c, r.max_temp_c, r.temp_range_c) == (22.0, 20.0, 23.0, 3.0)
    assert (r.avg_feels_like_c, r.avg_humidity_pct, r.avg_pressure_hpa) == (21.0, 53.3, 1011.3)
    assert (r.daylight_hours, r.snapshot_count) == (16.5, 3)
    assert r.avg_wind_gust_mps == 4.25 and r.dominant_weather == "Clouds"


def test_exact_half_rounds_away_from_zero(spark):
    # 0.125 and -0.125 are exact halves at two places; doubles near them must not drift.
    rows = [_raw_row(NOON, t, t, 50, 1000) for t in (0.12, 0.13)]
    rows += [dict(_raw_row(NOON + 86400, t, t, 50, 1000)) for t in (-0.12, -0.13)]
    out = daily.city_weather_daily(staging.stg_current(
        spark.createDataFrame(rows, schemas.RAW_CURRENT))).orderBy("weather_date").collect()
    assert [r.avg_temp_c for r in out] == [0.13, -0.13]


def test_dominant_ties_and_nulls(spark):
    rows = [_raw_row(NOON + i, 30.0, 30.0, 50, 1000, c)
            for i, c in enumerate(["Rain", "Clear", "Rain", "Clear", None, None, None, "clear"])]
    stg = staging.stg_current(spark.createDataFrame(rows, schemas.RAW_CURRENT))
    exact = daily.dominant_weather(stg).first()
    assert (exact.dominant_weather, exact.dominant_count, exact.category_rows) == ("Clear", 2, 5)
    assert daily.city_weather_daily(stg).first().dominant_weather == "Clear"
    approx = daily.dominant_weather_approx(stg).first()
    assert approx.dominant_weather in ("Clear", "Rain") and approx.category_rows == 5
    none = staging.stg_current(spark.createDataFrame(
        [_raw_row(NOON, 30.0, 30.0, 50, 1000, None)], schemas.RAW_CURRENT))
    row = daily.dominant_weather(none).first()
    assert (row.dominant_weather, row.dominant_count, row.category_rows) == (None, 0, 0)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_matches_oracle(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = marts.city_weather_daily(spark, folder).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW raw_current AS SELECT * FROM "
                f"read_parquet('{folder}/raw_current.parquet')")
    cols = daily.DAILY_COLUMNS
    want = con.execute(daily.CITY_WEATHER_DAILY_SQL).fetchall()

    def key(r):
        return tuple(str(r[i]) for i in (4, 0, 1, 2, 3))

    got_rows = sorted((tuple(r[c] for c in cols) for r in got), key=key)
    want_rows = sorted(want, key=key)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        for name, a, b in zip(cols, g, w):
            if isinstance(b, dt.datetime) and b.tzinfo is not None:
                b = b.astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert _close(a, b), (name, g[:5], a, b)
