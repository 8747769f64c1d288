"""Horizon bounds, peak flags, vintages, ranks and freshness thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio import schemas
from pluvio.operators import comparison, forecast, health, staging

AS_OF = "2030-06-28 06:30:00"


def _fc(spark, rows):
    base = {"city_id": 1, "lat": 1.0, "lon": 2.0, "country": "IN", "dt_txt": None,
            "feels_like": None, "temp_min": None, "temp_max": None, "pressure": None,
            "humidity": None, "wind_speed": None, "wind_deg": None, "wind_gust": None,
            "cloudiness": None, "weather_main": None, "weather_desc": None, "pop": 0.12345,
            "rain_3h": None, "snow_3h": None, "pipeline_city_query": None}
    out = []
    for city, valid, temp, vintage in rows:
        out.append(dict(base, city_name=city, dt=int(valid.replace(tzinfo=dt.timezone.utc)
                                                      .timestamp()),
                        dt_utc=valid, temp=temp, ingested_at=vintage))
    return staging.stg_forecast(spark.createDataFrame(out, schemas.RAW_FORECAST))


def test_horizon_bounds_peaks_and_vintages(spark):
    h = dt.datetime(2030, 6, 28, 6)
    v1, v2 = dt.datetime(2030, 6, 27, 0), dt.datetime(2030, 6, 28, 0)
    stg = _fc(spark, [
        ("A", h - dt.timedelta(seconds=1), 50.0, v1),          # before the horizon
        ("A", h, 30.0, v1), ("A", h + dt.timedelta(hours=3), 35.0, v1),
        ("A", h + dt.timedelta(hours=3), 35.0, v2),             # tie across vintages
        ("A", h + dt.timedelta(hours=21), 40.0, v2),            # next date
        ("A", h + dt.timedelta(hours=24), 60.0, v2),            # upper bound excluded
        ("B", h, None, v1),
    ])
    rows = forecast.peak_forecast_hour(forecast.forecast_horizon(stg, AS_OF)).collect()
    flags = sorted((r.city_name, str(r.forecast_at_utc), str(r.ingested_at), r.is_peak_temp_hour)
                   for r in rows)
    assert len(rows) == 5
    assert [f[3] for f in flags] == [False, True, True, True, True]
    latest = forecast.latest_forecast_vintage(stg).select("city_name", "ingested_at").distinct()
    assert sorted((r.city_name, r.ingested_at) for r in latest.collect()) == [("A", v2), ("B", v1)]
    view = forecast.forecast_next24h(stg, AS_OF).collect()
    # pop 0.12345 stages as 0.1235; 12.35 then rounds half away from zero.
    assert {r.precip_probability_pct for r in view} == {12.4}


def test_rank_ties_and_nulls(spark):
    rows = [(c, t) for c, t in [("A", 30.0), ("B", 35.0), ("C", 35.0), ("D", None)]]
    df = spark.createDataFrame(rows, "city_name string, temp_c double").select(
        "city_name", "temp_c", F.lit(50).cast("bigint").alias("humidity_pct"),
        F.lit(1.0).alias("wind_speed_mps"))
    for c in comparison.COMPARISON_COLUMNS:
        if c not in df.columns and not c.endswith("rank") and c != "temp_rank_hottest":
            df = df.withColumn(c, F.lit(None))
    ranks = {r.city_name: r.temp_rank_hottest for r in comparison.city_comparison(df).collect()}
    assert ranks == {"B": 1, "C": 1, "A": 3, "D": 4}


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2030, 6, 28, 6, 30)
    for minutes, state, note in [(89, "OK", None), (90, "WARN", "missed run"),
                                 (1439, "WARN", "missed run"), (1440, "WARN", "1 days old"),
                                 (2 * 1440 + 5, "WARN", "2 days old")]:
        ingested = as_of - dt.timedelta(minutes=minutes, seconds=30)
        df = spark.createDataFrame([(ingested, ingested)], "dt_utc timestamp, ingested_at timestamp")
        row = health.freshness(df, as_of).first()
        assert (row.age_minutes, row.status, row.note) == (minutes, state, note)
    empty = spark.createDataFrame([], "dt_utc timestamp, ingested_at timestamp")
    row = health.freshness(empty, as_of).first()
    assert (row.total_rows, row.status, row.latest_ingested_at) == (0, "FAIL", None)
