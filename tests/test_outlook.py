"""The dashboard's trend and outlook, and the status document, on small known inputs."""

from __future__ import annotations

import datetime as dt
import json

from pluvio.operators import outlook
from pluvio.plans import marts, observe


def test_trends_use_calendar_days(spark):
    day = dt.date(2030, 6, 1)
    means = {0: 10.0, 1: 12.35, 3: None, 4: 8.0, 8: 9.0}
    rows = [("Nebelhafen", None, 1.0, 2.0, day + dt.timedelta(days=d), t) for d, t in means.items()]
    df = spark.createDataFrame(rows, "city_name string, country string, latitude double, "
                                     "longitude double, weather_date date, avg_temp_c double")
    got = {(r.weather_date - day).days: (r.change_1d_c, r.avg_7d_c, r.days_7d)
           for r in outlook.temperature_trends(df).collect()}
    assert got == {0: (None, 10.0, 1), 1: (2.35, 11.175, 2), 3: (None, 11.175, 2),
                   4: (None, 30.35 / 3, 3), 8: (None, 8.5, 2)}


def test_outlook_counts_reloaded_vintages_once(spark, small_dir):
    stg = marts.staged_forecast(spark, small_dir)
    once = sorted(map(str, outlook.five_day_outlook(stg).collect()))
    assert once == sorted(map(str, outlook.five_day_outlook(stg.union(stg)).collect()))
    assert all(r.intervals <= 8 and r.min_temp_c <= r.max_temp_c
               for r in outlook.five_day_outlook(stg).collect())


def test_outlook_moves_only_the_columns_it_needs(spark, small_dir):
    found = outlook.five_day_outlook(marts.staged_forecast(spark, small_dir))
    moves = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert moves and not any("humidity_pct" in line for line in moves)


def test_status_document_agrees_with_the_matrix(spark, small_dir):
    matrix = {r.date: r for r in observe.status_matrix(spark, small_dir).collect()}
    documents = {r.date: json.loads(r.document)
                 for r in observe.status_document(spark, small_dir).collect()}
    assert documents.keys() == matrix.keys()
    for date, found in documents.items():
        for name in ("lake_current_cities", "lake_forecast_cities", "mart_cities"):
            assert len(found[name]) == matrix[date][name]
        for name in ("raw_rows", "lake_ok", "raw_ok", "mart_ok", "missing_from_mart"):
            assert found[name] == matrix[date][name]
