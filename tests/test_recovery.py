"""On-demand extraction, refreshes of several runs, gap recovery, the lake's copies, and forecast errors.

All payloads and responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pytest

from pluvio.operators import accuracy, fields, lake
from pluvio.plans import load, observe

DAY = dt.datetime(2030, 6, 28, 12)
CITIES = ["Nebelhafen", "Sandfurt"]


def _current(city, at=DAY, **more):
    return json.dumps({
        "coord": {"lon": 1.5, "lat": 50.5}, "weather": [{"id": 800, "main": "Clear", "description": "clear", "icon": "01d"}],
        "main": {"temp": 20.5, "feels_like": 20.0, "temp_min": 19.0, "temp_max": 22.0, "pressure": 1010, "humidity": 50},
        "wind": {"speed": 2.0, "deg": 90}, "clouds": {"all": 0}, "dt": int(at.replace(tzinfo=dt.timezone.utc).timestamp()),
        "sys": {"country": "XX", "sunrise": 1, "sunset": 2}, "id": 7, "name": city, "cod": 200, **more})


def _forecast(city):
    start = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())
    return json.dumps({"cod": "200", "cnt": 2, "list": [
        {"dt": start + 10800 * i, "main": {"temp": 18.0 + i, "humidity": 40, "pressure": 1000, "feels_like": 17.0,
                                           "temp_min": 17.0, "temp_max": 19.0},
         "weather": [{"main": "Clear", "description": "clear"}], "dt_txt": "2030-06-28 12:00:00"} for i in range(2)],
        "city": {"id": 7, "name": city, "coord": {"lat": 50.5, "lon": 1.5}, "country": "XX"}})


def _tables(spark, folder, responses=(), objects=(), raw=()):
    """The warehouse tables as Parquet; raw rows are (city_name, dt_utc, pipeline_city_query)."""
    spark.createDataFrame([("Nebelhafen", "XX", "Port Nebel"), ("Sandfurt", "XX", None)],
                          "name string, country string, owm_query string").write.parquet(f"{folder}/locations.parquet")
    spark.createDataFrame(list(responses), "run_id string, city string, endpoint string, http_status int, body string, "
                          "fetched_at timestamp").write.parquet(f"{folder}/api_responses.parquet")
    spark.createDataFrame([(k, b, DAY) for k, b in objects], "object_key string, body string, modified_at timestamp"
                          ).write.parquet(f"{folder}/lake_objects.parquet")
    from pluvio import schemas
    for name, schema in (("raw_current", schemas.RAW_CURRENT), ("raw_forecast", schemas.RAW_FORECAST)):
        rows = [{"city_name": c, "dt_utc": at, "dt": 1, "ingested_at": at, "pipeline_city_query": q}
                for c, at, q in raw] if name == "raw_current" else []
        spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema
                              ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _run(run, failing=(), hour=0):
    at = DAY + dt.timedelta(hours=hour)
    return [(run, city, endpoint, *((502, "bad gateway") if (city, endpoint) in failing else (200, body(city))), at)
            for city in CITIES for endpoint, body in (("current", _current), ("forecast", _forecast))]


def _key(city, at, root="data/raw/owm/", endpoint="current"):
    return f"{root}{endpoint}/city={city.lower()}/{at:year=%Y/month=%m/day=%d/hour=%H}/{city.lower()}_{at:%Y%m%dT%H%M%SZ}.json"


def test_gaps_are_filled_once(spark, tmp_path):
    days = [DAY - dt.timedelta(days=n) for n in range(4)]
    stamped = {"ingested_at": "2030-06-28T12:01:00+00:00"}
    objects = [(_key("Nebelhafen", at), _current("Nebelhafen", at, pipeline_city_query="Nebelhafen", **stamped))
               for at in days[:3]]
    objects += [(_key("Sandfurt", days[0]), _current("Sandfurt", days[0], **stamped)),
                (_key("Port", days[3]), _current("Port Nebel", days[3], **stamped))]
    raw = [("Port Nebel", days[0], None), ("Else", days[1], "Nebelhafen"), ("Nebelhafen", days[2], "Sandfurt")]
    folder = _tables(spark, tmp_path / "tables", objects=objects, raw=raw)

    def fill():
        return {(r.city, r.obs_date.day): (r.rows_added, r.filled) for r in load.backfill_gaps(
            spark, folder, "2030-06-25", "2030-06-28", str(tmp_path / "out")).collect()}

    assert fill() == {("Nebelhafen", 26): (1, True), ("Nebelhafen", 25): (1, True), ("Sandfurt", 28): (1, True),
                      ("Sandfurt", 27): (0, False), ("Sandfurt", 25): (0, False)}
    rows = spark.read.parquet(str(tmp_path / "out/raw_current")).count()
    assert fill() == {("Sandfurt", 27): (0, False), ("Sandfurt", 25): (0, False)}
    assert spark.read.parquet(str(tmp_path / "out/raw_current")).count() == rows == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_errors_equal_a_range_join(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = observe.forecast_accuracy(spark, folder)
    assert "Cartesian" not in rows._jdf.queryExecution().toString()
    con = duckdb.connect()
    for name in ("raw_forecast", "raw_current"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = {tuple(r[:3]): r[3:] for r in con.execute(accuracy.FORECAST_ACCURACY_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows.collect()}
    assert got.keys() == want.keys() and got
    assert all(math.isclose(a, b, abs_tol=1e-9) for key in got for a, b in zip(got[key], want[key]))


def test_field_audit(spark):
    rows = [("current", DAY.date(), '{"name": "x", "main": {"temp": 1, "temp": null}, "new": [1, {"a": true}, 2]}'),
            ("current", None, '{"name": 5}'), ("current", DAY.date(), "{'name': 1}"), ("forecast", None, None)]
    landed = spark.createDataFrame(rows, "endpoint string, landing_date date, body string")
    got = {(r.endpoint, r.path, r.json_type): (r.payloads, r.share, r.first_landed, r.loaded)
           for r in fields.field_audit(landed).collect()}
    held = {key: row for key, row in got.items() if row[0]}
    day = DAY.date()
    assert held == {
        ("current", "name", "string"): (1, 0.5, day, True), ("current", "name", "number"): (1, 0.5, None, True),
        ("current", "main", "object"): (1, 0.5, day, False), ("current", "main.temp", "null"): (1, 0.5, day, True),
        ("current", "new", "array"): (1, 0.5, day, False), ("current", "new[]", "number"): (1, 0.5, day, False),
        ("current", "new[]", "object"): (1, 0.5, day, False), ("current", "new[].a", "boolean"): (1, 0.5, day, False)}
    assert got["forecast", "list[].rain.3h", None] == (0, 0.0, None, True)
    assert ("forecast", "list[].weather[].id", None) not in got and ("current", "name", None) not in got
