"""Lake scanning, root merging, flattening and quarantine on built objects."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pluvio.operators import lake

# Made-up payloads for the tests, shaped like landed API payloads.
CURRENT = {"coord": {"lat": 1.5, "lon": 2.5}, "weather": [{"id": 800, "main": "Clear"}],
           "main": {"temp": 30.0, "humidity": 40, "pressure": 1000}, "wind": {"speed": 2.0},
           "clouds": {"all": 5}, "sys": {"country": "IN", "sunrise": 1, "sunset": 2},
           "dt": 1908143640, "id": 7, "name": "Testpur",
           "ingested_at": "2030-06-20T00:00:02+00:00", "pipeline_city_query": "Testpur"}
INTERVAL = {"dt": 1908198000, "dt_txt": "2030-06-20 15:00:00", "main": {"temp": 31.0},
            "rain": {"3h": 0.5}, "snow": {"3h": 1.25}, "weather": [{"main": "Rain"}]}
FORECAST = {"city": {"id": 7, "name": "Testpur", "country": "IN", "coord": {"lat": 1, "lon": 2}},
            "list": [INTERVAL, dict(INTERVAL, dt=1908208800)],
            "ingested_at": "2030-06-20T12:00:06.123456+00:00", "pipeline_city_query": "Testpur"}

P = "city=testpur/year=2030/month=06/day=20/hour=00/"


def _objects(spark, items):
    rows = [(k, b, dt.datetime(2030, 6, 20)) for k, b in items]
    return spark.createDataFrame(rows, "object_key string, body string, modified_at timestamp")


def _with(base, **changes):
    out = dict(base)
    for key, value in changes.items():
        if value is None and key.startswith("drop_"):
            out.pop(key[5:])
        else:
            out[key] = value
    return json.dumps(out)


def test_scan_merge_and_parse(spark):
    body = json.dumps(CURRENT)
    objs = _objects(spark, [
        ("data/raw/owm/current/" + P + "a_1.json", body),
        ("data/owm/current/" + P + "a_1.json", body),
        ("data/raw/raw/owm/current/" + P + "b_2.json", body),
        ("data/raw/owm/current/" + P + "c_3.json.tmp", body),
        ("data/raw/owm/current/city=testpur/year=2030/month=06/day=20/d_4.json", body),
        ("data/raw/owm/notes.txt", "landing zone"),
        ("data/raw/owm/forecast/city=x/year=2030/month=02/day=30/e_5.json", "{}"),
    ])
    scanned = {r.object_key: r for r in lake.lake_scan(objs, "current").collect()}
    assert len(scanned) == 4
    no_hour = scanned["data/raw/owm/current/city=testpur/year=2030/month=06/day=20/d_4.json"]
    assert (no_hour.root, no_hour.city, no_hour.month, no_hour.hour) == (
        "data/raw/owm/", "testpur", 6, None)
    merged = {r.file_name: r for r in lake.lake_merge_roots(objs).collect()}
    assert merged["a_1.json"].root == "data/raw/owm/" and merged["a_1.json"].copies == 2
    assert merged["b_2.json"].root == "data/raw/raw/owm/"
    dated = {r.object_key for r in lake.lake_scan_date(objs, "2030-06-20").collect()}
    assert len(dated) == 4
    parsed = {r.object_key: r for r in lake.parse_partitions(objs).collect()}
    assert all(k.endswith(".json") for k in parsed)
    assert "data/raw/owm/forecast/city=x/year=2030/month=02/day=30/e_5.json" not in parsed
