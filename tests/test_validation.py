"""Response validation rules, restated on payloads written for these tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pluvio.functions.jsonprobe import set_string_fields
from pluvio.operators import validation
from pluvio.session import ensure_utc

# Payloads made up for these tests: a calm, foggy harbour that doesn't exist.
CURRENT = {
    "coord": {"lon": -4.5, "lat": 51.25},
    "weather": [{"id": 741, "main": "Fog", "description": "fog", "icon": "50n"}],
    "main": {"temp": 7.25, "feels_like": 5.5, "temp_min": 6.0, "temp_max": 8.0,
             "pressure": 1021, "humidity": 96},
    "wind": {"speed": 0.75, "deg": 45},
    "dt": 1909000800,
    "name": "Nebelhafen",
}
INTERVAL = {"dt": 1909008000, "main": {"temp": 6.5}, "dt_txt": "2030-06-29 18:00:00"}
FORECAST = {"list": [INTERVAL] * 3, "city": {"name": "Nebelhafen", "country": "XX"}}


def _current(**changes):
    body = copy.deepcopy(CURRENT)
    for key, value in changes.items():
        if value is _DROP:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body)


_DROP = object()


def _classify(spark, endpoint, bodies):
    fetched = dt.datetime(2030, 6, 29, 0, 0, 1)
    rows = [("run", f"c{i}", endpoint, 200, b, fetched) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "run_id string, city string, endpoint string, "
                                     "http_status int, body string, fetched_at timestamp")
    fn = validation.validate_current if endpoint == "current" else validation.validate_forecast
    out = {r["city"]: r for r in fn(df).collect()}
    return [out[f"c{i}"] for i in range(len(bodies))]


def test_current_rules(spark):
    main_hot = dict(CURRENT["main"], temp=60.5)
    main_cold = dict(CURRENT["main"], temp=-90.5)
    main_wet = dict(CURRENT["main"], humidity=100.5)
    main_edge = dict(CURRENT["main"], temp=60, humidity=0)
    main_low = dict(CURRENT["main"], temp=-90, humidity=100)
    bodies = [
        _current(), _current(main=_DROP), _current(weather=_DROP), _current(weather=[]),
        _current(main=main_hot), _current(main=main_cold), _current(main=main_wet),
        _current(main=main_edge), _current(main=main_low), '{"coord": {', "",
        _current(wind=None), _current(main=None), _current(main=dict(CURRENT["main"], temp="30")),
        _current(dt=_DROP, name=_DROP), _current() + " trailing", "{'coord': 1}",
    ]
    got = [(r["reason"], r["missing"]) for r in _classify(spark, "current", bodies)]
    assert got == [
        (None, []), ("missing_keys", ["main"]), ("missing_keys", ["weather"]),
        ("weather_not_list", []), ("temp_out_of_range", []), ("temp_out_of_range", []),
        ("humidity_out_of_range", []), (None, []), (None, []), ("unparsable", []),
        ("unparsable", []), (None, []), ("temp_out_of_range", []), ("temp_out_of_range", []),
        ("missing_keys", ["dt", "name"]), ("unparsable", []), ("unparsable", []),
    ]


def test_forecast_rules(spark):
    no_txt = {k: v for k, v in INTERVAL.items() if k != "dt_txt"}
    bodies = [
        json.dumps(FORECAST), json.dumps({"city": FORECAST["city"]}),
        json.dumps({"list": [], "city": {}}), json.dumps({"list": [no_txt], "city": {}}),
        json.dumps({"list": [INTERVAL, {"main": {}}], "city": {}}),
        json.dumps({"list": None, "city": None}), "[1, 2]",
    ]
    got = [(r["reason"], r["missing"]) for r in _classify(spark, "forecast", bodies)]
    assert got == [
        (None, []), ("missing_keys", ["list"]), ("list_empty", []), ("interval_invalid", []),
        (None, []), ("list_empty", []), ("unparsable", []),
    ]


@pytest.mark.parametrize("status,body,kind", [
    (None, None, "transport"), (429, '{"cod":429}', "http"), (200, "<html>", "unparsable"),
    (200, _current(weather=[]), "validation"), (200, _current(), None),
])
def test_error_kinds(spark, status, body, kind):
    fetched = dt.datetime(2030, 6, 29, 0, 0, 1)
    df = spark.createDataFrame([("run", "c", "current", status, body, fetched)],
                               "run_id string, city string, endpoint string, http_status int, "
                               "body string, fetched_at timestamp")
    row = validation.classify_responses(df).first()
    assert row["error_kind"] == kind
    assert row["succeeded"] == (kind is None)


def test_error_keeps_the_whole_body(spark):
    page = "<html>" + "busy " * 200
    df = spark.createDataFrame([("run", "c", "current", 502, page, dt.datetime(2030, 6, 29))],
                               "run_id string, city string, endpoint string, http_status int, "
                               "body string, fetched_at timestamp")
    assert validation.classify_responses(df).first()["error"] == f"HTTP 502: {page}"


def test_rules_read_a_body_once(spark):
    df = spark.createDataFrame([], "run_id string, city string, endpoint string, http_status int, "
                                   "body string, fetched_at timestamp")
    for validate, field in ((validation.validate_forecast, "list"), (validation.validate_current, "weather")):
        plan = validate(df)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(f"from_json(StructField({field}") == 1


def test_stamped_text_keeps_its_values_on_one_line(spark):
    ensure_utc(spark)  # as every job does: repeated keys are allowed
    bodies = ["{}", " { } \n", '{"a": 1}\r\n', '{\n "a": "}\\n",\n "b": {"c": [1, {}]}}\t', '{"x": 1, "a": 2.50}',
              '{"a": 1, "a": 2}', json.dumps({"list": [1.25, None, {"x": 1}]}, indent=1)]
    stamp = {"x": 'q"}\n', "y": "é"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", set_string_fields(
        F.col("body"), {name: F.lit(value) for name, value in stamp.items()}).alias("stamped")).collect()
    assert [json.loads(r.stamped) for r in rows] == [json.loads(r.body) | stamp for r in rows]
    assert not any("\n" in r.stamped or "\r" in r.stamped or r.stamped.count('"x":"') != 1 for r in rows)
