"""Known answers for run outcomes, data checks, health checks and the status report.

All rows, payloads and responses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pluvio import schemas
from pluvio.operators import comparison, extraction, health, lake, quality, staging, status
from pluvio.plans import transform

DAY = dt.date(2030, 6, 28)
NOON = dt.datetime(2030, 6, 28, 12, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def _day(back):
    return DAY - dt.timedelta(days=back)


def _at(back):
    return NOON - dt.timedelta(days=back)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("Nebelhafen", "Port Nebel"), ("Sandfurt", None)], "name string, owm_query string")


def _raw(spark, rows):
    """Raw current rows of (city_name, observed, ingested, temperature)."""
    columns = schemas.RAW_CURRENT.fieldNames()
    made = [{"city_name": city, "dt": int(at.timestamp()), "dt_utc": at, "ingested_at": ingested, "temp": temp,
             "humidity": 50, "weather_main": "Clear"} for city, at, ingested, temp in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in made], schemas.RAW_CURRENT)


def test_latest_observation_breaks_ties(spark):
    late = NOON + 5 * MINUTE
    rows = [("Nebelhafen", NOON, NOON, 1.0), ("Nebelhafen", NOON, late, 5.0), ("Nebelhafen", NOON, late, 3.0),
            ("Nebelhafen", NOON - MINUTE, late + MINUTE, 9.0),     # older, though ingested last
            ("Sandfurt", NOON, NOON, 2.0), ("Sandfurt", NOON, late, 8.0)]
    latest = comparison.latest_observation(staging.stg_current(_raw(spark, rows))).collect()
    assert {r.city_name: r.temp_c for r in latest} == {"Nebelhafen": 3.0, "Sandfurt": 8.0}


def test_outcomes_and_summary_of_runs(spark):
    stamp = int(NOON.timestamp())
    reading = {"temp": 20.0, "feels_like": 20.0, "temp_min": 19.0, "temp_max": 21.0, "pressure": 1010, "humidity": 50}
    sky = [{"id": 800, "main": "Clear", "description": "clear", "icon": "01d"}]
    current = json.dumps({"name": "x", "id": 7, "cod": 200, "dt": stamp, "coord": {"lat": 1.5, "lon": 2.5}, "main": reading,
                          "weather": sky, "wind": {"speed": 1.0, "deg": 9}, "clouds": {"all": 0}, "sys": {"country": "XX"}})
    forecast = json.dumps({"cod": "200", "cnt": 1, "city": {"id": 7, "name": "x", "country": "XX", "coord": {"lat": 1.5, "lon": 2.5}},
                           "list": [{"dt": stamp, "main": reading, "weather": sky, "dt_txt": "2030-06-28 12:00:00"}]})
    rows = [("r1", "Port Nebel", "current", 200, current, NOON), ("r1", "Port Nebel", "forecast", 502, "bad gateway", NOON),
            ("r1", "Port Nebel", "forecast", 200, forecast, NOON + 5 * MINUTE),                   # a second try
            ("r1", "Sandfurt", "current", 200, "no JSON", NOON), ("r1", "Sandfurt", "forecast", 404, "{}", NOON),
            ("r2", "Port Nebel", "current", 500, "", NOON), ("r2", "Port Nebel", "forecast", 500, "", NOON),
            ("r2", "Sandfurt", "current", 200, current, NOON), ("r2", "Sandfurt", "forecast", 200, "{}", NOON)]
    responses = spark.createDataFrame(rows, "run_id string, city string, endpoint string, http_status int, body string, "
                                            "fetched_at timestamp")
    folder = "year=2030/month=06/day=28/hour=12"
    got = {(r.run_id, r.city): (r.status, r["keys"], r.error_kind) for r in extraction.extraction_outcomes(responses).collect()}
    assert got == {
        ("r1", "Port Nebel"): ("success", [f"raw/owm/current/city=port_nebel/{folder}/port_nebel_20300628T120000Z.json",
                                           f"raw/owm/forecast/city=port_nebel/{folder}/port_nebel_20300628T120500Z.json"], None),
        ("r1", "Sandfurt"): ("failed", [], "unparsable"),
        ("r2", "Port Nebel"): ("failed", [], "http"),
        ("r2", "Sandfurt"): ("failed", [f"raw/owm/current/city=sandfurt/{folder}/sandfurt_20300628T120000Z.json"], "validation")}
    runs = extraction.run_summary(extraction.combine_endpoints(extraction.endpoint_outcomes(responses))).collect()
    assert {r.run_id: tuple(r)[2:] for r in runs} == {
        "r1": (2, 1, 1, ["Sandfurt"], False, True), "r2": (2, 0, 2, ["Port Nebel", "Sandfurt"], True, True)}


def test_data_checks_name_what_fails(spark):
    rows = [("a", "Rain", -20.0), ("a", "Lava", 55.0), (None, "Lava", -20.01), (None, None, 55.5), ("b", "Rain", None)]
    model = spark.createDataFrame(rows, "city_name string, dominant_weather string, temp_c double")
    nulls = quality.check_not_null({"m": model, "n": model.limit(0)}, {"m": ["city_name", "temp_c"], "n": ["temp_c"]})
    assert sorted(map(tuple, nulls.collect())) == [
        ("m", "city_name", 2, 5, False), ("m", "temp_c", 1, 5, False), ("n", "temp_c", 0, 0, True)]
    assert [tuple(r) for r in quality.check_unique(model).collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(model).collect()] == [("Lava", 2)]
    timed = model.selectExpr("*", "timestamp_seconds(0) AS observed_at_utc", "timestamp_seconds(0) AS ingested_at")
    assert sorted(r.temp_c for r in quality.check_range(timed).collect()) == [-20.01, 55.5]


def _objects(spark, files):
    """An inventory of empty payloads for (root, endpoint, city, days back, file name)."""
    return spark.createDataFrame(
        [(f"{root}{endpoint}/city={city}/{_day(back):year=%Y/month=%m/day=%d}/hour=12/{name}.json", "{}")
         for root, endpoint, city, back, name in files], "object_key string, body string")


def test_lake_health_counts_the_canonical_root(spark, registry):
    main, legacy = lake.ROOTS[0], lake.ROOTS[-1]
    files = [(main, e, c, 0, "a") for e in lake.ENDPOINTS for c in ("nebelhafen", "sandfurt")]
    files += [(main, "current", "nebelhafen", 1, "a"), (main, "current", "nebelhafen", 1, "b"),
              (legacy, "current", "sandfurt", 1, "a"), (main, "forecast", "sandfurt", 1, "a")]
    got = {r.date: tuple(r)[1:] for r in health.health_lake(_objects(spark, files), registry, DAY, 3).collect()}
    both = ["nebelhafen", "sandfurt"]
    assert got == {_day(0): (2, 2, [], [], "OK"), _day(1): (2, 1, ["sandfurt"], ["nebelhafen"], "WARN"),
                   _day(2): (0, 0, both, both, "FAIL")}


def test_table_health_by_date(spark, registry):
    seen = [("Nebelhafen", 0), ("Nebelhafen", 0), ("Sandfurt", 0), ("Nebelhafen", 1), ("Nebelhafen", 2), ("Sandfurt", 2)]
    raw = spark.createDataFrame([(c, _at(back)) for c, back in seen], "city_name string, dt_utc timestamp")
    ahead = spark.createDataFrame([("Sandfurt", _at(0)), ("Sandfurt", _at(1))], "city_name string, dt_utc timestamp")
    got = {r.date: tuple(r)[1:] for r in health.health_raw(raw, ahead, registry, DAY, 3).collect()}
    assert got == {_day(0): (3, 2, 1, 1, 2, "OK"), _day(1): (1, 1, 1, 1, 2, "WARN"), _day(2): (2, 2, 0, 0, 2, "FAIL")}

    dated = raw.where(raw.dt_utc > _at(2)).selectExpr("city_name", "to_date(dt_utc) AS observed_date")
    got = {r.date: tuple(r)[1:] for r in health.health_staging(dated, registry, DAY, 3).collect()}
    assert got == {_day(0): (3, 2, 2, "OK"), _day(1): (1, 1, 2, "WARN"), _day(2): (0, 0, 2, "FAIL")}

    summary = dated.distinct().withColumnRenamed("observed_date", "weather_date")
    view = ahead.selectExpr("to_date(dt_utc) AS forecast_date")
    got = {r.date: tuple(r)[1:] for r in health.health_marts(summary, view, registry, registry, DAY, 3).collect()}
    assert got == {_day(0): (2, 2, 1, 2, 2, "OK"), _day(1): (1, 1, 1, 2, 2, "WARN"), _day(2): (0, 0, 0, 2, 2, "FAIL")}


def test_summary_lists_repairs_in_order(spark):
    rows = [("marts", "FAIL"), ("marts", "OK"), ("lake", "OK"), ("lake", "WARN"), ("raw", "OK"), ("raw", "OK")]
    found = health.health_summary(spark.createDataFrame(rows, "stage string, status string"))
    assert {r.stage: tuple(r)[1:] for r in found.collect()} == {
        "lake": (1, 1, 0, False, "extract", 1, False), "raw": (2, 0, 0, True, None, None, False),
        "marts": (1, 0, 1, False, "marts", 4, False)}
    well = health.health_summary(spark.createDataFrame(rows[-2:], "stage string, status string"), ["raw"]).collect()
    assert [r.overall_healthy for r in well] == [True]


def test_status_report_meets_names_and_aliases(spark, registry):
    objects = _objects(spark, [(root, endpoint, "nebelhafen", 0, "a") for root in lake.ROOTS[:2] for endpoint in lake.ENDPOINTS])
    raw = spark.createDataFrame([("Port Nebel", "Nebelhafen", _at(0))] * 2 + [("Sandfurt", None, _at(9))],
                                "city_name string, pipeline_city_query string, dt_utc timestamp")
    staged = raw.selectExpr("city_name", "to_date(dt_utc) AS observed_date")
    presence = status.layer_presence(objects, raw, staged, DAY, 2)
    assert sorted(map(tuple, presence.collect())) == [
        (DAY, "nebelhafen", True, True, 2, False), (DAY, "port_nebel", False, False, 0, True)]
    matrix = status.status_matrix(presence, registry, DAY, 2)
    assert {r.date: tuple(r)[1:] for r in matrix.collect()} == {
        DAY: (1, 1, False, True, 2, True, 1, False, ["sandfurt"]),
        _day(1): (0, 0, False, False, 0, False, 0, False, ["nebelhafen", "sandfurt"])}
    assert [r.actions for r in status.next_action(matrix, DAY).collect()] == [["extract", "transform"]]


@pytest.mark.parametrize("mart_ok, lake_ok, raw_ok, actions", [
    (True, False, False, []), (False, True, False, ["load"]), (False, True, True, ["transform"]),
    (False, False, False, ["extract"])])
def test_next_action(spark, mart_ok, lake_ok, raw_ok, actions):
    matrix = spark.createDataFrame([(DAY, mart_ok, lake_ok, raw_ok), (_day(1), False, False, True)],
                                   "date date, mart_ok boolean, lake_ok boolean, raw_ok boolean")
    assert [r.actions for r in status.next_action(matrix, DAY).collect()] == [actions]


def test_rebuilt_models_replace_the_earlier_ones(spark, tmp_path):
    ahead = spark.createDataFrame([], schemas.RAW_FORECAST)
    rows = [("Nebelhafen", _at(0), NOON, 20.0), ("Nebelhafen", _at(1), NOON, 21.0), ("Sandfurt", _at(0), NOON, 22.0)]
    for kept in (rows, rows[:2]):
        models = transform.models_from_raw(_raw(spark, kept), ahead)
        report = transform.publish_models(spark, models, str(tmp_path)).collect()
        cities = len({r[0] for r in kept})
        assert [tuple(r) for r in report] == [
            ("stg_current", "view", len(kept)), ("stg_forecast", "view", 0), ("weather_combined", "table", cities),
            ("city_weather_daily", "table", len(kept)), ("city_comparison", "table", cities), ("forecast_next24h", "table", 0)]
    assert [r.temp_c for r in spark.read.parquet(str(tmp_path / "city_comparison")).collect()] == [20.0]
