"""Known answers for gates, coverage, ranks and loads, and what their plans read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio import schemas
from pluvio.operators import combined, extraction, health, lake, quality
from pluvio.plans import load, marts, observe
from pluvio.sources import tables, warehouse

DAY = dt.date(2030, 6, 28)


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _registry(spark):
    return spark.createDataFrame([("Nebelhafen", "Port Nebel"), ("Sandfurt", None)],
                                 "name string, owm_query string")


def test_gate_names_what_each_run_lacks(spark):
    rows = [("r1", "Nebelhafen", "current", "success"), ("r1", "Sandfurt", "current", "success"),
            ("r1", "Nebelhafen", "forecast", "success"), ("r1", "Sandfurt", "forecast", "failed"),
            *(("r2", c, e, "success") for c in ("Nebelhafen", "Sandfurt")
              for e in ("current", "forecast"))]
    outcomes = spark.createDataFrame(rows, "run_id string, city string, endpoint string, status string")
    got = {(r.run_id, r.endpoint): (r.missing, r.passed, r.gate_passed)
           for r in extraction.coverage_gate(outcomes, _registry(spark)).collect()}
    assert got == {("r1", "current"): ([], True, False),
                   ("r1", "forecast"): (["Sandfurt"], False, False),
                   ("r2", "current"): ([], True, True), ("r2", "forecast"): ([], True, True)}


def test_gate_gathers_only_missing_names(spark):
    outcomes = spark.createDataFrame([("r1", "Nebelhafen", "current", "success")],
                                     "run_id string, city string, endpoint string, status string")
    plan = _plan(extraction.coverage_gate(outcomes, _registry(spark)))
    assert "LeftAnti" in plan and "collect_set" not in plan and "array_except" not in plan


def test_coverage_accepts_a_location_under_its_alias(spark):
    at = dt.datetime(2030, 6, 28, 3)
    raw = spark.createDataFrame([("PORT NEBEL", at)], "city_name string, dt_utc timestamp")
    staged = spark.createDataFrame([("sandfurt", DAY)], "city_name string, observed_date date")
    got = {r.layer: (r.cities, r.missing, r.status) for r in health.city_coverage(
        raw, raw.limit(0), staged, _registry(spark), DAY, days=1).collect()}
    assert got == {"raw_current": (["PORT NEBEL"], ["sandfurt"], "WARN"),
                   "raw_forecast": ([], ["nebelhafen", "sandfurt"], "FAIL"),
                   "stg_current": (["sandfurt"], ["nebelhafen"], "WARN"),
                   "city_weather_daily": (["sandfurt"], ["nebelhafen"], "WARN")}


def test_combined_keeps_cities_without_forecasts(spark, small_dir):
    latest = marts.latest_observation(spark, small_dir)
    horizon = marts.forecast_horizon(spark, small_dir)
    city = latest.join(horizon, "city_name", "left_semi").select(F.min("city_name")).first()[0]
    got = combined.weather_combined(latest, horizon.where(F.col("city_name") == city))
    per_city = {r.city_name: r.n for r in got.groupBy("city_name").agg(
        F.count("forecast_at_utc").alias("n")).collect()}
    assert per_city.keys() == {r[0] for r in latest.select("city_name").collect()}
    assert [c for c, n in per_city.items() if n] == [city]


def test_suite_agrees_with_the_single_checks(spark, small_dir):
    suite = {(r.model, r.column_name, r.test): r.failures
             for r in observe.quality_suite(spark, small_dir).collect()}
    daily = marts.city_weather_daily(spark, small_dir)
    outside = quality.check_accepted_values(daily).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    assert len(suite) == 20
    assert suite["city_weather_daily", "dominant_weather", "accepted_values"] == outside
    assert suite["city_comparison", "city_name", "unique"] == 0
    nulls = marts.staged_current(spark, small_dir).where("temp_c IS NULL").count()
    assert suite["stg_current", "temp_c", "not_null"] == nulls


def test_only_named_days_are_read(spark, small_dir, tmp_path):
    path = str(tmp_path / "raw")
    raw = tables.raw_current(spark, small_dir)
    warehouse.append_raw(raw, path)
    day = raw.select(F.max(F.to_date("dt_utc"))).first()[0]
    some = warehouse.read_days(spark, path, schemas.RAW_CURRENT, [day])
    assert some.count() == raw.where(F.to_date("dt_utc") == F.lit(day)).count() > 0
    assert "dt_date" in _plan(some).split("PartitionFilters: [")[1].split("]")[0]


def test_second_upsert_changes_nothing(spark, small_dir, tmp_path):
    first, second = (sorted(map(str, load.upsert_current_rows(
        spark, small_dir, warehouse_dir=str(tmp_path)).collect())) for _ in range(2))
    assert first == second


def test_whole_lake_holds_every_date(spark, small_dir, tmp_path):
    whole = {(r.landing_date, r.endpoint): r for r in load.load_whole_lake(
        spark, small_dir, warehouse_dir=str(tmp_path / "whole")).collect()}
    objects = lake.chosen_objects(tables.lake_objects(spark, small_dir))
    assert len({day for day, _ in whole}) > 1
    assert sum(r.files for r in whole.values()) == objects.count()
    for endpoint in lake.ENDPOINTS:
        appended = sum(r.rows_appended for r in whole.values() if r.endpoint == endpoint)
        assert spark.read.parquet(str(tmp_path / "whole" / f"raw_{endpoint}")).count() == appended
    refused = spark.read.parquet(str(tmp_path / "whole" / "quarantine")).count()
    assert refused == sum(r.rejected for r in whole.values())
    for r in load.load_landing_date(spark, small_dir, DAY, warehouse_dir=str(tmp_path / "day")).collect():
        assert tuple(r)[1:] == tuple(whole[DAY, r.endpoint])[2:]
    dry = load.load_whole_lake(spark, small_dir, dry_run=True).collect()
    assert {(r.landing_date, r.endpoint): r for r in dry} == whole


def test_date_without_payloads_writes_no_table(spark, small_dir, tmp_path):
    rows = load.load_landing_date(spark, small_dir, "1999-01-01", warehouse_dir=str(tmp_path)).collect()
    assert {(r.files, r.rows_appended) for r in rows} == {(0, 0)}
    assert not [p for p in tmp_path.iterdir() if not p.name.startswith("staging-")]


def test_copies_are_sought_among_few_rows(spark, monkeypatch):
    monkeypatch.setattr(load, "ROWS_COMPARED", 100)
    row = ("city_name", "dt", "ingested_at", "temp")
    rows = spark.range(4000).selectExpr("concat('City ', id % 500)", "id % 1000", "timestamp_seconds(id % 1000)",
                                        "if(id % 2000 = 7, NULL, id % 1000 / 2)").toDF(*row)
    found = load.without_copies(rows).select("*", F.spark_partition_id().alias("task")).collect()
    assert len({r[:4] for r in found}) == len(found) == 1001
    assert len({r.task for r in found}) > 30
