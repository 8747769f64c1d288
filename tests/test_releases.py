"""Published tables stay whole while new releases are written, tested or refused. All rows are made up."""

from __future__ import annotations

import pytest

from pluvio.operators import quality
from pluvio.plans import marts, transform
from pluvio.sources import releases


def _daily(spark, condition):
    return spark.createDataFrame([("Nebelhafen", "2030-06-28", 20.0, 50.0, condition)], "city_name string, "
                                 "weather_date string, avg_temp_c double, avg_humidity_pct double, dominant_weather string")


def test_only_tables_that_pass_are_published(spark, tmp_path):
    out, untested = str(tmp_path), spark.range(3)
    first = transform.publish_tested(spark, {"city_weather_daily": _daily(spark, "Rain"), "weather_combined": untested}, out)
    assert {tuple(r) for r in first.collect()} == {("city_weather_daily", 0, True, 1), ("weather_combined", 0, True, 3)}
    worse = _daily(spark, "Frogs").union(_daily(spark, None))
    second = transform.publish_tested(spark, {"city_weather_daily": worse, "weather_combined": spark.range(5)}, out)
    assert {tuple(r) for r in second.collect()} == {("city_weather_daily", 2, False, 1), ("weather_combined", 0, True, 5)}
    assert releases.read_published(spark, out, "city_weather_daily").first().dominant_weather == "Rain"


def test_a_failed_write_leaves_the_earlier_table(spark, tmp_path):
    out = str(tmp_path)
    transform.publish_tested(spark, {"weather_combined": spark.range(3)}, out)
    reader = releases.read_published(spark, out, "weather_combined")
    with pytest.raises(Exception, match="broken"):
        transform.publish_tested(spark, {"weather_combined": spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('broken')) AS id")}, out)
    assert reader.count() == releases.read_published(spark, out, "weather_combined").count() == 3
    with pytest.raises(FileNotFoundError):
        releases.read_published(spark, out, "city_comparison")


def test_a_release_of_all_tables(spark, small_dir, tmp_path):
    found = {r.model: r for r in transform.release_models(spark, small_dir, warehouse_dir=str(tmp_path)).collect()}
    models = transform.build_models(spark, small_dir)
    failures = {name: 0 for name in found}
    for test in quality.quality_suite(models).collect():
        if test.model in failures:
            failures[test.model] += test.failures
    assert {name: r.failures for name, r in found.items()} == failures
    assert all(r.row_count == models[name].count() for name, r in found.items() if r.published)
    assert any(r.published for r in found.values())


def test_heat_waves_end_at_cooler_and_missing_days(spark):
    from pluvio.operators import outlook
    highs = {28: 41.0, 29: 43.5, 30: 43.5, 1: 40.0, 2: 39.9, 3: 45.0, 5: 45.0, 6: None, 7: 50.0}
    rows = [("Sandfurt", None, 1.5, f"2030-{6 if day > 20 else 7:02}-{day:02}", high) for day, high in highs.items()]
    rows += [("Sandfurt", "XX", 1.5, "2030-06-29", 42.0), ("Sandfurt", None, 9.9, "2030-07-04", 50.0)]
    summary = spark.createDataFrame(rows, "city_name string, country string, latitude double, day string, max_temp_c double"
                                    ).selectExpr("*", "NULL AS longitude", "CAST(day AS date) AS weather_date")
    got = [[str(v) for v in r] for r in outlook.heat_waves(summary).collect()]
    assert got == [["Sandfurt", "1.5", "None", "2030-06-28", "2030-07-01", "4", "43.5", "2030-06-29"]]
    assert len(outlook.heat_waves(summary, 45, 1).collect()) == 4


def test_heat_waves_of_the_sample(spark, small_dir):
    assert marts.heat_waves(spark, small_dir, threshold_c=20, min_days=1).count() > 0
