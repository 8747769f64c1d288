"""The transform job: rebuild staging views and the four derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import parse_timestamp
from pluvio.operators import combined, comparison, daily, forecast, quality, staging
from pluvio.sources import releases, tables
from pluvio.session import ensure_utc, fresh_subdir

MODELS = ["stg_current", "stg_forecast", "weather_combined", "city_weather_daily",
          "city_comparison", "forecast_next24h"]
VIEWS = {"stg_current", "stg_forecast"}


def build_models(spark: SparkSession, tables_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The six models over the tables folder's raw tables."""
    ensure_utc(spark)
    return models_from_raw(tables.raw_current(spark, tables_dir),
                           tables.raw_forecast(spark, tables_dir), as_of)


def models_from_raw(raw_current: DataFrame, raw_forecast: DataFrame,
                    as_of=None) -> dict[str, DataFrame]:
    """The six models as DataFrames, sharing one staged plan per endpoint."""
    as_of = parse_timestamp(as_of)
    stg_c = staging.stg_current(raw_current)
    stg_f = staging.stg_forecast(raw_forecast)
    latest = comparison.latest_observation(stg_c)
    horizon = forecast.forecast_horizon(
        staging.stg_forecast(forecast.raw_in_horizon(raw_forecast, as_of)), as_of)
    return {
        "stg_current": stg_c,
        "stg_forecast": stg_f,
        "weather_combined": combined.weather_combined(latest, horizon),
        "city_weather_daily": daily.order_daily(daily.city_weather_daily(stg_c)),
        "city_comparison": comparison.city_comparison(latest),
        "forecast_next24h": forecast.next24h_view(forecast.peak_flags(horizon)),
    }


def rebuild_models(spark: SparkSession, tables_dir: str, as_of=None,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Publish staging as views, replace the four tables, report row counts.

    ``as_of`` is resolved once, so every model sees the same horizon. Each
    table is overwritten whole, so a rerun gives the same tables. The
    quality suite over the published models is written as a side output.
    A failing model raises and fails the job.
    """
    ensure_utc(spark)
    out = warehouse_dir.rstrip("/") if warehouse_dir else fresh_subdir(spark, "models")
    return publish_models(spark, build_models(spark, tables_dir, as_of), out)


def release_models(spark: SparkSession, tables_dir: str, since="2030-06-27 00:00:00", as_of=None,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Publish the four tables as a new release, each only if it passes its tests.

    The earlier release holds what was ingested before ``since``; readers keep it for every table that
    fails. Returns one row per table: its failures, whether the new release is published, and
    the rows that a reader now finds. See :mod:`pluvio.sources.releases`.
    """
    ensure_utc(spark)
    out = warehouse_dir.rstrip("/") if warehouse_dir else fresh_subdir(spark, "releases")
    raw = tables.raw_current(spark, tables_dir), tables.raw_forecast(spark, tables_dir)
    before = F.col("ingested_at") < F.lit(parse_timestamp(since))
    names = [name for name in MODELS if name not in VIEWS]
    earlier = models_from_raw(*(rows.where(before) for rows in raw), as_of)
    for name in names:
        releases.switch_to(spark, out, name, releases.write_release(earlier[name], out, name))
    models = models_from_raw(*raw, as_of)
    return publish_tested(spark, {name: models[name] for name in names}, out)


def publish_tested(spark: SparkSession, models: dict[str, DataFrame], out: str) -> DataFrame:
    """Write a release of each table, test what was written, and switch readers to what passes."""
    written = {name: releases.write_release(table, out, name) for name, table in models.items()}
    found = {name: releases.read_release(spark, out, name, release) for name, release in written.items()}
    failures = dict.fromkeys(models, 0)
    tested = {name: table for name, table in found.items() if name in quality.NOT_NULL}
    for test in quality.quality_suite(tested).collect() if tested else []:  # twenty rows at most
        failures[test.model] += test.failures
    for name, release in written.items():
        if not failures[name]:
            releases.switch_to(spark, out, name, release)
    return spark.createDataFrame(
        [(name, failed, not failed, releases.read_published(spark, out, name).count())
         for name, failed in failures.items()],
        "model string, failures bigint, published boolean, row_count bigint")


def publish_models(spark: SparkSession, models: dict[str, DataFrame], out: str) -> DataFrame:
    """Publish the views and tables of ``models`` under ``out``; return counts."""
    counts = []
    published = {}
    for name in MODELS:
        df = models[name]
        if name in VIEWS:
            df.createOrReplaceTempView(name)
            published[name] = spark.table(name)
            counts.append((name, "view", df.count()))
        else:
            path = f"{out}/{name}"
            df.write.mode("overwrite").parquet(path)
            published[name] = spark.read.parquet(path)
            counts.append((name, "table", published[name].count()))
    quality.quality_suite(published).write.mode("overwrite").parquet(f"{out}/quality_suite")
    return spark.createDataFrame(counts, "model string, kind string, row_count bigint")


