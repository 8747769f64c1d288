"""Health, status, quality and diagnostic jobs over every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.config import HEALTH_DAYS, STATUS_DAYS
from pluvio.operators import accuracy, comparison, daily, diagnostics, health, quality
from pluvio.operators import staging, status
from pluvio.plans import marts
from pluvio.session import ensure_utc
from pluvio.sources import tables


def _models(spark: SparkSession, tables_dir: str, as_of=None) -> dict[str, DataFrame]:
    ensure_utc(spark)
    stg_c = marts.staged_current(spark, tables_dir)
    stg_f = marts.staged_forecast(spark, tables_dir)
    return {
        "stg_current": stg_c,
        "stg_forecast": stg_f,
        "city_weather_daily": daily.city_weather_daily(stg_c),
        "city_comparison": comparison.city_comparison(comparison.latest_observation(stg_c)),
        "forecast_next24h": marts.forecast_next24h(spark, tables_dir, as_of),
    }


def health_lake(spark: SparkSession, tables_dir: str, end_date=None,
                days: int = HEALTH_DAYS) -> DataFrame:
    return health.health_lake(tables.lake_objects(spark, tables_dir),
                              tables.locations(spark, tables_dir), end_date, days)


def health_raw(spark: SparkSession, tables_dir: str, end_date=None,
               days: int = HEALTH_DAYS) -> DataFrame:
    ensure_utc(spark)
    return health.health_raw(tables.raw_current(spark, tables_dir),
                             tables.raw_forecast(spark, tables_dir),
                             tables.locations(spark, tables_dir), end_date, days)


def _raw_current_dates(spark, tables_dir, end_date, days) -> DataFrame:
    raw = tables.raw_current(spark, tables_dir)
    return raw.where(health.epoch_in_dates(F.col("dt"), end_date, days))


def health_staging(spark: SparkSession, tables_dir: str, end_date=None,
                   days: int = HEALTH_DAYS) -> DataFrame:
    ensure_utc(spark)
    stg = staging.stg_current(_raw_current_dates(spark, tables_dir, end_date, days))
    return health.health_staging(stg, tables.locations(spark, tables_dir), end_date, days)


def health_marts(spark: SparkSession, tables_dir: str, end_date=None,
                 days: int = HEALTH_DAYS, as_of=None) -> DataFrame:
    """Mart health; the daily summary is computed only for the checked dates."""
    ensure_utc(spark)
    stg_dates = staging.stg_current(_raw_current_dates(spark, tables_dir, end_date, days))
    comparison_rows = marts.staged_current(spark, tables_dir).select("city_name").distinct()
    return health.health_marts(
        daily.city_weather_daily(stg_dates), marts.forecast_next24h(spark, tables_dir, as_of),
        comparison_rows, tables.locations(spark, tables_dir), end_date, days)


def freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ensure_utc(spark)
    return health.freshness(tables.raw_current(spark, tables_dir), as_of)


def city_coverage(spark: SparkSession, tables_dir: str, end_date=None,
                  days: int = HEALTH_DAYS) -> DataFrame:
    ensure_utc(spark)
    stg = staging.stg_current(_raw_current_dates(spark, tables_dir, end_date, days))
    return health.city_coverage(tables.raw_current(spark, tables_dir),
                                tables.raw_forecast(spark, tables_dir), stg,
                                tables.locations(spark, tables_dir), end_date, days)


def health_summary(spark: SparkSession, tables_dir: str, end_date=None,
                   days: int = HEALTH_DAYS, stages: list[str] | None = None,
                   as_of=None) -> DataFrame:
    """The whole health-check job: selected stage checks, then the summary."""
    stages = stages or health.STAGE_ORDER
    checks = {
        "lake": lambda: health_lake(spark, tables_dir, end_date, days),
        "raw": lambda: health_raw(spark, tables_dir, end_date, days),
        "staging": lambda: health_staging(spark, tables_dir, end_date, days),
        "marts": lambda: health_marts(spark, tables_dir, end_date, days, as_of),
    }
    parts = [checks[s]().select(F.lit(s).alias("stage"), "date", "status") for s in stages]
    return health.health_summary(reduce(DataFrame.unionByName, parts), stages)


def layer_presence(spark: SparkSession, tables_dir: str, end_date=None,
                   days: int = STATUS_DAYS) -> DataFrame:
    ensure_utc(spark)
    stg = staging.stg_current(_raw_current_dates(spark, tables_dir, end_date, days))
    return status.layer_presence(tables.lake_objects(spark, tables_dir),
                                 tables.raw_current(spark, tables_dir), stg, end_date, days)


def status_matrix(spark: SparkSession, tables_dir: str, end_date=None,
                  days: int = STATUS_DAYS) -> DataFrame:
    presence = layer_presence(spark, tables_dir, end_date, days)
    return status.status_matrix(presence, tables.locations(spark, tables_dir), end_date, days)


def status_document(spark: SparkSession, tables_dir: str, end_date=None,
                    days: int = STATUS_DAYS) -> DataFrame:
    """The status report as one machine-readable JSON document per date."""
    presence = layer_presence(spark, tables_dir, end_date, days)
    matrix = status.status_matrix(presence, tables.locations(spark, tables_dir), end_date, days)
    return status.status_document(presence, matrix)


def next_action(spark: SparkSession, tables_dir: str, end_date=None,
                days: int = STATUS_DAYS) -> DataFrame:
    return status.next_action(status_matrix(spark, tables_dir, end_date, days), end_date)


def quality_suite(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return quality.quality_suite(_models(spark, tables_dir, as_of))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    models = {
        "raw_current": tables.raw_current(spark, tables_dir),
        "raw_forecast": tables.raw_forecast(spark, tables_dir),
        "stg_current": marts.staged_current(spark, tables_dir),
        "stg_forecast": marts.staged_forecast(spark, tables_dir),
    }
    targets = {"raw_current": quality.REQUIRED_RAW, "raw_forecast": quality.REQUIRED_RAW,
               "stg_current": quality.NOT_NULL["stg_current"],
               "stg_forecast": quality.NOT_NULL["stg_forecast"]}
    return quality.check_not_null(models, targets)


def check_unique(spark: SparkSession, tables_dir: str, model: str = "city_comparison",
                 column: str = "city_name") -> DataFrame:
    return quality.check_unique(_models(spark, tables_dir)[model], column)


def check_accepted_values(spark: SparkSession, tables_dir: str,
                          model: str = "city_weather_daily",
                          column: str = "dominant_weather") -> DataFrame:
    return quality.check_accepted_values(_models(spark, tables_dir)[model], column)


def check_range(spark: SparkSession, tables_dir: str, min_temp: float = quality.TEMP_MIN,
                max_temp: float = quality.TEMP_MAX) -> DataFrame:
    return quality.check_range(marts.staged_current(spark, tables_dir), min_temp, max_temp)


def repeated_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return diagnostics.repeated_polls(tables.raw_current(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return diagnostics.late_arrivals(tables.raw_current(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy.forecast_accuracy(tables.raw_forecast(spark, tables_dir),
                                      tables.raw_current(spark, tables_dir))


def forecast_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy.forecast_correction(tables.raw_forecast(spark, tables_dir),
                                        tables.raw_current(spark, tables_dir))


def api_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.api_name_map(tables.raw_current(spark, tables_dir),
                                    tables.raw_forecast(spark, tables_dir),
                                    tables.locations(spark, tables_dir))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return diagnostics.rejects_by_reason(tables.api_responses(spark, tables_dir),
                                         tables.lake_objects(spark, tables_dir))


