"""Jobs that derive the staged views and the marts from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.config import parse_date
from pluvio.operators import combined, comparison, daily, forecast, outlook, series, staging
from pluvio.session import ensure_utc
from pluvio.sources import tables


def staged_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return staging.stg_current(tables.raw_current(spark, tables_dir))


def staged_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return staging.stg_forecast(tables.raw_forecast(spark, tables_dir))


def city_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship daily summary per location and UTC date."""
    return daily.order_daily(daily.city_weather_daily(staged_current(spark, tables_dir)))


def city_weather_daily_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.order_daily(daily.city_weather_daily_dedup(staged_current(spark, tables_dir)))


def dominant_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.dominant_weather(staged_current(spark, tables_dir))


def dominant_weather_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.dominant_weather_approx(staged_current(spark, tables_dir))


def heat_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.heat_index(staged_current(spark, tables_dir))


def daylight_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daylight_hours(staged_current(spark, tables_dir))


def daily_latest_sun_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_latest_sun_times(staged_current(spark, tables_dir))


def _horizon_rows(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    raw = forecast.raw_in_horizon(tables.raw_forecast(spark, tables_dir), as_of)
    return forecast.forecast_horizon(staging.stg_forecast(raw), as_of)


def forecast_horizon(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Staged forecast intervals inside the 24-hour horizon of ``as_of``."""
    ensure_utc(spark)
    return _horizon_rows(spark, tables_dir, as_of)


def peak_forecast_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ensure_utc(spark)
    return forecast.peak_forecast_hour(_horizon_rows(spark, tables_dir, as_of))


def forecast_next24h(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ensure_utc(spark)
    return forecast.next24h_view(forecast.peak_flags(_horizon_rows(spark, tables_dir, as_of)))


def latest_forecast_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.latest_forecast_vintage(staged_forecast(spark, tables_dir))


def forecast_next24h_latest_vintage(spark: SparkSession, tables_dir: str,
                                    as_of=None) -> DataFrame:
    """The next-24-hours view over each city's latest vintage only."""
    ensure_utc(spark)
    latest = forecast.latest_forecast_vintage(staged_forecast(spark, tables_dir),
                                              _horizon_rows(spark, tables_dir, as_of))
    return forecast.next24h_view(forecast.peak_flags(latest))


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.latest_observation(staged_current(spark, tables_dir))


def city_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.city_comparison(latest_observation(spark, tables_dir))


def weather_combined(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    latest = latest_observation(spark, tables_dir)
    return combined.weather_combined(latest, _horizon_rows(spark, tables_dir, as_of))


def temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.temperature_trends(daily.city_weather_daily(staged_current(spark, tables_dir)))


def heat_waves(spark: SparkSession, tables_dir: str, threshold_c: float = 40.0, min_days: int = 2) -> DataFrame:
    return outlook.heat_waves(daily.city_weather_daily(staged_current(spark, tables_dir)), threshold_c, min_days)


def five_day_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.five_day_outlook(staged_forecast(spark, tables_dir))


def hourly_series(spark: SparkSession, tables_dir: str, start_date="2030-06-01", end_date="2030-06-27",
                  max_gap_hours: int = 13) -> DataFrame:
    return series.hourly_series(tables.raw_current(spark, tables_dir), parse_date(start_date),
                                parse_date(end_date), max_gap_hours)
