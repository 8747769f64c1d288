"""Forecast views: the 24-hour horizon, peak hours and vintages.

A vintage is one fetch of a forecast, identified by city and ingestion time.
Vintages overlap, so one valid time has many vintages; the horizon view keeps
them all unless the input is first reduced to each city's latest vintage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.config import HORIZON_HOURS, parse_timestamp

NEXT24H_COLUMNS = [
    "city_name", "country", "forecast_at_utc", "forecast_date", "forecast_hour",
    "forecast_temp_c", "forecast_temp_min_c", "forecast_temp_max_c", "forecast_humidity_pct",
    "forecast_wind_speed_mps", "forecast_weather_category", "precip_probability_pct",
    "forecast_rain_3h_mm", "is_peak_temp_hour", "ingested_at",
]


def horizon_bounds(as_of) -> tuple[dt.datetime, dt.datetime]:
    """[h, h + 24 h) where h is ``as_of`` truncated to the hour (UTC)."""
    start = parse_timestamp(as_of).replace(minute=0, second=0, microsecond=0)
    return start, start + dt.timedelta(hours=HORIZON_HOURS)


def _epoch(ts: dt.datetime) -> int:
    return int(ts.timestamp())


def raw_in_horizon(raw: DataFrame, as_of) -> DataFrame:
    """Raw forecast rows valid in the horizon, filtered on the stored ``dt``.

    Filtering the raw epoch column lets the bound reach the Parquet scan as a
    pushed filter, so row groups outside the horizon are skipped.
    """
    start, end = horizon_bounds(as_of)
    return raw.where((F.col("dt") >= _epoch(start)) & (F.col("dt") < _epoch(end)))


def forecast_horizon(stg: DataFrame, as_of) -> DataFrame:
    """Staged intervals with h <= forecast_at_utc < h + 24 h; all vintages kept."""
    start, end = horizon_bounds(as_of)
    at = F.col("forecast_at_utc")
    return stg.where((at >= F.lit(start)) & (at < F.lit(end)))


def peak_flags(horizon: DataFrame) -> DataFrame:
    """Add ``is_peak_temp_hour`` per (city_name, forecast_date) within the rows given.

    The group maximum is an aggregate joined back on the group key, so the
    interval rows are not shuffled into one task per group; the aggregate has
    one row per city and date and is broadcast once AQE has measured it.
    """
    peaks = horizon.groupBy("city_name", "forecast_date").agg(F.max("temp_c").alias("peak_temp"))
    joined = horizon.join(peaks, ["city_name", "forecast_date"], "left")
    flag = F.when(F.col("peak_temp").isNull(), F.col("temp_c").isNull()).otherwise(
        F.coalesce(F.col("temp_c") == F.col("peak_temp"), F.lit(False)))
    return joined.withColumn("is_peak_temp_hour", flag).drop("peak_temp")


def peak_forecast_hour(horizon: DataFrame) -> DataFrame:
    return peak_flags(horizon).select(
        "city_name", "forecast_date", "forecast_at_utc", "ingested_at", "temp_c",
        "is_peak_temp_hour")


def next24h_view(flagged: DataFrame) -> DataFrame:
    """Map flagged horizon rows to the next-24-hours columns, ordered."""
    return flagged.select(
        "city_name", "country", "forecast_at_utc", "forecast_date", "forecast_hour",
        F.col("temp_c").alias("forecast_temp_c"),
        F.col("temp_min_c").alias("forecast_temp_min_c"),
        F.col("temp_max_c").alias("forecast_temp_max_c"),
        F.col("humidity_pct").alias("forecast_humidity_pct"),
        F.col("wind_speed_mps").alias("forecast_wind_speed_mps"),
        F.col("weather_category").alias("forecast_weather_category"),
        F.round(F.col("precip_probability").cast("decimal(24,6)") * 100, 1).cast("double")
        .alias("precip_probability_pct"),
        F.col("rain_3h_mm").alias("forecast_rain_3h_mm"),
        "is_peak_temp_hour", "ingested_at",
    ).orderBy("city_name", "forecast_at_utc", "ingested_at")


def forecast_next24h(stg: DataFrame, as_of) -> DataFrame:
    return next24h_view(peak_flags(forecast_horizon(stg, as_of)))


def latest_forecast_vintage(stg: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Rows of each city's most recently ingested vintage, repeats kept.

    ``rows`` may name a part of ``stg`` to choose from; the vintages are those of all of it.
    """
    rows = stg if rows is None else rows
    latest = stg.groupBy("city_name").agg(F.max("ingested_at").alias("ingested_at"))
    return rows.join(latest, ["city_name", "ingested_at"], "left_semi").select(*rows.columns)
