"""Staged views: cleaned, renamed and typed raw rows.

Rows without a city name or observation time are dropped; every other row is
kept, repeats included, so that downstream means count each poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import epoch_to_ts, round_half_away, utc_date, utc_hour

STG_CURRENT_COLUMNS = [
    "city_id", "city_name", "country", "city_query", "latitude", "longitude", "epoch_ts",
    "observed_at_utc", "observed_date", "observed_hour", "ingested_at", "temp_c",
    "feels_like_c", "temp_min_c", "temp_max_c", "pressure_hpa", "humidity_pct",
    "visibility_m", "cloudiness_pct", "wind_speed_mps", "wind_direction_deg", "wind_gust_mps",
    "weather_code", "weather_category", "weather_description", "weather_icon", "sunrise_utc",
    "sunset_utc",
]

STG_FORECAST_COLUMNS = [
    "city_id", "city_name", "country", "city_query", "latitude", "longitude", "epoch_ts",
    "forecast_at_utc", "forecast_date", "forecast_hour", "forecast_dt_txt", "ingested_at",
    "temp_c", "feels_like_c", "temp_min_c", "temp_max_c", "pressure_hpa", "humidity_pct",
    "cloudiness_pct", "wind_speed_mps", "wind_direction_deg", "wind_gust_mps",
    "weather_category", "weather_description", "precip_probability", "rain_3h_mm", "snow_3h_mm",
]


def _r2(name: str):
    return round_half_away(F.col(name), 2)


def stg_current(raw: DataFrame) -> DataFrame:
    """Raw current observations to the 28-column staged form."""
    observed = epoch_to_ts(F.col("dt"))
    return (
        raw.where(F.col("city_name").isNotNull() & F.col("dt").isNotNull())
        .select(
            F.col("city_id"), F.col("city_name"), F.col("country"),
            F.col("pipeline_city_query").alias("city_query"),
            round_half_away(F.col("lat"), 4).alias("latitude"),
            round_half_away(F.col("lon"), 4).alias("longitude"),
            F.col("dt").alias("epoch_ts"),
            observed.alias("observed_at_utc"),
            utc_date(observed).alias("observed_date"),
            utc_hour(observed).alias("observed_hour"),
            F.col("ingested_at"),
            _r2("temp").alias("temp_c"), _r2("feels_like").alias("feels_like_c"),
            _r2("temp_min").alias("temp_min_c"), _r2("temp_max").alias("temp_max_c"),
            F.col("pressure").alias("pressure_hpa"), F.col("humidity").alias("humidity_pct"),
            F.col("visibility").alias("visibility_m"),
            F.col("cloudiness").alias("cloudiness_pct"),
            _r2("wind_speed").alias("wind_speed_mps"),
            F.col("wind_deg").alias("wind_direction_deg"),
            _r2("wind_gust").alias("wind_gust_mps"),
            F.col("weather_id").alias("weather_code"),
            F.col("weather_main").alias("weather_category"),
            F.col("weather_desc").alias("weather_description"),
            F.col("weather_icon"),
            epoch_to_ts(F.col("sunrise")).alias("sunrise_utc"),
            epoch_to_ts(F.col("sunset")).alias("sunset_utc"),
        )
    )


def stg_forecast(raw: DataFrame) -> DataFrame:
    """Raw forecast intervals to the 27-column staged form.

    Missing rain and snow mean none fell, so they become 0; a missing
    precipitation probability stays unknown (NULL).
    """
    valid_at = epoch_to_ts(F.col("dt"))
    return (
        raw.where(F.col("city_name").isNotNull() & F.col("dt").isNotNull())
        .select(
            F.col("city_id"), F.col("city_name"), F.col("country"),
            F.col("pipeline_city_query").alias("city_query"),
            round_half_away(F.col("lat"), 4).alias("latitude"),
            round_half_away(F.col("lon"), 4).alias("longitude"),
            F.col("dt").alias("epoch_ts"),
            valid_at.alias("forecast_at_utc"),
            utc_date(valid_at).alias("forecast_date"),
            utc_hour(valid_at).alias("forecast_hour"),
            F.col("dt_txt").alias("forecast_dt_txt"),
            F.col("ingested_at"),
            _r2("temp").alias("temp_c"), _r2("feels_like").alias("feels_like_c"),
            _r2("temp_min").alias("temp_min_c"), _r2("temp_max").alias("temp_max_c"),
            F.col("pressure").alias("pressure_hpa"), F.col("humidity").alias("humidity_pct"),
            F.col("cloudiness").alias("cloudiness_pct"),
            _r2("wind_speed").alias("wind_speed_mps"),
            F.col("wind_deg").alias("wind_direction_deg"),
            _r2("wind_gust").alias("wind_gust_mps"),
            F.col("weather_main").alias("weather_category"),
            F.col("weather_desc").alias("weather_description"),
            round_half_away(F.col("pop"), 4).alias("precip_probability"),
            round_half_away(F.coalesce(F.col("rain_3h"), F.lit(0.0)), 2).alias("rain_3h_mm"),
            round_half_away(F.coalesce(F.col("snow_3h"), F.lit(0.0)), 2).alias("snow_3h_mm"),
        )
    )
