"""Each city's latest observation beside its next-24-hour forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMBINED_COLUMNS = [
    "city_name", "city_id", "country", "latitude", "longitude", "observed_at_utc",
    "observed_date", "current_temp_c", "current_feels_like_c", "current_humidity_pct",
    "current_pressure_hpa", "current_wind_speed_mps", "current_wind_direction_deg",
    "current_weather_category", "current_weather_description", "current_visibility_m",
    "current_cloudiness_pct", "sunrise_utc", "sunset_utc", "forecast_at_utc", "forecast_hour",
    "forecast_temp_c", "forecast_temp_min_c", "forecast_temp_max_c", "forecast_humidity_pct",
    "forecast_wind_speed_mps", "forecast_weather_category", "forecast_precip_prob",
    "forecast_rain_3h_mm", "ingested_at",
]


def weather_combined(latest: DataFrame, horizon: DataFrame) -> DataFrame:
    """Each latest observation with its city's horizon forecasts, by exact city name.

    A city without forecasts keeps one row with NULL forecast columns; a
    forecast-only city is dropped. The observations, one row per city, are the
    side that Spark may broadcast or, with skewed cities, repeat.
    """
    current = latest.select(
        "city_name", "city_id", "country", "latitude", "longitude", "observed_at_utc",
        "observed_date",
        F.col("temp_c").alias("current_temp_c"),
        F.col("feels_like_c").alias("current_feels_like_c"),
        F.col("humidity_pct").alias("current_humidity_pct"),
        F.col("pressure_hpa").alias("current_pressure_hpa"),
        F.col("wind_speed_mps").alias("current_wind_speed_mps"),
        F.col("wind_direction_deg").alias("current_wind_direction_deg"),
        F.col("weather_category").alias("current_weather_category"),
        F.col("weather_description").alias("current_weather_description"),
        F.col("visibility_m").alias("current_visibility_m"),
        F.col("cloudiness_pct").alias("current_cloudiness_pct"),
        "sunrise_utc", "sunset_utc", "ingested_at",
    )
    forecast = horizon.select(
        "city_name", "forecast_at_utc", "forecast_hour",
        F.col("temp_c").alias("forecast_temp_c"),
        F.col("temp_min_c").alias("forecast_temp_min_c"),
        F.col("temp_max_c").alias("forecast_temp_max_c"),
        F.col("humidity_pct").alias("forecast_humidity_pct"),
        F.col("wind_speed_mps").alias("forecast_wind_speed_mps"),
        F.col("weather_category").alias("forecast_weather_category"),
        F.col("precip_probability").alias("forecast_precip_prob"),
        F.col("rain_3h_mm").alias("forecast_rain_3h_mm"),
    )
    without = current.join(forecast.select("city_name"), "city_name", "left_anti")
    return (forecast.join(current, "city_name").select(*COMBINED_COLUMNS)
            .unionByName(without, allowMissingColumns=True))
