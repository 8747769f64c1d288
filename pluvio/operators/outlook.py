"""What a dashboard shows of each city: the days to come and the recent trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.forecast import latest_forecast_vintage

LOCATION = ["city_name", "country", "latitude", "longitude"]


def temperature_trends(summary: DataFrame) -> DataFrame:
    """Each day's mean temperature, its change from the day before and the 7-day mean.

    Days are calendar days: a missing day is neither filled nor replaced by an
    earlier one. The change is NULL without a mean on both days.
    """
    day = F.unix_date("weather_date")
    by_day = Window.partitionBy(*LOCATION).orderBy(day)
    before = F.max("avg_temp_c").over(by_day.rangeBetween(-1, -1))
    week = by_day.rangeBetween(-6, 0)
    exact = "decimal(12,2)"  # the means have two places
    return summary.select(
        *LOCATION, "weather_date", "avg_temp_c",
        (F.col("avg_temp_c").cast(exact) - before.cast(exact)).cast("double").alias("change_1d_c"),
        F.avg("avg_temp_c").over(week).alias("avg_7d_c"),
        F.count("avg_temp_c").over(week).alias("days_7d"))


def five_day_outlook(stg: DataFrame) -> DataFrame:
    """Per city and date of the latest forecast: temperatures, rain chance and condition.

    Copies of a reloaded vintage count once. The condition is the most frequent one, ties
    go to the smallest text; conditions are counted before the dates are summed
    up, so no city's rows need to meet in one task.
    """
    key = ["city_name", "forecast_date"]
    # Two hashes of the whole row tell copies apart, so that only the columns needed below are moved.
    needed = stg.select(
        *key, "forecast_at_utc", "temp_min_c", "temp_max_c", "precip_probability", "rain_3h_mm", "snow_3h_mm",
        "weather_category", "ingested_at", F.xxhash64(*stg.columns).alias("row"),
        F.xxhash64(F.lit(1), *stg.columns).alias("row_again"))
    rows = latest_forecast_vintage(stg, needed).distinct()
    conditions = (rows.where(F.col("weather_category").isNotNull())
                  .groupBy(*key, "weather_category").count().groupBy(*key)
                  .agg(F.min(F.struct(-F.col("count"), "weather_category")).alias("top"))
                  .select(*key, F.col("top.weather_category").alias("dominant_weather")))

    def total(name: str):
        return F.sum(F.col(name).cast("decimal(18,2)")).cast("double")

    days = rows.groupBy(*key).agg(
        F.countDistinct("forecast_at_utc").alias("intervals"),
        F.min("temp_min_c").alias("min_temp_c"), F.max("temp_max_c").alias("max_temp_c"),
        F.round(F.max("precip_probability").cast("decimal(18,4)") * 100, 1).cast("double")
        .alias("max_precip_probability_pct"),
        total("rain_3h_mm").alias("rain_mm"), total("snow_3h_mm").alias("snow_mm"),
        F.max("ingested_at").alias("ingested_at"))
    return days.join(conditions, key, "left").select(
        *key, "intervals", "min_temp_c", "max_temp_c", "max_precip_probability_pct", "rain_mm",
        "snow_mm", "dominant_weather", "ingested_at")


def heat_waves(summary: DataFrame, threshold_c: float = 40.0, min_days: int = 2) -> DataFrame:
    """Spells of at least ``min_days`` consecutive days that reach ``threshold_c``, per location.

    A location is a name and its coordinates. A day without rows or without a highest temperature
    ends a spell. Of several days with the peak temperature the first is reported.
    """
    place = ["city_name", "latitude", "longitude"]
    hot = (summary.groupBy(*place, "weather_date").agg(F.max("max_temp_c").alias("high"))
           .where(F.col("high") >= threshold_c))
    # Along consecutive days the date and the row number rise together.
    order = F.row_number().over(Window.partitionBy(*place).orderBy("weather_date"))
    spells = (hot.withColumn("spell", F.unix_date("weather_date") - order).groupBy(*place, "spell")
              .agg(F.min("weather_date").alias("start_date"), F.max("weather_date").alias("end_date"),
                   F.count(F.lit(1)).alias("days"), F.min(F.struct(-F.col("high"), "weather_date")).alias("peak"),
                   F.max("high").alias("peak_temp_c")))
    return spells.where(F.col("days") >= min_days).select(
        *place, "start_date", "end_date", "days", "peak_temp_c", F.col("peak.weather_date").alias("peak_date"))
