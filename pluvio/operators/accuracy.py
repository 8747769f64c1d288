"""Forecasts judged by the observations that followed, and corrected by what that teaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An observation counts for a forecast up to so many seconds from its time.
NEAR = 5400
#: A city's forecasts are corrected once so many of them have been judged.
ENOUGH = 30


def judged_forecasts(raw_forecast: DataFrame, raw_current: DataFrame) -> DataFrame:
    """Temperature forecasts with the actual temperature: city_name, dt, ingested_at, temp and actual.

    The actual temperature is the mean of the observations within 90 minutes of the forecast's time.
    Forecasts without one are left out, and so are those for times before their fetch. Reloaded forecasts and
    repeated polls count once.

    Observations are filed by stretches as long as the whole window, so each forecast time looks into two
    of them. It is looked up once for all forecasts made for it.
    """
    forecasts = (raw_forecast.where("temp IS NOT NULL AND dt * 1000000 >= unix_micros(ingested_at)")
                 .select("city_name", "dt", "ingested_at", "temp").distinct())
    seen = (raw_current.where("temp IS NOT NULL")
            .select("city_name", F.col("dt").alias("seen_at"), F.col("temp").alias("seen")).distinct()
            .withColumn("stretch", F.floor(F.col("seen_at") / (2 * NEAR))))
    first = F.floor((F.col("dt") - NEAR) / (2 * NEAR))
    times = (forecasts.select("city_name", "dt").distinct()
             .withColumn("stretch", F.explode(F.array(first, first + 1))))
    actual = (times.join(seen, ["city_name", "stretch"])
              .where(f"seen_at >= dt - {NEAR} AND seen_at < dt + {NEAR}")
              .groupBy("city_name", "dt").agg(F.avg("seen").alias("actual")))
    return forecasts.join(actual, ["city_name", "dt"])


def forecast_accuracy(raw_forecast: DataFrame, raw_current: DataFrame) -> DataFrame:
    """Per city and days ahead: how far the :func:`judged_forecasts` were off.

    Returns the number of forecasts, and their mean, mean absolute and root mean squared error.
    """
    error = F.col("temp") - F.col("actual")
    ahead = F.floor((F.col("dt") * 1_000_000 - F.unix_micros("ingested_at")) / 86_400_000_000)
    return (judged_forecasts(raw_forecast, raw_current)
            .groupBy("city_name", ahead.cast("bigint").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("bias_c"),
                 F.avg(F.abs(error)).alias("mae_c"), F.sqrt(F.avg(error * error)).alias("rmse_c")))


def forecast_correction(raw_forecast: DataFrame, raw_current: DataFrame) -> DataFrame:
    """Each city's latest forecast, corrected by how its earlier ones erred.

    A straight line from forecast to actual temperature is fitted for each city, to the forecasts whose
    observations were all in when the latest one was fetched. With fewer than ``ENOUGH`` of them, or with
    the same temperature in all, the forecast stays as it is. Copies of a reloaded forecast count once.
    """
    latest = raw_forecast.groupBy("city_name").agg(F.max("ingested_at").alias("latest"))
    past = F.col("dt") * 1_000_000 <= F.unix_micros("latest") - NEAR * 1_000_000
    lines = (judged_forecasts(raw_forecast, raw_current).join(latest, "city_name").where(past)
             .groupBy("city_name").agg(
                 F.count(F.lit(1)).alias("learned_from"), F.avg("temp").alias("mean_temp"),
                 F.avg("actual").alias("mean_actual"), F.regr_slope("actual", "temp").alias("slope"),
                 (F.min("temp") < F.max("temp")).alias("varied")))
    newest = (raw_forecast.where("temp IS NOT NULL").join(latest, "city_name")
              .where("ingested_at = latest").select("city_name", "dt", "temp").distinct())
    line = F.col("mean_actual") + F.col("slope") * (F.col("temp") - F.col("mean_temp"))
    return newest.join(lines, "city_name", "left").select(
        "city_name", F.timestamp_seconds("dt").alias("forecast_at_utc"), F.col("temp").alias("temp_c"),
        F.when((F.col("learned_from") >= ENOUGH) & F.col("varied"), line).otherwise(F.col("temp"))
        .alias("corrected_temp_c"),
        F.coalesce("learned_from", F.lit(0)).cast("bigint").alias("learned_from"))


#: The figures of :func:`forecast_accuracy`, stated as one range join.
FORECAST_ACCURACY_SQL = """
WITH forecasts AS (
  SELECT DISTINCT city_name, dt, ingested_at, temp FROM raw_forecast
  WHERE temp IS NOT NULL AND dt * 1000000 >= epoch_us(ingested_at)),
seen AS (SELECT DISTINCT city_name, dt, temp FROM raw_current WHERE temp IS NOT NULL),
judged AS (
  SELECT f.city_name, f.dt, f.ingested_at, f.temp - avg(s.temp) AS error
  FROM forecasts f JOIN seen s
    ON s.city_name = f.city_name AND s.dt >= f.dt - 5400 AND s.dt < f.dt + 5400
  GROUP BY f.city_name, f.dt, f.ingested_at, f.temp)
SELECT city_name, (dt * 1000000 - epoch_us(ingested_at)) // 86400000000 AS lead_days,
  count(*) AS forecasts, avg(error) AS bias_c, avg(abs(error)) AS mae_c, sqrt(avg(error * error)) AS rmse_c
FROM judged GROUP BY ALL
"""
