"""Daily city summaries over staged current observations.

A summary group is a location (city name, country, rounded coordinates) and a
UTC date. Groups follow UTC dates, so one group can hold two local days' sun
times; ``daily_latest_sun_times`` is the corrected option. Every staged row
counts, repeated polls and reload copies included, unless the input is first
reduced with ``dedupe_observations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import exact_mean, minutes_between, round_half_away
from pluvio.functions.numeric import SUM_TYPE, rounded_mean
from pluvio.functions.ordering import first_by, latest_first, order_fields
from pluvio.operators.staging import STG_CURRENT_COLUMNS

GROUP_KEYS = ["city_name", "country", "latitude", "longitude", "weather_date"]

DAILY_COLUMNS = [
    "city_name", "country", "latitude", "longitude", "weather_date", "avg_temp_c",
    "min_temp_c", "max_temp_c", "temp_range_c", "avg_feels_like_c", "avg_humidity_pct",
    "avg_pressure_hpa", "avg_wind_speed_mps", "max_wind_speed_mps", "avg_wind_gust_mps",
    "avg_visibility_m", "avg_cloudiness_pct", "dominant_weather", "sunrise_utc", "sunset_utc",
    "heat_index_c", "daylight_hours", "snapshot_count", "last_ingested_at",
]

#: Means of the summary: the staged column and the decimal places.
MEANS = {
    "avg_temp_c": ("temp_c", 2), "avg_feels_like_c": ("feels_like_c", 2),
    "avg_humidity_pct": ("humidity_pct", 1), "avg_pressure_hpa": ("pressure_hpa", 1),
    "avg_wind_speed_mps": ("wind_speed_mps", 2), "avg_wind_gust_mps": ("gust", 2),
    "avg_visibility_m": ("visibility_m", 0), "avg_cloudiness_pct": ("cloudiness_pct", 1),
}


def _grouped(stg: DataFrame):
    return stg.withColumnRenamed("observed_date", "weather_date").groupBy(*GROUP_KEYS)


def heat_index_expr(temp: Column, humidity: Column) -> Column:
    """Simplified heat index from mean temperature (°C) and humidity (%).

    T + 0.33 * (H / 100) * 6.105 * exp(17.27 T / (237.7 + T)) - 4, the
    apparent temperature without its wind term, rounded to 2 places.
    """
    vapour = (humidity / 100) * 6.105 * F.exp(17.27 * temp / (237.7 + temp))
    return round_half_away(temp + 0.33 * vapour - 4, 2)


def daylight_expr(sunrise: Column, sunset: Column) -> Column:
    """Hours from sunrise to sunset, from whole minutes, to 2 places."""
    return round_half_away(minutes_between(sunrise, sunset) / 60.0, 2)


def _difference(high: Column, low: Column, places: int) -> Column:
    exact = high.cast(SUM_TYPE) - low.cast(SUM_TYPE)
    return F.round(exact, places).cast("double")


def city_weather_daily(stg: DataFrame) -> DataFrame:
    """Per location and UTC date: the 24-column daily summary.

    Rows are first summed up per weather category, with plain hash aggregates.
    What is left, a few rows per group, gives the dominant category and the totals.
    """
    rows = (stg.withColumnRenamed("observed_date", "weather_date")
            .withColumn("gust", F.coalesce("wind_gust_mps", "wind_speed_mps")))
    extremes = {"min_temp_c": (F.min, "temp_min_c"), "max_temp_c": (F.max, "temp_max_c"),
                "max_wind_speed_mps": (F.max, "wind_speed_mps"),
                "sunrise_utc": (F.min, "sunrise_utc"), "sunset_utc": (F.max, "sunset_utc"),
                "last_ingested_at": (F.max, "ingested_at")}
    per_category = rows.groupBy(*GROUP_KEYS, "weather_category").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col(c).cast(SUM_TYPE)).alias(f"{name}_sum") for name, (c, _) in MEANS.items()),
        *(F.count(c).alias(f"{name}_n") for name, (c, _) in MEANS.items()),
        *(pick(c).alias(name) for name, (pick, c) in extremes.items()))
    commonest = F.min(F.when(F.col("weather_category").isNotNull(),
                             F.struct(-F.col("n"), F.col("weather_category").alias("category"))))
    agg = per_category.groupBy(*GROUP_KEYS).agg(
        *(rounded_mean(F.sum(f"{name}_sum"), F.sum(f"{name}_n"), places).alias(name)
          for name, (_, places) in MEANS.items()),
        *(pick(name).alias(name) for name, (pick, _) in extremes.items()),
        commonest["category"].alias("dominant_weather"),
        F.sum("n").alias("snapshot_count"))
    return (
        agg.withColumn("temp_range_c", _difference(F.col("max_temp_c"), F.col("min_temp_c"), 2))
        .withColumn("heat_index_c", heat_index_expr(F.col("avg_temp_c"), F.col("avg_humidity_pct")))
        .withColumn("daylight_hours", daylight_expr(F.col("sunrise_utc"), F.col("sunset_utc")))
        .select(*DAILY_COLUMNS)
    )


def order_daily(daily: DataFrame) -> DataFrame:
    """Newest date first, then city name; the rest of the key breaks ties."""
    return daily.orderBy(F.col("weather_date").desc(), "city_name", "country",
                         "latitude", "longitude")


def dominant_weather(stg: DataFrame) -> DataFrame:
    """Exact most frequent non-NULL category per group, with its count.

    Ties go to the smallest category by code point; categories compare
    exactly, so 'clouds' and 'Clouds' are different values.
    """
    staged = stg.withColumnRenamed("observed_date", "weather_date")
    counts = staged.groupBy(*GROUP_KEYS, "weather_category").agg(F.count(F.lit(1)).alias("n"))
    category = F.col("weather_category")
    best = F.min(F.when(category.isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), category.alias("category"))))
    per_group = counts.groupBy(*GROUP_KEYS).agg(
        best.alias("best"),
        F.sum(F.when(category.isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("category_rows"),
    )
    return per_group.select(
        *GROUP_KEYS,
        F.col("best.category").alias("dominant_weather"),
        F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias("dominant_count"),
        "category_rows",
    )


def dominant_weather_approx(stg: DataFrame, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate most frequent category per group with a frequent-items sketch.

    The sketch tracks up to ``max_items_tracked`` values per group, so its
    estimate is exact whenever a group has fewer distinct categories; NULL
    categories are kept out of the sketch.
    """
    category = F.col("weather_category")
    staged = stg.withColumnRenamed("observed_date", "weather_date")
    top = F.expr(
        f"approx_top_k(weather_category, 1, {int(max_items_tracked)}) "
        "FILTER (WHERE weather_category IS NOT NULL)")
    agg = staged.groupBy(*GROUP_KEYS).agg(
        top.alias("top"),
        F.count(category).alias("category_rows"),
    )
    first = F.get(F.col("top"), 0)
    return agg.select(
        *GROUP_KEYS,
        first["item"].cast("string").alias("dominant_weather"),
        F.coalesce(first["count"], F.lit(0)).cast("bigint").alias("estimated_count"),
        F.col("category_rows").cast("bigint"),
    )


def heat_index(stg: DataFrame) -> DataFrame:
    """Daily heat index from the rounded daily mean temperature and humidity."""
    agg = _grouped(stg).agg(
        exact_mean(F.col("temp_c"), 2).alias("avg_temp_c"),
        exact_mean(F.col("humidity_pct"), 1).alias("avg_humidity_pct"),
    )
    return agg.withColumn("heat_index_c",
                          heat_index_expr(F.col("avg_temp_c"), F.col("avg_humidity_pct")))


def daylight_hours(stg: DataFrame) -> DataFrame:
    """Daylight from the group's earliest sunrise to its latest sunset."""
    agg = _grouped(stg).agg(F.min("sunrise_utc").alias("sunrise_utc"),
                            F.max("sunset_utc").alias("sunset_utc"))
    return agg.withColumn("daylight_hours",
                          daylight_expr(F.col("sunrise_utc"), F.col("sunset_utc")))


def daily_latest_sun_times(stg: DataFrame) -> DataFrame:
    """Sun times and daylight of each group's latest snapshot.

    The latest snapshot has the greatest observation time, then the greatest
    ingestion time, then the smallest sunrise and sunset, NULLs last in each.
    """
    order = (latest_first(F.col("observed_at_utc"), "observed_at_utc")
             + latest_first(F.col("ingested_at"), "ingested_at")
             + order_fields(F.col("sunrise_utc"), "sunrise_utc", nulls_last=True)
             + order_fields(F.col("sunset_utc"), "sunset_utc", nulls_last=True))
    agg = _grouped(stg).agg(first_by(order, ["sunrise_utc", "sunset_utc"]).alias("latest"))
    return agg.select(
        *GROUP_KEYS,
        F.col("latest.sunrise_utc").alias("sunrise_utc"),
        F.col("latest.sunset_utc").alias("sunset_utc"),
        daylight_expr(F.col("latest.sunrise_utc"), F.col("latest.sunset_utc"))
        .alias("daylight_hours"),
    )


def dedupe_observations(stg: DataFrame) -> DataFrame:
    """One staged row per (city_name, observation time): the latest ingested.

    Ties go to the row smallest over the remaining columns, NULLs first.
    """
    rest = [c for c in STG_CURRENT_COLUMNS if c not in ("city_name", "epoch_ts", "ingested_at")]
    order = latest_first(F.col("ingested_at"), "ingested_at")
    picked = stg.groupBy("city_name", "epoch_ts").agg(
        first_by(order, ["ingested_at", *rest]).alias("row"))
    return picked.select("city_name", "epoch_ts", "row.*").select(*STG_CURRENT_COLUMNS)


def city_weather_daily_dedup(stg: DataFrame) -> DataFrame:
    """The daily summary counting each observation once."""
    return city_weather_daily(dedupe_observations(stg))


__all__ = [
    "GROUP_KEYS", "DAILY_COLUMNS", "city_weather_daily", "order_daily", "dominant_weather",
    "dominant_weather_approx", "heat_index", "daylight_hours", "daily_latest_sun_times",
    "dedupe_observations", "city_weather_daily_dedup", "heat_index_expr", "daylight_expr",
]


def _sql_round(expr: str, places: int) -> str:
    """SQL (DuckDB dialect) for a double rounded half away from zero on its decimal text."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(24,6)), {places})::DOUBLE"


def _sql_mean(expr: str, places: int) -> str:
    """SQL for the exact mean of a column, rounded half away from zero."""
    units = f"CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"count({expr})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({units}) * "
            f"((2 * abs({units}) * {10 ** places} + {n} * 1000000) // (2 * {n} * 1000000))"
            f" / {float(10 ** places)} END")


# The daily summary stated in SQL (DuckDB dialect) over a ``raw_current`` view, for
# checking the Spark job against an independent engine.
CITY_WEATHER_DAILY_SQL = f"""
WITH stg AS (
  SELECT city_name, country,
         {_sql_round('lat', 4)} AS latitude, {_sql_round('lon', 4)} AS longitude,
         CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS weather_date,
         {_sql_round('temp', 2)} AS temp_c, {_sql_round('feels_like', 2)} AS feels_like_c,
         {_sql_round('temp_min', 2)} AS temp_min_c, {_sql_round('temp_max', 2)} AS temp_max_c,
         humidity, pressure, visibility, cloudiness,
         {_sql_round('wind_speed', 2)} AS wind_speed_mps,
         {_sql_round('wind_gust', 2)} AS wind_gust_mps,
         weather_main AS weather_category,
         to_timestamp(sunrise) AS sunrise_utc, to_timestamp(sunset) AS sunset_utc, ingested_at
  FROM raw_current WHERE city_name IS NOT NULL AND dt IS NOT NULL
),
cats AS (
  SELECT city_name, country, latitude, longitude, weather_date, weather_category,
         row_number() OVER (PARTITION BY city_name, country, latitude, longitude, weather_date
                            ORDER BY count(*) DESC, weather_category) AS pick
  FROM stg WHERE weather_category IS NOT NULL
  GROUP BY city_name, country, latitude, longitude, weather_date, weather_category
),
agg AS (
  SELECT city_name, country, latitude, longitude, weather_date,
         {_sql_mean('temp_c', 2)} AS avg_temp_c,
         min(temp_min_c) AS min_temp_c, max(temp_max_c) AS max_temp_c,
         {_sql_mean('feels_like_c', 2)} AS avg_feels_like_c,
         {_sql_mean('humidity', 1)} AS avg_humidity_pct,
         {_sql_mean('pressure', 1)} AS avg_pressure_hpa,
         {_sql_mean('wind_speed_mps', 2)} AS avg_wind_speed_mps,
         max(wind_speed_mps) AS max_wind_speed_mps,
         {_sql_mean('coalesce(wind_gust_mps, wind_speed_mps)', 2)} AS avg_wind_gust_mps,
         {_sql_mean('visibility', 0)} AS avg_visibility_m,
         {_sql_mean('cloudiness', 1)} AS avg_cloudiness_pct,
         min(sunrise_utc) AS sunrise_utc, max(sunset_utc) AS sunset_utc,
         count(*) AS snapshot_count, max(ingested_at) AS last_ingested_at
  FROM stg GROUP BY city_name, country, latitude, longitude, weather_date
)
SELECT a.city_name, a.country, a.latitude, a.longitude, a.weather_date, avg_temp_c,
       min_temp_c, max_temp_c,
       round(CAST(CAST(max_temp_c AS VARCHAR) AS DECIMAL(24,6))
             - CAST(CAST(min_temp_c AS VARCHAR) AS DECIMAL(24,6)), 2)::DOUBLE AS temp_range_c,
       avg_feels_like_c, avg_humidity_pct, avg_pressure_hpa, avg_wind_speed_mps,
       max_wind_speed_mps, avg_wind_gust_mps, avg_visibility_m, avg_cloudiness_pct,
       c.weather_category AS dominant_weather, sunrise_utc, sunset_utc,
       {_sql_round('avg_temp_c + 0.33 * (avg_humidity_pct / 100) * 6.105 * exp(17.27 * avg_temp_c / (237.7 + avg_temp_c)) - 4', 2)} AS heat_index_c,
       {_sql_round('(CAST(epoch(sunset_utc) AS BIGINT) - CAST(epoch(sunrise_utc) AS BIGINT)) // 60 / 60.0', 2)} AS daylight_hours,
       snapshot_count, last_ingested_at
FROM agg a LEFT JOIN cats c
  ON c.pick = 1 AND a.city_name = c.city_name AND a.country IS NOT DISTINCT FROM c.country
 AND a.latitude IS NOT DISTINCT FROM c.latitude AND a.longitude IS NOT DISTINCT FROM c.longitude
 AND a.weather_date = c.weather_date
"""
