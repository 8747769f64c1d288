"""Declared data tests of the staged and derived models.

Every check is one aggregate over its model, so a test costs one pass over
the model and never collects failing rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weather categories the daily summary may report as dominant.
ACCEPTED_CATEGORIES = [
    "Clear", "Clouds", "Rain", "Drizzle", "Thunderstorm", "Snow", "Mist", "Smoke", "Haze",
    "Dust", "Fog", "Sand", "Ash", "Squall", "Tornado",
]
# Plausible staged temperature range (°C); bounds pass.
TEMP_MIN, TEMP_MAX = -20.0, 55.0

REQUIRED_RAW = ["city_name", "dt", "dt_utc", "ingested_at"]
NOT_NULL = {
    "stg_current": ["city_name", "observed_at_utc", "temp_c", "humidity_pct"],
    "stg_forecast": ["city_name", "forecast_at_utc", "precip_probability"],
    "city_weather_daily": ["city_name", "weather_date", "avg_temp_c", "avg_humidity_pct",
                           "dominant_weather"],
    "city_comparison": ["city_name", "temp_c", "temp_rank_hottest"],
    "forecast_next24h": ["city_name", "forecast_at_utc", "precip_probability_pct"],
}


def null_counts(model: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """(model, column_name, null_rows, total_rows, passed) for each column."""
    agg = model.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        "total_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                            for c in columns])).alias("t"))
    return stacked.select(
        F.lit(name).alias("model"), "t.column_name",
        F.col("t.null_rows").cast("bigint").alias("null_rows"),
        F.col("total_rows").cast("bigint"), (F.col("t.null_rows") == 0).alias("passed"))


def check_not_null(models: dict[str, DataFrame], targets: dict[str, list[str]]) -> DataFrame:
    parts = [null_counts(models[name], name, cols) for name, cols in targets.items()]
    return reduce(DataFrame.unionByName, parts)


def check_unique(model: DataFrame, column: str = "city_name") -> DataFrame:
    """Non-NULL values occurring in more than one row."""
    return (model.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(model: DataFrame, column: str = "dominant_weather",
                          accepted: list[str] | None = None) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row counts."""
    accepted = accepted or ACCEPTED_CATEGORIES
    value = F.col(column)
    return (model.where(value.isNotNull() & ~value.isin(*accepted))
            .groupBy(value.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def check_range(stg_current: DataFrame, min_temp: float = TEMP_MIN,
                max_temp: float = TEMP_MAX, column: str = "temp_c") -> DataFrame:
    """Staged rows whose value lies outside [min_temp, max_temp]."""
    value = F.col(column)
    return (stg_current.where(value.isNotNull() & ((value < min_temp) | (value > max_temp)))
            .select("city_name", "observed_at_utc", "ingested_at", value.alias("temp_c")))


def quality_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The twenty declared tests: failures and pass flag per test.

    Only models that are given are tested, and each is read once. The comparison is first grouped by city, which
    also tells the names that occur twice.
    """
    parts = []
    for name, columns in NOT_NULL.items():
        if name not in models:
            continue
        rows = models[name]
        tests = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in columns]
        if name == "city_weather_daily":
            category = F.col("dominant_weather")
            tests.append(("dominant_weather", "accepted_values",
                          F.count_if(~category.isin(*ACCEPTED_CATEGORIES))))
        if name == "city_comparison":
            city = F.col("city_name")
            rows = rows.groupBy(city).agg(
                F.count(F.lit(1)).alias("n"),
                *(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns))
            tests = [(c, "not_null", F.sum(f"{c}_nulls")) for c in columns]
            tests.append(("city_name", "unique", F.count_if(city.isNotNull() & (F.col("n") > 1))))
        found = rows.agg(*(failures.alias(f"t{i}") for i, (_, _, failures) in enumerate(tests)))
        parts.append(found.select(F.lit(name).alias("model"), F.inline(F.array(*(
            F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                     F.coalesce(f"t{i}", F.lit(0)).cast("bigint").alias("failures"))
            for i, (column, test, _) in enumerate(tests))))))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)
