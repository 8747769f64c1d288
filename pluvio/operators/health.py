"""Health checks of every layer, one grouped query per layer for all dates.

Each check returns one row per date of a spine, so a date without any data
still reports (as FAIL). Missing locations are found among one row per
registry location and date, so only the missing ones are gathered.
The first matching status wins: FAIL, then WARN, otherwise OK.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.config import HEALTH_DAYS, parse_date, parse_timestamp
from pluvio.functions import minutes_between, slug, utc_date
from pluvio.operators import lake


def empty_strings() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def date_range(end_date=None, days: int = HEALTH_DAYS) -> tuple[dt.date, dt.date]:
    end = parse_date(end_date)
    return end - dt.timedelta(days=days - 1), end


def date_spine(locations: DataFrame, end_date=None, days: int = HEALTH_DAYS) -> DataFrame:
    """One row per date from end_date - days + 1 to end_date, with the registry's size."""
    start, end = date_range(end_date, days)
    dates = locations.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return dates.withColumn("expected", locations.select(F.count(F.lit(1))).scalar())


def location_dates(locations: DataFrame, end_date=None, days: int = HEALTH_DAYS) -> DataFrame:
    """Each row of ``locations`` once for every date of the spine."""
    start, end = date_range(end_date, days)
    return locations.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def status(fail: Column, warn: Column) -> Column:
    return F.when(fail, "FAIL").when(warn, "WARN").otherwise("OK")


def _in_dates(date_col: Column, end_date, days: int) -> Column:
    start, end = date_range(end_date, days)
    return date_col.between(F.lit(start), F.lit(end))


def ts_in_dates(ts: Column, end_date, days: int) -> Column:
    """Timestamp bound covering the dates; prunes Parquet row groups."""
    start, end = date_range(end_date, days)
    lo = dt.datetime.combine(start, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def epoch_in_dates(epoch: Column, end_date, days: int) -> Column:
    start, end = date_range(end_date, days)
    lo = int(dt.datetime.combine(start, dt.time(), dt.timezone.utc).timestamp())
    hi = lo + 86400 * ((end - start).days + 1)
    return (epoch >= lo) & (epoch < hi)


def health_lake(objects: DataFrame, locations: DataFrame, end_date=None,
                days: int = HEALTH_DAYS) -> DataFrame:
    """Per landing date: files in the canonical root and locations without one."""
    scanned = lake.with_landing_date(lake.scan(objects).drop("body"))
    counted = scanned.where((F.col("root") == lake.CANONICAL_ROOT)
                            & _in_dates(F.col("landing_date"), end_date, days))
    is_current = F.col("endpoint") == "current"
    found = counted.groupBy(F.col("landing_date").alias("date"), "endpoint",
                            F.lower(F.col("city")).alias("slug")).agg(F.count(F.lit(1)).alias("n"))
    files = found.groupBy("date").agg(
        F.sum(F.when(is_current, F.col("n"))).alias("current_files"),
        F.sum(F.when(~is_current, F.col("n"))).alias("forecast_files"))
    names = locations.select(F.lower(slug(F.col("name"))).alias("slug")).dropna().distinct()
    expected = location_dates(names, end_date, days).withColumn(
        "endpoint", F.explode(F.array(*map(F.lit, lake.ENDPOINTS))))
    missing = expected.join(found, ["date", "endpoint", "slug"], "left_anti").groupBy("date").agg(
        F.array_sort(F.collect_list(F.when(is_current, F.col("slug")))).alias("missing_current"),
        F.array_sort(F.collect_list(F.when(~is_current, F.col("slug")))).alias("missing_forecast"))
    out = (date_spine(locations, end_date, days).join(files, "date", "left")
           .join(missing, "date", "left")).select(
        "date",
        F.coalesce(F.col("current_files"), F.lit(0)).cast("bigint").alias("current_files"),
        F.coalesce(F.col("forecast_files"), F.lit(0)).cast("bigint").alias("forecast_files"),
        F.coalesce("missing_current", empty_strings()).alias("missing_current"),
        F.coalesce("missing_forecast", empty_strings()).alias("missing_forecast"),
    )
    return out.withColumn("status", status(
        (F.col("current_files") == 0) & (F.col("forecast_files") == 0),
        (F.size("missing_current") > 0) | (F.size("missing_forecast") > 0)))


def _daily_counts(rows: DataFrame, date_col: Column, prefix: str) -> DataFrame:
    return rows.groupBy(date_col.alias("date")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.countDistinct("city_name").alias(f"{prefix}_cities"))


def health_raw(raw_current: DataFrame, raw_forecast: DataFrame, locations: DataFrame,
               end_date=None, days: int = HEALTH_DAYS) -> DataFrame:
    """Per event date: rows and distinct cities in both raw tables."""
    cur = raw_current.where(ts_in_dates(F.col("dt_utc"), end_date, days))
    fc = raw_forecast.where(ts_in_dates(F.col("dt_utc"), end_date, days))
    spine = date_spine(locations, end_date, days)
    joined = (spine.join(_daily_counts(cur, utc_date(F.col("dt_utc")), "current"), "date", "left")
              .join(_daily_counts(fc, utc_date(F.col("dt_utc")), "forecast"), "date", "left"))
    zero = F.lit(0)
    out = joined.select(
        "date",
        F.coalesce("current_rows", zero).cast("bigint").alias("current_rows"),
        F.coalesce("current_cities", zero).cast("bigint").alias("current_cities"),
        F.coalesce("forecast_rows", zero).cast("bigint").alias("forecast_rows"),
        F.coalesce("forecast_cities", zero).cast("bigint").alias("forecast_cities"),
        F.col("expected").cast("bigint"))
    return out.withColumn("status", status(
        (F.col("current_rows") == 0) | (F.col("forecast_rows") == 0),
        F.col("current_cities") < F.col("expected")))


def health_staging(stg_current: DataFrame, locations: DataFrame, end_date=None,
                   days: int = HEALTH_DAYS) -> DataFrame:
    """Per observed date: staged current rows and cities."""
    rows = stg_current.where(_in_dates(F.col("observed_date"), end_date, days))
    spine = date_spine(locations, end_date, days)
    joined = spine.join(_daily_counts(rows, F.col("observed_date"), "stg"), "date", "left")
    out = joined.select(
        "date",
        F.coalesce("stg_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("stg_cities", F.lit(0)).cast("bigint").alias("cities"),
        F.col("expected").cast("bigint"))
    return out.withColumn("status", status(F.col("rows") == 0,
                                           F.col("cities") < F.col("expected")))


def health_marts(daily: DataFrame, next24h: DataFrame, comparison: DataFrame,
                 locations: DataFrame, end_date=None, days: int = HEALTH_DAYS) -> DataFrame:
    """Per date: daily summary rows and cities, next-24h rows, comparison size.

    Only the daily summary decides the status. The comparison size is one
    undated number, attached to every row as a scalar subquery.
    """
    d = daily.where(_in_dates(F.col("weather_date"), end_date, days))
    n = next24h.where(_in_dates(F.col("forecast_date"), end_date, days))
    spine = date_spine(locations, end_date, days)
    comparison_rows = comparison.select(F.count(F.lit(1))).scalar()
    joined = (spine.join(_daily_counts(d, F.col("weather_date"), "daily"), "date", "left")
              .join(n.groupBy(F.col("forecast_date").alias("date"))
                    .agg(F.count(F.lit(1)).alias("next24h_rows")), "date", "left"))
    out = joined.select(
        "date",
        F.coalesce("daily_rows", F.lit(0)).cast("bigint").alias("daily_rows"),
        F.coalesce("daily_cities", F.lit(0)).cast("bigint").alias("daily_cities"),
        F.coalesce("next24h_rows", F.lit(0)).cast("bigint").alias("next24h_rows"),
        comparison_rows.cast("bigint").alias("comparison_rows"),
        F.col("expected").cast("bigint"))
    return out.withColumn("status", status(F.col("daily_rows") == 0,
                                           F.col("daily_cities") < F.col("expected")))


def freshness(raw_current: DataFrame, as_of=None) -> DataFrame:
    """How recent the raw current table is at ``as_of``, as one row.

    Under 90 minutes is OK (the schedule is 6-hourly, so this catches a run
    that landed late); older is a missed run, and a day or more is reported
    in whole days.
    """
    now = parse_timestamp(as_of)
    day = utc_date(F.col("dt_utc"))
    agg = raw_current.agg(
        F.max("ingested_at").alias("latest_ingested_at"),
        F.countDistinct(day).alias("distinct_dates"),
        F.min(day).alias("earliest_date"), F.max(day).alias("latest_date"),
        F.count(F.lit(1)).alias("total_rows"))
    age = minutes_between(F.col("latest_ingested_at"), F.lit(now))
    out = agg.select(
        "latest_ingested_at", age.alias("age_minutes"),
        F.when(F.col("total_rows") > 0, F.col("distinct_dates")).cast("bigint")
        .alias("distinct_dates"),
        "earliest_date", "latest_date", F.col("total_rows").cast("bigint"))
    state = (F.when(F.col("total_rows") == 0, "FAIL")
             .when(F.col("age_minutes") < 90, "OK").otherwise("WARN"))
    note = (F.when(state != "WARN", F.lit(None).cast("string"))
            .when(F.col("age_minutes") < 1440, "missed run")
            .otherwise(F.concat(F.call_function("div", F.col("age_minutes"), F.lit(1440))
                                .cast("string"), F.lit(" days old"))))
    return out.withColumn("status", state).withColumn("note", note)


COVERAGE_LAYERS = ["raw_current", "raw_forecast", "stg_current", "city_weather_daily"]


def city_coverage(raw_current: DataFrame, raw_forecast: DataFrame, stg_current: DataFrame,
                  locations: DataFrame, end_date=None, days: int = HEALTH_DAYS) -> DataFrame:
    """Per date and layer: cities present and registry locations missing.

    A location is present when its name or its query alias equals a present
    city ignoring case. The daily summary has one row per staged (city,
    date) group, so its city set per date is the staged one.
    """
    def pairs(rows: DataFrame, date_col: Column, layer: str) -> DataFrame:
        return rows.select(F.lit(layer).alias("layer"), date_col.alias("date"), "city_name")

    cur = raw_current.where(ts_in_dates(F.col("dt_utc"), end_date, days))
    fc = raw_forecast.where(ts_in_dates(F.col("dt_utc"), end_date, days))
    stg = stg_current.where(_in_dates(F.col("observed_date"), end_date, days))
    staged_pairs = pairs(stg, F.col("observed_date"), "stg_current").distinct()
    present = (pairs(cur, utc_date(F.col("dt_utc")), "raw_current")
               .unionByName(pairs(fc, utc_date(F.col("dt_utc")), "raw_forecast"))
               .unionByName(staged_pairs)
               .unionByName(staged_pairs.withColumn("layer", F.lit("city_weather_daily")))
               .where(F.col("city_name").isNotNull()).distinct())
    cities = present.groupBy("layer", "date").agg(
        F.array_sort(F.collect_list("city_name")).alias("cities"))
    layers = F.explode(F.array(*map(F.lit, COVERAGE_LAYERS)))
    expected = location_dates(
        locations.select(F.lower("name").alias("name"), F.lower("owm_query").alias("alias"))
        .where(F.col("name").isNotNull()), end_date, days).withColumn("layer", layers)
    absent = expected
    for known_as in ("name", "alias"):
        absent = absent.join(present.select("layer", "date", F.lower("city_name").alias(known_as)),
                             ["layer", "date", known_as], "left_anti")
    missing = absent.groupBy("layer", "date").agg(
        F.array_sort(F.collect_list("name")).alias("missing"))
    out = (date_spine(locations, end_date, days).withColumn("layer", layers)
           .join(cities, ["layer", "date"], "left").join(missing, ["layer", "date"], "left")
           .select("date", "layer", F.coalesce("cities", empty_strings()).alias("cities"),
                   F.coalesce("missing", empty_strings()).alias("missing")))
    return out.withColumn("status", status(F.size("cities") == 0, F.size("missing") > 0))


STAGE_ORDER = ["lake", "raw", "staging", "marts"]
REPAIRS = {"lake": "extract", "raw": "load", "staging": "staging", "marts": "marts"}


def health_summary(stage_statuses: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Per stage: OK, WARN and FAIL dates, health and ordered repairs.

    ``stage_statuses`` holds (stage, date, status) rows from the stage checks.
    """
    stages = stages or STAGE_ORDER
    rows = stage_statuses.where(F.col("stage").isin(*stages))
    agg = rows.groupBy("stage").agg(
        F.count_if(F.col("status") == "OK").alias("ok_dates"),
        F.count_if(F.col("status") == "WARN").alias("warn_dates"),
        F.count_if(F.col("status") == "FAIL").alias("fail_dates"))
    healthy = (F.col("warn_dates") == 0) & (F.col("fail_dates") == 0)
    repair = F.lit(None).cast("string")
    order = F.lit(None).cast("bigint")
    for rank, stage in enumerate(STAGE_ORDER, start=1):
        repair = F.when(F.col("stage") == stage, F.lit(REPAIRS[stage])).otherwise(repair)
        order = F.when(F.col("stage") == stage, F.lit(rank)).otherwise(order)
    out = agg.select(
        "stage", F.col("ok_dates").cast("bigint"), F.col("warn_dates").cast("bigint"),
        F.col("fail_dates").cast("bigint"), healthy.alias("healthy"),
        F.when(~healthy, repair).alias("repair"),
        F.when(~healthy, order).cast("bigint").alias("repair_order"))
    # At most one row per stage is left here.
    return out.withColumn("overall_healthy", F.bool_and("healthy").over(Window.partitionBy()))
