"""Diagnostics of the raw tables and of where payloads are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import minutes_between, utc_date
from pluvio.operators import flatten, lake
from pluvio.operators.validation import classify_responses


def repeated_polls(raw_current: DataFrame) -> DataFrame:
    """Per city and UTC date: reload copies and repeated polls among the rows.

    Whole-row copies are collapsed first (one pass that combines map-side),
    then counted per group together with distinct observation times.
    """
    day = utc_date(F.col("dt_utc"))
    copies = (raw_current.groupBy(*raw_current.columns).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("obs_date", day))
    agg = copies.groupBy("city_name", "obs_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("dt").alias("observations"))
    return agg.select(
        "city_name", "obs_date", F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"), F.col("observations").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("reload_copies"),
        (F.col("distinct_rows") - F.col("observations")).cast("bigint").alias("repeated_polls"))


def late_arrivals(raw_current: DataFrame) -> DataFrame:
    """Rows ingested on a later UTC date than observed, per (event, ingest) date."""
    rows = raw_current.select(
        utc_date(F.col("dt_utc")).alias("event_date"),
        utc_date(F.col("ingested_at")).alias("ingest_date"), "city_name",
        minutes_between(F.col("dt_utc"), F.col("ingested_at")).alias("lag"))
    late = rows.where(F.col("ingest_date") > F.col("event_date"))
    return late.groupBy("event_date", "ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("city_name").alias("cities"),
        F.max("lag").cast("bigint").alias("max_lag_minutes"))


def api_name_map(raw_current: DataFrame, raw_forecast: DataFrame,
                 locations: DataFrame) -> DataFrame:
    """For each registry location, the city names the API returned for it."""
    def names(raw: DataFrame) -> DataFrame:
        return raw.groupBy(F.col("pipeline_city_query").alias("name"),
                           F.col("city_name").alias("api_name")).agg(F.count(F.lit(1)).alias("n"))

    seen = names(raw_current).unionByName(names(raw_forecast)).groupBy("name", "api_name") \
        .agg(F.sum("n").alias("rows"))
    joined = locations.select("name", "owm_query").join(seen, "name", "left")
    api = F.col("api_name")
    return joined.select(
        "name", "api_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.lower(api) == F.lower(F.col("name")), F.lit(False)).alias("matches_name"),
        F.coalesce(F.lower(api) == F.lower(F.col("owm_query")), F.lit(False))
        .alias("matches_alias"))


def rejects_by_reason(responses: DataFrame, objects: DataFrame) -> DataFrame:
    """Refused payloads per stage, date, endpoint and reason."""
    classified = classify_responses(responses).where(F.col("error_kind").isNotNull())
    extract = classified.select(
        F.lit("extract").alias("stage"), utc_date(F.col("fetched_at")).alias("date"),
        "endpoint",
        F.when(F.col("error_kind") == "validation", F.col("reason"))
        .otherwise(F.col("error_kind")).alias("reason"))
    refused = flatten.quarantine_payloads(objects)
    load = refused.select(F.lit("load").alias("stage"),
                          lake.key_landing_date(F.col("object_key")).alias("date"),
                          "endpoint", "reason")
    return (extract.unionByName(load).groupBy("stage", "date", "endpoint", "reason")
            .agg(F.count(F.lit(1)).alias("failures")))


# The same diagnostics stated in SQL (DuckDB dialect) over a ``raw_current`` view, for
# checking the Spark jobs against an independent engine.
LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', dt_utc) AS DATE) AS event_date,
       CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
       count(*) AS "rows", count(DISTINCT city_name) AS cities,
       max((epoch_us(ingested_at) - epoch_us(dt_utc)) // 60000000) AS max_lag_minutes
FROM raw_current
WHERE CAST(timezone('UTC', ingested_at) AS DATE) > CAST(timezone('UTC', dt_utc) AS DATE)
GROUP BY 1, 2
"""

REPEATED_POLLS_SQL = """
WITH copies AS (SELECT *, count(*) AS n FROM raw_current GROUP BY ALL)
SELECT city_name, CAST(timezone('UTC', dt_utc) AS DATE) AS obs_date,
       sum(n) AS "rows", count(*) AS distinct_rows, count(DISTINCT dt) AS observations,
       sum(n) - count(*) AS reload_copies, count(*) - count(DISTINCT dt) AS repeated_polls
FROM copies GROUP BY 1, 2
"""
