"""Status report: which layers hold each location on each date.

Layers are keyed by the storage slug (lower case, spaces as '_'), so the
lake's folder names, the raw tables' registry names and the summary's API
names meet on one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.config import STATUS_DAYS, parse_date
from pluvio.functions import slug, utc_date
from pluvio.operators import lake
from pluvio.operators.health import (
    _in_dates, date_spine, empty_strings, location_dates, ts_in_dates,
)


def layer_presence(objects: DataFrame, raw_current: DataFrame, stg_current: DataFrame,
                   end_date=None, days: int = STATUS_DAYS) -> DataFrame:
    """Per date and city slug: lake files by endpoint, raw rows, summary presence."""
    scanned = lake.with_landing_date(lake.scan(objects).drop("body"))
    files = (scanned.where(_in_dates(F.col("landing_date"), end_date, days)
                           & F.col("city").isNotNull())
             .select(F.col("landing_date").alias("date"), F.col("city").alias("city_slug"),
                     (F.col("endpoint") == "current").alias("lake_current"),
                     (F.col("endpoint") == "forecast").alias("lake_forecast"),
                     F.lit(0).alias("raw_rows"), F.lit(False).alias("in_mart")))
    raw = (raw_current.where(ts_in_dates(F.col("dt_utc"), end_date, days))
           .select(utc_date(F.col("dt_utc")).alias("date"),
                   slug(F.coalesce(F.col("pipeline_city_query"), F.col("city_name")))
                   .alias("city_slug"),
                   F.lit(False).alias("lake_current"), F.lit(False).alias("lake_forecast"),
                   F.lit(1).alias("raw_rows"), F.lit(False).alias("in_mart")))
    mart = (stg_current.where(_in_dates(F.col("observed_date"), end_date, days))
            .select(F.col("observed_date").alias("date"),
                    slug(F.col("city_name")).alias("city_slug"),
                    F.lit(False).alias("lake_current"), F.lit(False).alias("lake_forecast"),
                    F.lit(0).alias("raw_rows"), F.lit(True).alias("in_mart")))
    merged = files.unionByName(raw).unionByName(mart)
    return merged.groupBy("date", "city_slug").agg(
        F.bool_or("lake_current").alias("lake_current"),
        F.bool_or("lake_forecast").alias("lake_forecast"),
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        F.bool_or("in_mart").alias("in_mart"))


def status_matrix(presence: DataFrame, locations: DataFrame, end_date=None,
                  days: int = STATUS_DAYS) -> DataFrame:
    """Per date: OK flags for lake, raw and summary, and locations missing from it.

    A location is found under its name's slug or its alias's slug.
    """
    held = location_dates(
        locations.select(slug(F.col("name")).alias("slug"), slug(F.col("owm_query")).alias("alias"))
        .where(F.col("slug").isNotNull()), end_date, days)
    layers = ["lake_current", "lake_forecast", "in_mart"]
    for known_as in ("slug", "alias"):
        found = presence.select("date", F.col("city_slug").alias(known_as),
                                *(F.col(c).alias(f"{c}_by_{known_as}") for c in layers))
        held = held.join(found, ["date", known_as], "left")

    def lacks(layer: str):
        return ~(F.coalesce(f"{layer}_by_slug", F.lit(False))
                 | F.coalesce(f"{layer}_by_alias", F.lit(False)))

    gaps = held.groupBy("date").agg(
        F.count_if(lacks("lake_current") | lacks("lake_forecast")).alias("lake_gaps"),
        F.array_sort(F.collect_list(F.when(lacks("in_mart"), F.col("slug")))).alias("missing"))
    named = F.col("city_slug").isNotNull()
    counts = presence.groupBy("date").agg(
        *(F.count_if(F.col(c) & named).alias(c) for c in layers), F.sum("raw_rows").alias("raw_rows"))
    joined = (date_spine(locations, end_date, days).join(counts, "date", "left")
              .join(gaps, "date", "left").fillna(0))
    current, forecast, raw_rows = F.col("lake_current"), F.col("lake_forecast"), F.col("raw_rows")
    return joined.select(
        "date",
        current.alias("lake_current_cities"), forecast.alias("lake_forecast_cities"),
        (F.col("lake_gaps") == 0).alias("lake_ok"), (current + forecast > 0).alias("lake_any"),
        "raw_rows", (raw_rows > 0).alias("raw_ok"),
        F.col("in_mart").alias("mart_cities"), (F.col("in_mart") >= F.col("expected")).alias("mart_ok"),
        F.coalesce("missing", empty_strings()).alias("missing_from_mart"),
    )


def status_document(presence: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per date of the matrix one JSON object: cities by layer, flags and what is missing."""
    layers = {"lake_current_cities": F.col("lake_current"), "lake_forecast_cities": F.col("lake_forecast"),
              "raw_cities": F.col("raw_rows") > 0, "mart_cities": F.col("in_mart")}
    cities = presence.groupBy("date").agg(*(
        F.array_sort(F.collect_set(F.when(shown, F.col("city_slug")))).alias(name)
        for name, shown in layers.items()))
    flags = ["raw_rows", "lake_ok", "raw_ok", "mart_ok", "missing_from_mart"]
    joined = matrix.select("date", *flags).join(cities, "date", "left")
    return joined.select("date", F.to_json(F.struct(
        *(F.coalesce(name, empty_strings()).alias(name) for name in layers), *flags)).alias("document"))


def next_action(matrix: DataFrame, end_date=None) -> DataFrame:
    """Repairs for the latest date when its summary is incomplete.

    'extract' when the lake is incomplete, 'load' when the lake is complete
    but the raw table is empty, 'transform' when raw rows exist.
    """
    latest = matrix.where(F.col("date") == F.lit(parse_date(end_date)))
    actions = F.when(F.col("mart_ok"), empty_strings()).otherwise(F.array_compact(F.array(
        F.when(~F.col("lake_ok"), F.lit("extract")),
        F.when(F.col("lake_ok") & ~F.col("raw_ok"), F.lit("load")),
        F.when(F.col("raw_ok"), F.lit("transform")))))
    return latest.select("date", "mart_ok", "lake_ok", "raw_ok", actions.alias("actions"))
