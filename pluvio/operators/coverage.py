"""Which registry locations have observations on which dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import utc_date


def rows_of(raw_current: DataFrame, locations: DataFrame, *columns: str) -> DataFrame:
    """The registry location and UTC date of raw rows, with some of their columns.

    A row belongs to the location whose name it was fetched for. Older rows don't tell; they belong
    to every location whose name or alias is the city name that the API returned.
    """
    names = locations.select(F.col("name").alias("city"), F.inline(F.array(
        F.struct(F.lit(True).alias("by_query"), F.col("name").alias("known_as")),
        *(F.struct(F.lit(False).alias("by_query"), F.col(c).alias("known_as")) for c in ("name", "owm_query"))
    ))).distinct()
    query = F.col("pipeline_city_query")
    rows = raw_current.select(
        *columns, utc_date(F.col("dt_utc")).alias("obs_date"), query.isNotNull().alias("by_query"),
        F.coalesce(query, "city_name").alias("known_as"))
    if not columns:
        rows = rows.distinct()  # before the join, so that a location's many rows meet it once a day
    return rows.join(names, ["by_query", "known_as"]).select(*columns, "city", "obs_date")


def missing_dates(raw_current: DataFrame, locations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every location and date from ``start`` to ``end`` without a raw row."""
    first = dt.datetime.combine(start, dt.time(), dt.timezone.utc)
    after = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    in_range = raw_current.where((F.col("dt_utc") >= F.lit(first)) & (F.col("dt_utc") < F.lit(after)))
    days = F.sequence(F.lit(start), F.lit(end)) if start <= end else F.array().cast("array<date>")
    expected = locations.select(F.col("name").alias("city")).distinct().withColumn("obs_date", F.explode(days))
    return expected.join(rows_of(in_range, locations), ["city", "obs_date"], "left_anti")
