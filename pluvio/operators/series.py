"""Evenly spaced series from irregular polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
#: The series' columns and the raw measurements they come from.
MEASURES = {"temp_c": "temp", "humidity_pct": "humidity", "pressure_hpa": "pressure"}


def hourly_series(raw: DataFrame, start: dt.date, end: dt.date, max_gap_hours: int = 13) -> DataFrame:
    """One row per city and full UTC hour of the dates, both included.

    A reading is the mean of the distinct values that a city has at one time, so reloads and repeated polls
    don't matter. Between two readings, values lie on a straight line in time; each measurement has its own
    readings. Without a reading on both sides, or with more than ``max_gap_hours`` between them, the value is
    NULL, except at the very time of a reading.

    Each pair of neighbouring readings gives the hours between them. Neighbours are sought in stretches of
    time, into which the first readings of the next stretch are copied, so no city's readings
    need to meet in one task.
    """
    gap = max_gap_hours * HOUR
    length = max(gap, 7 * 24 * HOUR)
    first = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp())
    last = first + ((end - start).days * 24 + 23) * HOUR
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value"))
                                 for name, column in MEASURES.items()]))
    readings = (raw.where(F.col("dt").between(first - gap, last + gap))
                .select("city_name", "dt", values.alias("v")).select("city_name", "dt", "v.*")
                .where("value IS NOT NULL").distinct()
                .groupBy("city_name", "measure", "dt").agg(F.avg("value").alias("value")))
    own = F.floor(F.col("dt") / length)
    filed = readings.withColumn("own", own).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(own, F.floor((F.col("dt") - gap) / length)))))
    later = Window.partitionBy("city_name", "measure", "stretch").orderBy("dt")
    pairs = (filed.withColumn("next", F.lead(F.struct("dt", "value")).over(later)).where("stretch = own")
             .withColumn("next", F.when(F.col("next.dt") - F.col("dt") <= gap, F.col("next"))))
    since = F.ceil(F.col("dt") / HOUR) * HOUR
    until = F.coalesce(F.col("next.dt") - 1, F.col("dt"))
    hours = F.when(since <= until, F.sequence(since, until, F.lit(HOUR).cast("bigint")))
    share = (F.col("hour") - F.col("dt")) / (F.col("next.dt") - F.col("dt"))
    value = F.when(F.col("hour") == F.col("dt"), F.col("value")).otherwise(
        F.col("value") + (F.col("next.value") - F.col("value")) * share)
    points = (pairs.withColumn("hour", F.explode(hours)).where(F.col("hour").between(first, last))
              .select("city_name", "hour", "measure", value.alias("value")))
    every = F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"), F.lit(HOUR).cast("bigint"))
    grid = raw.select("city_name").distinct().select(
        "city_name", F.explode(every).alias("hour"), F.lit(None).cast("string").alias("measure"),
        F.lit(None).cast("double").alias("value"))
    return grid.unionByName(points).groupBy("city_name", "hour").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name in MEASURES]).select(
        "city_name", F.timestamp_seconds("hour").alias("hour_utc"), *MEASURES)
