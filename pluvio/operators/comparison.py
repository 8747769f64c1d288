"""Latest observation per city and the cross-city ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.ordering import first_by, latest_first
from pluvio.operators.staging import STG_CURRENT_COLUMNS

COMPARISON_COLUMNS = [
    "city_name", "country", "latitude", "longitude", "observed_at_utc", "temp_c",
    "feels_like_c", "temp_min_c", "temp_max_c", "humidity_pct", "pressure_hpa",
    "wind_speed_mps", "wind_direction_deg", "wind_gust_mps", "weather_category",
    "weather_description", "weather_icon", "visibility_m", "cloudiness_pct", "sunrise_utc",
    "sunset_utc", "ingested_at", "temp_rank_hottest", "humidity_rank", "wind_rank",
]


def latest_observation(stg: DataFrame) -> DataFrame:
    """The newest staged row of each exact city name.

    Newest means greatest observation time, then greatest ingestion time;
    rows still tied resolve to the smallest over the remaining columns. Each
    city's newest time is found first, so only the rows of that time are ordered.
    """
    newest = stg.groupBy(F.col("city_name").alias("city")).agg(
        F.max("observed_at_utc").alias("newest"))
    rows = stg.join(newest, F.col("city_name").eqNullSafe(F.col("city"))
                    & F.col("observed_at_utc").eqNullSafe(F.col("newest")), "left_semi")
    rest = [c for c in STG_CURRENT_COLUMNS if c not in ("city_name", "ingested_at")]
    picked = rows.groupBy("city_name").agg(
        first_by(latest_first(F.col("ingested_at"), "ingested_at"), ["ingested_at", *rest]).alias("row"))
    return picked.select("city_name", "row.*").select(*STG_CURRENT_COLUMNS)


def _ranks(latest: DataFrame, column: str, name: str) -> DataFrame:
    """The rank of each distinct value, greatest first and NULL last.

    Only distinct values meet in one task; a measurement has few of them.
    """
    before = (Window.orderBy(F.col(column).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (latest.groupBy(column).agg(F.count(F.lit(1)).alias("cities"))
            .select(F.col(column).alias(f"{name}_of"),
                    (F.coalesce(F.sum("cities").over(before), F.lit(0)) + 1).alias(name)))


def city_comparison(latest: DataFrame) -> DataFrame:
    """Rank the latest rows by temperature, humidity and wind, hottest first.

    Ties share a rank and NULLs rank last.
    """
    ranked = latest
    for column, name in (("temp_c", "temp_rank_hottest"), ("humidity_pct", "humidity_rank"),
                         ("wind_speed_mps", "wind_rank")):
        ranked = ranked.join(_ranks(latest, column, name),
                             F.col(column).eqNullSafe(F.col(f"{name}_of")))
    return ranked.select(*COMPARISON_COLUMNS).orderBy("temp_rank_hottest", "city_name")
