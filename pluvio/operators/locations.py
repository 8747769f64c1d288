"""The location registry: display names, countries and query aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import slug


def resolve_locations(locations: DataFrame, city: str | None = None) -> DataFrame:
    """Query name, request string and storage slug of each registry location.

    The API is queried by the alias when there is one, else by the display
    name; the request is ``query_name,country``. With ``city``, only the
    location whose name equals it ignoring case is kept.
    """
    rows = locations
    if city is not None:
        rows = rows.where(F.lower(F.col("name")) == F.lower(F.lit(city)))
    query_name = F.coalesce(F.col("owm_query"), F.col("name"))
    return rows.select(
        "name", "country", query_name.alias("query_name"),
        F.concat(query_name, F.lit(","), F.col("country")).alias("request"),
        slug(F.col("name")).alias("slug"),
    )
