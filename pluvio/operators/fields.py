"""Which fields the landed payloads hold, so that a renamed or new one is noticed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import schemas
from pluvio.functions.jsonprobe import top_level_keys

#: Fields that the forecast's schema declares but no column of the raw table takes.
UNUSED = {"list[].weather[].id", "list[].weather[].icon"}
_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
          type(None): "null"}


def _leaves(kind: T.DataType, path: str = "") -> list[str]:
    if isinstance(kind, T.StructType):
        return [leaf for f in kind.fields for leaf in _leaves(f.dataType, f"{path}.{f.name}".lstrip("."))]
    return _leaves(kind.elementType, path + "[]") if isinstance(kind, T.ArrayType) else [path]


def loaded_paths() -> list[tuple[str, str]]:
    """(endpoint, path) of every payload field from which the load fills a column."""
    declared = {"current": schemas.CURRENT_PAYLOAD, "forecast": schemas.FORECAST_PAYLOAD}
    return [(endpoint, path) for endpoint, schema in declared.items()
            for path in _leaves(schema) if path not in UNUSED]


def field_types(body: str) -> list[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of a payload's values."""
    found = set()
    work = [("", json.loads(body, strict=False))]
    while work:
        path, value = work.pop()
        if path:
            found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            work += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            work += [(path + "[]", inner) for inner in value]
    return sorted(found)


def field_audit(landed: DataFrame) -> DataFrame:
    """Per endpoint, field path and JSON type: how many payloads hold it, since when, and whether it is loaded.

    ``landed`` has endpoint, landing_date and body; bodies that are no JSON object are left out. Fields that the
    load reads but no payload holds are listed with 0 payloads.
    """
    spark = landed.sparkSession
    payloads = landed.where(top_level_keys(F.col("body")).isNotNull())
    types = F.udf(field_types, "array<struct<path: string, json_type: string>>", useArrow=True)
    found = (payloads.select("endpoint", "landing_date", F.explode(types("body")).alias("f"))
             .groupBy("endpoint", "f.path", "f.json_type")
             .agg(F.count(F.lit(1)).alias("payloads"), F.min("landing_date").alias("first_landed"),
                  F.max("landing_date").alias("last_landed")))
    totals = payloads.groupBy("endpoint").agg(F.count(F.lit(1)).alias("total"))
    loaded = spark.createDataFrame(loaded_paths(), "endpoint string, path string").withColumn("loaded", F.lit(True))
    return (found.join(loaded, ["endpoint", "path"], "full").join(totals, "endpoint", "left")
            .select("endpoint", "path", "json_type", F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
                    F.coalesce(F.col("payloads") / F.col("total"), F.lit(0.0)).alias("share"),
                    "first_landed", "last_landed", F.coalesce("loaded", F.lit(False)).alias("loaded")))
