"""Declared schemas of payloads, warehouse tables and staged models.

Payloads are always parsed with these schemas, never inferred: unlisted
payload fields are dropped and a mistyped field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MAIN = T.StructType([
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("pressure", T.LongType()),
    T.StructField("humidity", T.LongType()),
])
_WIND = T.StructType([
    T.StructField("speed", T.DoubleType()),
    T.StructField("deg", T.LongType()),
    T.StructField("gust", T.DoubleType()),
])
_COORD = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
_CLOUDS = T.StructType([T.StructField("all", T.LongType())])
_WEATHER = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
]))
_PRECIP = T.StructType([T.StructField("3h", T.DoubleType())])

CURRENT_PAYLOAD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("dt", T.LongType()),
    T.StructField("visibility", T.LongType()),
    T.StructField("coord", _COORD),
    T.StructField("weather", _WEATHER),
    T.StructField("main", _MAIN),
    T.StructField("wind", _WIND),
    T.StructField("clouds", _CLOUDS),
    T.StructField("sys", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("pipeline_city_query", T.StringType()),
])

FORECAST_INTERVAL = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("dt_txt", T.StringType()),
    T.StructField("pop", T.DoubleType()),
    T.StructField("main", _MAIN),
    T.StructField("weather", _WEATHER),
    T.StructField("wind", _WIND),
    T.StructField("clouds", _CLOUDS),
    T.StructField("rain", _PRECIP),
    T.StructField("snow", _PRECIP),
])

FORECAST_PAYLOAD = T.StructType([
    T.StructField("city", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("coord", _COORD),
    ])),
    T.StructField("list", T.ArrayType(FORECAST_INTERVAL)),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("pipeline_city_query", T.StringType()),
])


def _fields(spec: str) -> list[tuple[str, T.DataType]]:
    kinds = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
             "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType()}
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append((name, kinds[kind]))
    return out


def struct(spec: str, required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in _fields(spec)])


RAW_REQUIRED = ("city_name", "dt", "dt_utc", "ingested_at")

RAW_CURRENT = struct(
    "city_name string, city_id bigint, lat double, lon double, country string, dt bigint, "
    "dt_utc timestamp, temp double, feels_like double, temp_min double, temp_max double, "
    "pressure bigint, humidity bigint, wind_speed double, wind_deg bigint, wind_gust double, "
    "visibility bigint, cloudiness bigint, weather_id bigint, weather_main string, "
    "weather_desc string, weather_icon string, sunrise bigint, sunset bigint, "
    "ingested_at timestamp, pipeline_city_query string", RAW_REQUIRED)

RAW_FORECAST = struct(
    "city_name string, city_id bigint, lat double, lon double, country string, dt bigint, "
    "dt_utc timestamp, dt_txt string, temp double, feels_like double, temp_min double, "
    "temp_max double, pressure bigint, humidity bigint, wind_speed double, wind_deg bigint, "
    "wind_gust double, cloudiness bigint, weather_main string, weather_desc string, pop double, "
    "rain_3h double, snow_3h double, ingested_at timestamp, pipeline_city_query string",
    RAW_REQUIRED)

LOCATIONS = struct("name string, country string, owm_query string")

API_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LAKE_OBJECTS = struct("object_key string, body string, modified_at timestamp")

RAW_CURRENT_COLUMNS = RAW_CURRENT.fieldNames()
RAW_FORECAST_COLUMNS = RAW_FORECAST.fieldNames()
