"""Validation of fetched API responses.

Each rule is tried in order and the first failure names the reason, so every
response gets exactly one stable reason code (NULL when valid). Extra fields
never matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.jsonprobe import missing_keys, top_level_keys

CURRENT_REQUIRED = ["main", "weather", "wind", "dt", "name", "coord"]
FORECAST_REQUIRED = ["list", "city"]

# Plausible bounds of a current observation; the bounds themselves pass.
TEMP_RANGE = (-90.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)

_CURRENT_PROBE = "weather array<string>, main struct<temp:double, humidity:double>"
_FORECAST_PROBE = "list array<string>"


def _in_range(value: Column, bounds: tuple[float, float]) -> Column:
    return F.coalesce(value.between(bounds[0], bounds[1]), F.lit(False))


def _probed(responses: DataFrame, endpoint: str) -> DataFrame:
    """The responses with what the endpoint's rules look at, read once: ``keys`` and ``probe``.

    The rules use both several times. Written into the rules, each use would parse the body again.
    """
    body = F.when(F.col("http_status") == 200, F.col("body"))
    return responses.withColumns({
        "keys": top_level_keys(body),
        "probe": F.from_json(body, _CURRENT_PROBE if endpoint == "current" else _FORECAST_PROBE)})


def _current_reason(missing: Column) -> Column:
    keys, probe = F.col("keys"), F.col("probe")
    return (
        F.when(keys.isNull(), "unparsable")
        .when(F.size(missing) > 0, "missing_keys")
        .when(F.coalesce(F.size(probe["weather"]), F.lit(0)) < 1, "weather_not_list")
        .when(~_in_range(probe["main"]["temp"], TEMP_RANGE), "temp_out_of_range")
        .when(~_in_range(probe["main"]["humidity"], HUMIDITY_RANGE), "humidity_out_of_range")
    )


def _forecast_reason(missing: Column) -> Column:
    """Only the first interval is checked."""
    keys, intervals = F.col("keys"), F.col("probe")["list"]
    first_keys = top_level_keys(F.get(intervals, 0))
    first_ok = F.size(F.array_intersect(first_keys, F.array(F.lit("main"), F.lit("dt_txt")))) == 2
    return (
        F.when(keys.isNull(), "unparsable")
        .when(F.size(missing) > 0, "missing_keys")
        .when(F.coalesce(F.size(intervals), F.lit(0)) < 1, "list_empty")
        .when(~F.coalesce(first_ok, F.lit(False)), "interval_invalid")
    )


def _judged(responses: DataFrame, endpoint: str) -> DataFrame:
    """One endpoint's responses with the ``reason`` and the ``missing`` keys of those with HTTP status 200."""
    current = endpoint == "current"
    missing = missing_keys(F.col("keys"), CURRENT_REQUIRED if current else FORECAST_REQUIRED)
    reason = (_current_reason if current else _forecast_reason)(missing)
    return _probed(responses.where(F.col("endpoint") == endpoint), endpoint).select(
        *responses.columns, F.when(F.col("http_status") == 200, reason).alias("reason"), missing.alias("missing"))


def _validate(responses: DataFrame, endpoint: str) -> DataFrame:
    return _judged(responses.where(F.col("http_status") == 200), endpoint).select(
        "run_id", "city", "fetched_at", F.col("reason").isNull().alias("valid"), "reason", "missing")


def validate_current(responses: DataFrame) -> DataFrame:
    """Classify every HTTP 200 current response; repeats kept."""
    return _validate(responses, "current")


def validate_forecast(responses: DataFrame) -> DataFrame:
    """Classify every HTTP 200 forecast response; repeats kept."""
    return _validate(responses, "forecast")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the per-response outcome used by extraction jobs.

    ``error_kind`` is NULL for a success, else the first of 'transport' (no
    status: the transfer failed), 'http' (a status other than 200),
    'unparsable' (not a JSON object) or 'validation'. ``reason`` refines a
    validation failure to its rule; ``error`` is readable text.

    Each endpoint's rows are classified by their own rules in a separate
    projection, so a body is only ever parsed with its endpoint's probes.
    """
    others = responses.where(~F.coalesce(F.col("endpoint").isin("current", "forecast"), F.lit(False)))
    classified = others.withColumn("reason", F.lit(None).cast("string"))
    for endpoint in ("current", "forecast"):
        classified = classified.unionByName(_judged(responses, endpoint).drop("missing"))
    status = F.col("http_status")
    reason = F.col("reason")
    kind = (F.when(status.isNull(), "transport")
            .when(status != 200, "http")
            .when(reason == "unparsable", "unparsable")
            .when(reason.isNotNull(), "validation"))
    error = (F.when(status.isNull(), F.lit("Transfer failed: no response"))
             .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string"), F.lit(": "),
                                           F.coalesce(F.col("body"), F.lit(""))))
             .when(reason.isNotNull(), F.concat(F.lit("Validation failed: "), reason)))
    return (classified
            .withColumn("error_kind", kind)
            .withColumn("error", error)
            .withColumn("succeeded", kind.isNull()))
