"""Extraction accounting: stamped payloads, storage keys and run outcomes.

A run fetches both endpoints for every location. A response succeeds when it
has HTTP status 200 and a body passing the endpoint's validation; the two
endpoints of a location are judged independently. Identical responses
captured twice count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import iso_utc_micros, slug
from pluvio.functions.jsonprobe import set_string_fields, top_level_keys
from pluvio.operators.lake import CANONICAL_ROOT, ENDPOINTS
from pluvio.operators.validation import classify_responses

RESPONSE_KEY = ["run_id", "city", "endpoint", "fetched_at"]
ERROR_KINDS = ["transport", "http", "unparsable", "validation"]
# Key prefix of newly landed payloads, relative to the lake's base folder.
LANDING_PREFIX = CANONICAL_ROOT[len("data/"):]


def storage_key(endpoint: Column, city: Column, landed_at: Column) -> Column:
    """Lake key of a payload: partitioned by endpoint, city slug and landing hour."""
    t = F.date_trunc("second", landed_at)
    s = slug(city)
    return F.concat(
        F.lit(LANDING_PREFIX), endpoint, F.lit("/city="), s,
        F.date_format(t, "'/year='yyyy'/month='MM'/day='dd'/hour='HH'/'"),
        s, F.lit("_"), F.date_format(t, "yyyyMMdd'T'HHmmss'Z.json'"))


def storage_keys(responses: DataFrame) -> DataFrame:
    """The storage key of every HTTP 200 response, one row per response key."""
    ok = responses.where(F.col("http_status") == 200).select(*RESPONSE_KEY).distinct()
    return ok.withColumn("storage_key",
                         storage_key(F.col("endpoint"), F.col("city"), F.col("fetched_at")))


def stamp_payloads(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Successful payloads of registry locations with ingestion fields set.

    ``ingested_at`` is the fetch time as ISO 8601 UTC text and
    ``pipeline_city_query`` the registry display name. All other fields of
    the body are kept; no validation is applied.
    """
    ok = responses.where((F.col("http_status") == 200) & top_level_keys(F.col("body")).isNotNull())
    registered = ok.join(locations.select(F.col("name").alias("city")).distinct(), "city",
                         "left_semi")
    one = registered.groupBy(*RESPONSE_KEY).agg(F.min("body").alias("body"))
    payload = set_string_fields(F.col("body"), {
        "ingested_at": iso_utc_micros(F.col("fetched_at")),
        "pipeline_city_query": F.col("city"),
    })
    return one.select(*RESPONSE_KEY, payload.alias("payload"))


def endpoint_outcomes(responses: DataFrame) -> DataFrame:
    """Per (run_id, city, endpoint): success, storage key and first error.

    The earliest successful response names the stored file; a failure
    reports the earliest response's error kind. Every measure is a minimum,
    so identical repeated captures need no separate de-duplication pass.
    """
    classified = classify_responses(responses)
    # Of failures at the same time, the kind that is checked first is reported.
    checked = F.array_position(F.array(*map(F.lit, ERROR_KINDS)), F.col("error_kind"))
    first = F.min(F.struct("fetched_at", checked.alias("checked"), "error_kind", "error"))
    agg = classified.groupBy("run_id", "city", "endpoint").agg(
        F.min(F.when(F.col("succeeded"), F.col("fetched_at"))).alias("success_at"),
        first.alias("first"),
        F.min("fetched_at").alias("started_at"),
    )
    succeeded = F.col("success_at").isNotNull()
    return agg.select(
        "run_id", "city", "endpoint", "started_at", "success_at",
        F.when(succeeded, "success").otherwise("failed").alias("status"),
        F.when(succeeded, storage_key(F.col("endpoint"), F.col("city"), F.col("success_at")))
        .alias("storage_key"),
        F.when(~succeeded, F.col("first.error_kind")).alias("error_kind"),
        F.when(~succeeded, F.col("first.error")).alias("error"),
    )


def combine_endpoints(outcomes: DataFrame) -> DataFrame:
    """Per (run_id, city): one status over the endpoints present.

    Success needs every present endpoint to succeed; the keys of the
    endpoints that did succeed are kept either way; the error is the first
    failed endpoint's, current before forecast.
    """
    failed = F.col("status") == "failed"
    order = F.when(F.col("endpoint") == "current", 0).otherwise(1)
    agg = outcomes.groupBy("run_id", "city").agg(
        F.bool_and(~failed).alias("ok"),
        F.array_sort(F.collect_list("storage_key")).alias("keys"),
        F.min(F.when(failed, F.struct(order.alias("o"), "error_kind", "error"))).alias("err"),
        F.min("started_at").alias("started_at"),
    )
    return agg.select(
        "run_id", "city",
        F.when(F.col("ok"), "success").otherwise("failed").alias("status"),
        "keys",
        F.col("err.error_kind").alias("error_kind"), F.col("err.error").alias("error"),
        "started_at",
    )


def outcomes_on_demand(outcomes: DataFrame, runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run and location, when the forecast is fetched only after the current weather succeeded.

    One row per row of ``runs`` and registry location, those without any response included.
    ``keys`` holds the storage keys of what lands, current first. The error is that of the
    endpoint that ended the location's extraction.
    """
    result = ["status", "storage_key", "error_kind", "error"]
    both = outcomes.groupBy("run_id", "city").agg(*(
        F.max(F.when(F.col("endpoint") == e, F.struct(*result))).alias(e) for e in ENDPOINTS))
    rows = (runs.crossJoin(locations.select(F.col("name").alias("city")).distinct())
            .join(both, ["run_id", "city"], "left"))
    succeeded = {e: F.coalesce(F.col(e)["status"] == "success", F.lit(False)) for e in ENDPOINTS}
    ok = succeeded["current"] & succeeded["forecast"]
    ended = F.when(succeeded["current"], F.col("forecast")).otherwise(F.col("current"))
    return rows.select(
        "run_id", "city", F.when(ok, "success").otherwise("error").alias("status"),
        F.array_compact(F.array(
            F.when(succeeded["current"], F.col("current.storage_key")),
            F.when(ok, F.col("forecast.storage_key")))).alias("keys"),
        F.when(~ok, F.coalesce(ended["error_kind"], F.lit("transport"))).alias("error_kind"),
        F.when(~ok, F.coalesce(ended["error"], F.lit("Transfer failed: no response"))).alias("error"))


def extraction_outcomes(responses: DataFrame) -> DataFrame:
    return combine_endpoints(endpoint_outcomes(responses)).drop("started_at")


def run_summary(city_outcomes: DataFrame) -> DataFrame:
    """Per run: totals, failed locations and both failure policies.

    The command-line policy fails a run only when every location failed;
    the scheduled policy fails it when any did.
    """
    failed = F.col("status") == "failed"
    agg = city_outcomes.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("total_cities"),
        F.count_if(~failed).alias("successful"),
        F.count_if(failed).alias("failed"),
        F.array_sort(F.collect_list(F.when(failed, F.col("city")))).alias("failed_cities"),
    )
    return agg.select(
        "run_id", "started_at", "total_cities", "successful", "failed", "failed_cities",
        (F.col("failed") == F.col("total_cities")).alias("fails_if_all"),
        (F.col("failed") > 0).alias("fails_if_any"),
    )


def coverage_gate(outcomes: DataFrame, locations: DataFrame) -> DataFrame:
    """Per run and endpoint: registry locations without a successful payload.

    Builds one row per run, endpoint and location and drops those that succeeded,
    so only missing names are gathered, however large the registry is.
    """
    known = outcomes.where(F.col("run_id").isNotNull())
    runs = known.select("run_id").distinct()
    succeeded = known.where(F.col("status") == "success").select("run_id", "endpoint", F.col("city").alias("name"))
    expected = (runs.crossJoin(locations.where(F.col("name").isNotNull()).select("name").distinct())
                .withColumn("endpoint", F.explode(F.array(*map(F.lit, ENDPOINTS)))))
    absent = expected.join(succeeded, ["run_id", "endpoint", "name"], "left_anti")
    # The runs themselves take part, so that those without a missing location have a row too.
    missing = absent.unionByName(runs, allowMissingColumns=True).groupBy("run_id").agg(*(
        F.array_sort(F.collect_list(F.when(F.col("endpoint") == e, F.col("name")))).alias(e)
        for e in ENDPOINTS))
    rows = missing.select(
        "run_id", (F.size("current") + F.size("forecast") == 0).alias("gate_passed"),
        F.inline(F.array(*(F.struct(F.lit(e).alias("endpoint"), F.col(e).alias("missing"))
                           for e in ENDPOINTS))))
    return rows.select("run_id", "endpoint", "missing",
                       F.size("missing").cast("bigint").alias("missing_count"),
                       (F.size("missing") == 0).alias("passed"), "gate_passed")


def city_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Per location and endpoint across runs: failure counts by kind and rate."""
    failed = F.col("status") == "failed"
    kinds = [F.count_if(F.col("error_kind") == k).alias(k) for k in ERROR_KINDS]
    agg = outcomes.groupBy("city", "endpoint").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        *kinds,
    )
    return agg.withColumn("failure_rate", F.col("failed_runs") / F.col("runs"))
