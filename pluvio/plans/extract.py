"""Jobs over fetched API responses: validation, stamping and run accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from pluvio.operators import extraction, locations, validation
from pluvio.session import ensure_utc
from pluvio.sources import tables


def resolve_locations(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    return locations.resolve_locations(tables.locations(spark, tables_dir), city)


def validate_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_current(tables.api_responses(spark, tables_dir))


def validate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_forecast(tables.api_responses(spark, tables_dir))


def stamp_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return extraction.stamp_payloads(tables.api_responses(spark, tables_dir),
                                     tables.locations(spark, tables_dir))


def storage_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return extraction.storage_keys(tables.api_responses(spark, tables_dir))


def extraction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return extraction.extraction_outcomes(tables.api_responses(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    outcomes = extraction.combine_endpoints(
        extraction.endpoint_outcomes(tables.api_responses(spark, tables_dir)))
    return extraction.run_summary(outcomes)


def coverage_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    outcomes = extraction.endpoint_outcomes(tables.api_responses(spark, tables_dir))
    return extraction.coverage_gate(outcomes, tables.locations(spark, tables_dir))


def city_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    outcomes = extraction.endpoint_outcomes(tables.api_responses(spark, tables_dir))
    return extraction.city_failure_rates(outcomes)



