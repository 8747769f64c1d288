"""Warehouse tables stored as Parquet under one tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``locations``, ``api_responses``, ``lake_objects``, ``raw_current`` and
``raw_forecast``. Readers project to the declared schema so that column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pluvio import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to a declared schema."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "locations"), schemas.LOCATIONS)


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "api_responses"), schemas.API_RESPONSES)


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's object inventory: one row per stored object, key and text."""
    return read_table(spark, table_path(tables_dir, "lake_objects"), schemas.LAKE_OBJECTS)


def raw_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "raw_current"), schemas.RAW_CURRENT)


def raw_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "raw_forecast"), schemas.RAW_FORECAST)
