"""Warehouse tables written by the jobs: raw tables, marts and side outputs.

Raw tables are Parquet datasets partitioned by the UTC day of ``dt_utc``
(``dt_date``) and clustered by city within each day, so date-bounded reads
prune whole folders and city filters skip row groups. Rewrites replace only
the day partitions they produce (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pluvio.functions import utc_date

PARTITION = "dt_date"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _clustered(rows: DataFrame) -> DataFrame:
    """Rows with the day partition column, balanced across tasks and clustered.

    The rebalance hint lets AQE split a day (or a hot city within it) over
    several writers instead of funnelling it through one task.
    """
    dated = rows.withColumn(PARTITION, utc_date(F.col("dt_utc")))
    return dated.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, "city_name")


def append_raw(rows: DataFrame, path: str) -> None:
    """Append rows to a raw table, creating it on first write."""
    _clustered(rows).write.mode("append").partitionBy(PARTITION).parquet(path)


def overwrite_days(rows: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``rows``."""
    (_clustered(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def clear_partition(spark: SparkSession, path: str, **partition: object) -> None:
    """Replace one partition, named by its columns in order, by no rows. An overwrite by rows can't do that."""
    schema = spark.read.parquet(path).drop(*partition).schema
    folder = "/".join(f"{column}={value}" for column, value in partition.items())
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_raw(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a raw table written here, conformed to its declared columns."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def days_of(rows: DataFrame) -> list[dt.date | None]:
    """The distinct UTC days of raw rows: one small value for each day, never a row."""
    return [r[0] for r in rows.select(utc_date(F.col("dt_utc"))).distinct().collect()]


def read_days(spark: SparkSession, path: str, schema: StructType,
              days: list[dt.date | None]) -> DataFrame:
    """The rows of some days of a raw table; other days' folders are not opened."""
    day = F.col(PARTITION)
    wanted = day.isin([d for d in days if d is not None])
    if None in days:
        wanted |= day.isNull()
    rows = spark.read.parquet(path).where(wanted)
    return rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def stage_copy(spark: SparkSession, rows: DataFrame, work_dir: str) -> DataFrame:
    """Write rows to a fresh folder under ``work_dir`` and read them back.

    Used before overwriting partitions that the rows were computed from:
    the written copy cuts the lineage, so the overwrite never reads the
    files it is replacing.
    """
    path = f"{work_dir}/staging-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
