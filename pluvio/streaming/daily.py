"""The daily summary maintained from a stream of raw current rows.

Every batch is appended to a raw log partitioned by day; the days the batch
touched are then recomputed from their full log partitions and replace the
same days of the daily table. Rows arriving late for an old day simply
touch that day again, so nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas
from pluvio.functions import utc_date
from pluvio.operators import daily, staging
from pluvio.sources import warehouse
from pluvio.streaming.common import run_until_caught_up, write_batch


def _refresh_batch(spark: SparkSession, log: str, table: str, work: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(warehouse.PARTITION, utc_date(F.col("dt_utc")))
        write_batch(rows, log, batch_id, [warehouse.PARTITION])
        raw = warehouse.read_days(spark, log, schemas.RAW_CURRENT, warehouse.days_of(batch))
        refreshed = warehouse.stage_copy(
            spark, daily.city_weather_daily(staging.stg_current(raw)), work)
        (refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("weather_date").parquet(table))

    return process


def maintain_daily(spark: SparkSession, raw_rows: DataFrame, table: str, checkpoint_dir: str,
                   work_dir: str) -> None:
    """Fold every available row of the ``raw_rows`` stream into the daily table."""
    writer = raw_rows.writeStream.foreachBatch(
        _refresh_batch(spark, f"{work_dir}/raw_log", table, work_dir))
    run_until_caught_up(writer, checkpoint_dir)


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    return daily.order_daily(spark.read.parquet(table).select(*daily.DAILY_COLUMNS))
