"""Extraction outcomes maintained from a stream of fetched responses.

Each batch of responses is logged, partitioned by run; the runs it touched
are recomputed from their log partitions (identical captures collapse
there, within or across batches) and replace the same runs of the outcome
table. Payloads of newly successful endpoints are landed once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas
from pluvio.operators import extraction
from pluvio.sources import files, warehouse
from pluvio.sources import lake as lake_io
from pluvio.streaming.common import BATCH, run_until_caught_up, write_batch


def _outcome_batch(spark: SparkSession, locations: DataFrame, work: str, table: str,
                   lake_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        log = f"{work}/responses"
        write_batch(batch, log, batch_id, ["run_id"])
        # One id for each run; naming them keeps other runs' folders closed.
        runs = [r[0] for r in batch.select("run_id").distinct().collect()]
        responses = (spark.read.schema(schemas.API_RESPONSES).parquet(log)
                     .where(F.col("run_id").isin(runs)).select(*schemas.API_RESPONSES.fieldNames()))
        endpoints = warehouse.stage_copy(spark, extraction.endpoint_outcomes(responses), work)
        per_city = extraction.combine_endpoints(endpoints).drop("started_at")
        (per_city.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(table))
        landed_log = f"{work}/landed_keys"
        fresh = endpoints.where(F.col("status") == "success")
        if warehouse.path_exists(spark, landed_log):
            done = spark.read.parquet(landed_log).where(F.col(BATCH) != batch_id)
            fresh = fresh.join(done.select("storage_key"), "storage_key", "left_anti")
        stamped = extraction.stamp_payloads(responses, locations)
        landed = stamped.join(
            fresh.select("run_id", "city", "endpoint", F.col("success_at").alias("fetched_at"),
                         "storage_key"), extraction.RESPONSE_KEY)
        landed = warehouse.stage_copy(spark, landed, work)
        parts = [F.regexp_extract(F.col("storage_key"), rf"/{p}=([^/]*)/", 1).alias(p)
                 for p in lake_io.PARTS]
        records = landed.select(F.col("storage_key").alias("object_key"), "endpoint",
                                F.col("payload").alias("body"), *parts,
                                F.lit(batch_id).alias(BATCH))
        lake_io.write_jsonl(lake_io.jsonl_records(records, BATCH, one_line=True), lake_dir, writer=BATCH)
        write_batch(landed.select("storage_key"), landed_log, batch_id, [])

    return process


def maintain_outcomes(spark: SparkSession, responses: DataFrame, locations: DataFrame,
                      table: str, checkpoint_dir: str, work_dir: str, lake_dir: str) -> None:
    """Fold every available response of the stream into the outcome table."""
    files.register_lines(responses.sparkSession)
    writer = responses.writeStream.foreachBatch(
        _outcome_batch(spark, locations, work_dir, table, lake_dir))
    run_until_caught_up(writer, checkpoint_dir)


def read_outcomes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        "run_id", "city", "status", "keys", "error_kind", "error")
