"""Load jobs: landed payloads into the raw tables, merges and rewrites.

Jobs write under a warehouse folder (by default a fresh folder under the
cluster's shared folder). A raw table that does not exist yet is created
from the tables folder's raw table, so a job can start from the current
warehouse state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas
from pluvio.config import parse_date, parse_timestamp
from pluvio.functions import utc_date
from pluvio.operators import coverage, daily, flatten, lake, staging
from pluvio.session import ensure_utc, fresh_subdir
from pluvio.sources import tables, warehouse

MERGE_KEY = ["city_name", "dt", "ingested_at"]
#: Rows among which one task looks for copies.
ROWS_COMPARED = 250_000


def _warehouse_dir(spark: SparkSession, warehouse_dir: str | None, name: str) -> str:
    return warehouse_dir.rstrip("/") if warehouse_dir else fresh_subdir(spark, name)


def raw_table(spark: SparkSession, tables_dir: str, warehouse_dir: str, endpoint: str) -> str:
    """Path of the partitioned raw table, which starts as a copy of the tables folder's."""
    path = f"{warehouse_dir}/raw_{endpoint}"
    if not warehouse.path_exists(spark, path):
        source = (tables.raw_current if endpoint == "current" else tables.raw_forecast)(
            spark, tables_dir)
        warehouse.append_raw(source, path)
    return path


def _schema(endpoint: str):
    return schemas.RAW_CURRENT if endpoint == "current" else schemas.RAW_FORECAST


def load_landing_date(spark: SparkSession, tables_dir: str, date=None, dry_run: bool = False,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Flatten every payload landed on ``date`` into the raw tables, as :func:`load_objects`."""
    ensure_utc(spark)
    landed = lake.chosen_objects(tables.lake_objects(spark, tables_dir), parse_date(date))
    counts = load_objects(landed, _warehouse_dir(spark, warehouse_dir, "load"), dry_run).drop("landing_date")
    # Endpoints without a file that day are reported too.
    empty = spark.createDataFrame([(e, 0, 0, 0) for e in lake.ENDPOINTS], counts.schema)
    return counts.unionByName(empty).groupBy("endpoint").agg(
        *(F.sum(c).alias(c) for c in ("files", "rejected", "rows_appended")))


def load_whole_lake(spark: SparkSession, tables_dir: str, dry_run: bool = False,
                    warehouse_dir: str | None = None) -> DataFrame:
    """The backfill: every landed date at once, with counts for each, as :func:`load_objects`."""
    ensure_utc(spark)
    landed = lake.chosen_objects(tables.lake_objects(spark, tables_dir))
    return load_objects(landed, _warehouse_dir(spark, warehouse_dir, "load"), dry_run)


def load_objects(landed: DataFrame, out: str, dry_run: bool = False) -> DataFrame:
    """Flatten lake objects into the raw tables under ``out``.

    Returns one row per landing date and endpoint with files read, files refused and rows
    appended; the date is NULL for keys that hold none. Rejected files go to a quarantine table
    with their reasons. Without objects no table is written. Loading the same objects twice appends
    their rows twice, as an append-only load does; use the upsert jobs to
    replace instead.
    """
    spark = landed.sparkSession
    landed = landed.drop("year", "month", "day")
    if not dry_run:
        landed = warehouse.stage_copy(spark, landed, out)
    refused = flatten.quarantine_payloads(landed).select("object_key", "reason")
    rows = {"current": flatten.flatten_current(landed), "forecast": flatten.flatten_forecast(landed)}
    if not dry_run:
        # Parsed once: the written rows are counted by file and appended.
        refused = warehouse.stage_copy(spark, refused, out)
        rows = {endpoint: warehouse.stage_copy(spark, flat, out) for endpoint, flat in rows.items()}
    keys = ["landing_date", "endpoint"]
    if not dry_run and not landed.isEmpty():
        for endpoint, flat in rows.items():
            warehouse.append_raw(flat.drop("object_key"), f"{out}/raw_{endpoint}")
        (refused.join(landed.select("object_key", *keys), "object_key")
         .write.mode("append").parquet(f"{out}/quarantine"))
    loaded = (rows["current"].select("object_key").unionByName(rows["forecast"].select("object_key"))
              .groupBy("object_key").agg(F.count(F.lit(1)).alias("rows")))
    files = (landed.select("object_key", *keys).join(refused, "object_key", "left")
             .join(loaded, "object_key", "left"))
    return files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.count("reason").alias("rejected"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_appended"))


def merge_rows(target: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Target rows whose key is absent from the source, plus one row per source key.

    Among several source rows with one key, the smallest over the other
    columns (NULLs first) is kept.
    """
    rest = [c for c in columns if c not in MERGE_KEY]
    picked = (source.groupBy(*MERGE_KEY)
              .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("row"))
              .select(*MERGE_KEY, "row.*").select(*columns))
    kept = target.join(picked.select(*MERGE_KEY), MERGE_KEY, "left_anti")
    return kept.select(*columns).unionByName(picked)


def backfill_gaps(spark: SparkSession, tables_dir: str, start_date="2030-06-01", end_date="2030-06-28",
                  warehouse_dir: str | None = None) -> DataFrame:
    """Fill locations and dates without observations from payloads that the lake still holds.

    Both dates count. Returns one row per gap: city, obs_date, rows_added and filled. Only rows of gaps are
    appended to the raw current table, each once, so nothing is doubled and a second run in the same
    warehouse folder adds nothing.
    """
    ensure_utc(spark)
    out = _warehouse_dir(spark, warehouse_dir, "backfill")
    path = raw_table(spark, tables_dir, out, "current")
    locations = tables.locations(spark, tables_dir)
    raw = warehouse.read_raw(spark, path, schemas.RAW_CURRENT)
    gaps = warehouse.stage_copy(
        spark, coverage.missing_dates(raw, locations, parse_date(start_date), parse_date(end_date)), out)
    landed = lake.chosen_objects(tables.lake_objects(spark, tables_dir), endpoints=["current"])
    found = warehouse.stage_copy(spark, flatten.flatten_current(landed), out)
    filling = warehouse.stage_copy(spark, coverage.rows_of(found, locations, "object_key").join(
        gaps, ["city", "obs_date"], "left_semi"), out)
    warehouse.append_raw(found.join(filling, "object_key", "left_semi").drop("object_key"), path)
    added = filling.groupBy("city", "obs_date").agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return gaps.join(added, ["city", "obs_date"], "left").select(
        "city", "obs_date", rows.alias("rows_added"), (rows > 0).alias("filled"))


def _upsert(spark: SparkSession, tables_dir: str, endpoint: str, date, warehouse_dir):
    ensure_utc(spark)
    out = _warehouse_dir(spark, warehouse_dir, f"upsert_{endpoint}")
    schema = _schema(endpoint)
    columns = schema.fieldNames()
    path = raw_table(spark, tables_dir, out, endpoint)
    landed = lake.chosen_objects(tables.lake_objects(spark, tables_dir), parse_date(date))
    flat = (flatten.flatten_current if endpoint == "current" else flatten.flatten_forecast)(landed)
    source = warehouse.stage_copy(spark, flat.drop("object_key"), out)
    if endpoint == "current":
        refused = flatten.quarantine_payloads(landed.where(F.col("endpoint") == "current"))
        refused.write.mode("append").parquet(f"{out}/quarantine")
    # Only the days holding merged keys are read and rewritten.
    touched = warehouse.read_days(spark, path, schema, warehouse.days_of(source))
    merged = warehouse.stage_copy(spark, merge_rows(touched, source, columns), out)
    warehouse.overwrite_days(merged, path)
    return warehouse.read_raw(spark, path, schema)


def upsert_current_rows(spark: SparkSession, tables_dir: str, date=None,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Merge one landing date's current rows into the raw current table."""
    return _upsert(spark, tables_dir, "current", date, warehouse_dir)


def upsert_forecast_rows(spark: SparkSession, tables_dir: str, date=None,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Merge one landing date's forecast intervals into the raw forecast table."""
    return _upsert(spark, tables_dir, "forecast", date, warehouse_dir)


def without_copies(rows: DataFrame) -> DataFrame:
    """The distinct raw rows. Copies agree in the merge key; more rows make more tasks, not larger ones."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_COMPARED)
    return rows.repartition(tasks, *MERGE_KEY).distinct()


def _dedupe(spark: SparkSession, tables_dir: str, endpoint: str, warehouse_dir):
    out = _warehouse_dir(spark, warehouse_dir, f"dedupe_{endpoint}")
    schema = _schema(endpoint)
    path = raw_table(spark, tables_dir, out, endpoint)
    distinct = without_copies(warehouse.read_raw(spark, path, schema))
    warehouse.overwrite_days(warehouse.stage_copy(spark, distinct, out), path)
    return warehouse.read_raw(spark, path, schema)


def dedupe_raw_current(spark: SparkSession, tables_dir: str,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Rewrite the raw current table without whole-row reload copies."""
    return _dedupe(spark, tables_dir, "current", warehouse_dir)


def dedupe_raw_forecast(spark: SparkSession, tables_dir: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Rewrite the raw forecast table without whole-row reload copies."""
    return _dedupe(spark, tables_dir, "forecast", warehouse_dir)


def _daily_for(raw: DataFrame) -> DataFrame:
    return daily.city_weather_daily(staging.stg_current(raw))


def _daily_table(spark: SparkSession, out: str, raw_path: str) -> str:
    """Path of the daily summary by weather date, computed from the whole raw table if there is none yet."""
    path = f"{out}/city_weather_daily"
    if not warehouse.path_exists(spark, path):
        start = _daily_for(warehouse.read_raw(spark, raw_path, schemas.RAW_CURRENT))
        start.write.partitionBy("weather_date").parquet(path)
    return path


def _refresh_days(spark: SparkSession, out: str, raw: DataFrame, daily_path: str) -> None:
    """Recompute the daily summary for the days of ``raw``, which holds all their rows."""
    refreshed = warehouse.stage_copy(spark, _daily_for(raw), out)
    (refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("weather_date").parquet(daily_path))


def daily_incremental_refresh(spark: SparkSession, tables_dir: str, date=None,
                              warehouse_dir: str | None = None) -> DataFrame:
    """Append one landing date's current rows and refresh only the touched days.

    The daily table is partitioned by weather date; the appended rows name
    the days to recompute, those days are recomputed from the raw table's
    matching partitions, and only their partitions are overwritten.
    """
    ensure_utc(spark)
    out = _warehouse_dir(spark, warehouse_dir, "daily_refresh")
    raw_path = raw_table(spark, tables_dir, out, "current")
    daily_path = _daily_table(spark, out, raw_path)
    landed = lake.chosen_objects(tables.lake_objects(spark, tables_dir), parse_date(date))
    new_rows = warehouse.stage_copy(
        spark, flatten.flatten_current(landed).drop("object_key"), out)
    warehouse.append_raw(new_rows, raw_path)
    raw = warehouse.read_days(spark, raw_path, schemas.RAW_CURRENT, warehouse.days_of(new_rows))
    _refresh_days(spark, out, raw, daily_path)
    table = spark.read.parquet(daily_path)
    return daily.order_daily(table.select(*daily.DAILY_COLUMNS))


def withdraw_ingestion(spark: SparkSession, tables_dir: str, from_time="2030-06-20 00:00:00",
                       to_time="2030-06-20 12:00:00", warehouse_dir: str | None = None) -> DataFrame:
    """Take what was ingested from ``from_time`` until before ``to_time`` out of both raw tables.

    Returns one row per table and event date that lost rows: table_name, event_date, rows_removed and
    rows_left. The daily summary is recomputed for those dates. The withdrawn rows are kept under
    ``withdrawn`` in the warehouse folder, by time span and table; appending them again undoes the job. They and
    the summary are written before the raw tables change, so a job that failed half-way can simply be run again.
    """
    ensure_utc(spark)
    out = _warehouse_dir(spark, warehouse_dir, "withdraw")
    start, end = parse_timestamp(from_time), parse_timestamp(to_time)
    daily_path = _daily_table(spark, out, raw_table(spark, tables_dir, out, "current"))
    apart = f"{out}/withdrawn/{start:%Y%m%dT%H%M%S.%f}-{end:%Y%m%dT%H%M%S.%f}"
    bad = (F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end))
    reports = []
    for endpoint in lake.ENDPOINTS:
        path, schema = raw_table(spark, tables_dir, out, endpoint), _schema(endpoint)
        days = warehouse.days_of(warehouse.read_raw(spark, path, schema).where(bad))
        rows = warehouse.stage_copy(spark, warehouse.read_days(spark, path, schema, days), out)
        report = rows.groupBy(F.lit(f"raw_{endpoint}").alias("table_name"), utc_date(F.col("dt_utc")).alias("event_date")
                              ).agg(F.count_if(bad).alias("rows_removed"), F.count_if(~bad).alias("rows_left"))
        reports.append(report)
        if not days:
            continue
        emptied = [r.event_date for r in report.where("rows_left = 0").collect()]  # days, never rows
        warehouse.overwrite_days(rows.where(bad), f"{apart}/raw_{endpoint}")
        if endpoint == "current":
            _refresh_days(spark, out, rows.where(~bad), daily_path)
            for day in emptied:
                warehouse.clear_partition(spark, daily_path, weather_date=day)
        warehouse.overwrite_days(rows.where(~bad), path)
        for day in emptied:
            warehouse.clear_partition(spark, path, **{warehouse.PARTITION: day})
    return reports[0].unionByName(reports[1])
