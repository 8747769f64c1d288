"""Spark session helpers.

Jobs expect the session time zone to be UTC: all payload times are UTC and
the derived dates and hours are UTC dates and hours.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: How many tasks list the files of a table or lake. By default Spark takes one for each folder, and
#: every task costs more, in time and in what it sends back, than the few files that a folder holds.
LISTING, LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "64"


def build_session(master: str | None = None, app_name: str = "pluvio",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the weather jobs.

    AQE stays on so that joins against small dimension-like inputs (the
    location registry, one-row-per-city tables) become broadcasts only after
    their measured size is known, and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.json.enablePartialResults": "true",
        "spark.ui.enabled": "false",
        LISTING: LISTING_TASKS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC for the rest of the job, and list folders in few tasks.

    Payloads may repeat a key; like other JSON readers, the job takes its last value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set(LISTING, LISTING_TASKS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``, which the cluster
    configures on shared storage so that every executor sees it and it
    survives the loss of any one of them. When no checkpoint folder is configured, the session's warehouse folder
    (``spark.sql.warehouse.dir``, where managed tables live) is used.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
