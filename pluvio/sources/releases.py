"""Releases of tables: each is written whole beside the earlier ones, then readers are switched to it.

A release of a table is a Parquet folder that never changes. The switch is one new empty file
whose name says which release readers take from then on. Until it exists they keep the earlier one, so
neither a running write nor a failed one is ever seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_release(table: DataFrame, root: str, name: str) -> str:
    """Write a new release of the table ``name`` under ``root``, unseen by readers. Returns its id."""
    release = uuid.uuid4().hex
    table.write.parquet(f"{root}/{name}/releases/{release}")
    return release


def read_release(spark: SparkSession, root: str, name: str, release: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}/releases/{release}")


def _switches(spark: SparkSession, root: str, name: str) -> tuple:
    """The file system, the folder of a table's switches, and their names in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/switches")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
    return files, folder, found


def switch_to(spark: SparkSession, root: str, name: str, release: str) -> None:
    """Let readers of the table take ``release`` from now on."""
    files, folder, found = _switches(spark, root, name)
    number = int(found[-1].split("-")[0]) + 1 if found else 0
    switch = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012}-{release}")
    files.create(switch, False).close()


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as last published; an error if it never was."""
    *_, found = _switches(spark, root, name)
    if not found:
        raise FileNotFoundError(f"No release of {name} is published under {root}.")
    return read_release(spark, root, name, found[-1].split("-")[1])
