"""Small helpers for Arrow-batched work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pluvio.session import fresh_subdir

#: Rows that a Python task is handed at once. Of whole texts, Spark's default of 10,000 takes hundreds of MB in
#: every task: once in the JVM, which also doubles its buffers as they grow, and once in Python.
ROWS_AT_ONCE = 512
_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_little(df: DataFrame) -> None:
    """Hand Python tasks of the session few rows at once, unless it is set to fewer already."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_AT_ONCE)) <= ROWS_AT_ONCE:
        conf.set(_AT_ONCE, ROWS_AT_ONCE)


def map_rows(df: DataFrame, columns: dict[str, Column], schema: str,
             work: Callable[[Iterator[tuple]], Iterable[tuple]],
             rows_per_batch: int = 2048) -> DataFrame:
    """Run ``work`` over each partition: row tuples in, row tuples out.

    Only ``columns`` are read, so extra or clashing columns of ``df`` never
    reach the task. ``work`` sees one iterator per partition and may keep
    state across rows; its output is sent back in small Arrow batches.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                # Slices keep few Python copies of long texts alive at a time.
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    yield from zip(*(c.to_pylist() for c in part.columns))

        pending: list[tuple] = []
        size = 0
        for row in work(rows()):
            pending.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(pending) >= rows_per_batch or size >= 32 << 20:
                yield _batch(pending, arrow_schema)
                pending, size = [], 0
        if pending:
            yield _batch(pending, arrow_schema)

    hand_over_little(df)
    return df.select(*(c.alias(n) for n, c in columns.items())).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema)


def text_or_empty(column: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared one, and read it from there.

    Later steps then neither repeat its work nor lose it with an executor, and
    Spark knows its size when it plans joins.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(df: DataFrame, text_col: str, judge: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """The rows whose text passes, with all their columns and without a shuffle.

    ``judge`` is called once in each task and returns the test for a list of texts.
    """
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                texts = [t or "" for t in part.column(place).to_pylist()]
                yield part.filter(pa.array(passes(texts), pa.bool_()))

    hand_over_little(df)
    return df.mapInArrow(run, df.schema)
