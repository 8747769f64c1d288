"""Vectors in blocks: many rows of a table as one matrix inside a task."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have an id and only finite components, at least one."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")),
                                                     F.lit(False)))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id IS NOT NULL AND size(vector) > 0").where(finite))


def pack(ids: Iterable[int], vectors: Iterable) -> bytes:
    return pickle.dumps((np.array(ids, np.int64), np.array(vectors, np.float64)), protocol=5)


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    return pickle.loads(block)


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The vectors as matrices of up to ``rows`` rows, one column ``block``."""
    def run(found: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(found, rows):
            yield (pack(*zip(*some)),)

    return map_rows(vectors, {"id": F.col("id"), "vector": F.col("vector")}, "block binary", run, 4)


def best(found: DataFrame, k: int, score_type: str) -> DataFrame:
    """Each query's ``k`` highest scores, ties to the smaller vec_id, with ranks from 1."""
    order: list[Column] = [F.desc("score"), F.col("vec_id")]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast(score_type)))
