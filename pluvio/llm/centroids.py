"""Cluster vectors around centroids in exact integer arithmetic.

Each vector keeps its inner product with every centroid. When centroids move, only the
components that changed are multiplied and added to the stored products, and each
vector's nearest centroid follows from them. Products, sums and means are whole numbers, so the
result doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, stored
from pluvio.llm.vectors import usable

#: Larger whole components could make a double's sum of products inexact.
LARGEST = 1 << 22


def _whole(vectors: Iterable, scale: int) -> np.ndarray:
    """Scaled components rounded down, in the smallest type that holds them."""
    values = np.floor(np.array(vectors, np.float64) * scale)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"A component times {scale} is beyond {LARGEST:,}, too large to cluster exactly.")
    return _small(values.astype(np.int64))


def _small(values: np.ndarray) -> np.ndarray:
    lowest = min(values.min(initial=0), -1 - values.max(initial=0))
    return values.astype(np.min_scalar_type(lowest))


class Centroids:
    """Centroids, and how they differ from those of the round before."""

    def __init__(self, now: np.ndarray, before: np.ndarray):
        self.now = now
        self._lengths = (now * now).sum(axis=1)
        self._moved = [(np.flatnonzero(step), step[step != 0].astype(np.float64)) for step in now - before]

    def update(self, x: np.ndarray, products: np.ndarray) -> np.ndarray:
        """The products after the move, from those before it."""
        products = products.astype(np.int64)
        for number, (changed, by) in enumerate(self._moved):
            if len(changed):
                products[:, number] += (x[:, changed].astype(np.float64) @ by).astype(np.int64)
        return products

    def nearest(self, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid, and its squared distance less the vector's own squared length."""
        apart = self._lengths - 2 * products
        cluster = apart.argmin(axis=1)
        return cluster, apart[np.arange(len(apart)), cluster]


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int, dims: int) -> np.ndarray:
    """The ``k`` vectors whose id and seed have the smallest hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(drawn, "vector").limit(k).collect()
    return _whole([r.vector for r in rows], scale).astype(np.int64).reshape(-1, dims)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
                    block_rows: int = 8192) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` of moving them.

    Components are multiplied by ``scale`` and rounded down. In each round every centroid moves to the
    mean of its vectors, rounded down; one without vectors stays. Returns vec_id, cluster,
    distance (squared), cluster_inertia and inertia (distances summed over the cluster and over
    all), and centroid_sha256 (of the centroid's components as decimals joined by commas).

    Vectors that are null, hold null or non-finite components, or have other than ``dims`` components take
    no part, nor do rows without an id. Repeated rows each count. Ties go to the smaller cluster. With fewer
    than ``k`` vectors there are as many centroids; an empty table gives no rows. A component too large
    for exact arithmetic raises an error. Other columns are not read.
    """
    vectors = usable(vectors, id_col, vector_col).where(F.size("vector") == dims)
    now = first_centroids(vectors, k, seed, scale, dims)
    before = np.zeros_like(now)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, block_rows):
            ids, found = zip(*some)
            yield np.array(ids, np.int64), _whole(found, scale), np.zeros((len(ids), len(now)), np.int8)

    def reread(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (pickle.loads(block) for block, in rows)

    source, columns = read, {"id": F.col("id"), "vector": F.col("vector")}
    for turn in range(rounds):
        state = stored(map_rows(vectors, columns, "block binary, sums array<bigint>",
                                _round(source, Centroids(now, before)), 4), f"products-{turn}")
        before, now = now, _means(state, now)
        vectors, source, columns = state.where("block IS NOT NULL"), reread, {"block": F.col("block")}

    last = Centroids(now, before)

    def finish(rows: Iterator[tuple], source=source) -> Iterable[tuple]:
        for ids, x, products in source(rows):
            cluster, apart = last.nearest(last.update(x, products))
            lengths = np.square(x, dtype=np.int64).sum(axis=1)
            yield from zip(ids.tolist(), cluster.tolist(), (apart + lengths).tolist())

    told = stored(map_rows(vectors, columns, "vec_id bigint, cluster int, distance bigint", finish), "clusters")
    sums = {r.cluster: int(r.sum) for r in told.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum")).collect()}
    # One row for each of the k clusters.
    summary = told.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, now[c].tolist())).encode()).hexdigest())
         for c, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return told.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])


def _round(source, centroids: Centroids):
    """Update the products of each block; a last row has the sums of the task's vectors by cluster."""
    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        k, dims = centroids.now.shape
        sums = np.zeros((k, dims + 1), np.int64)
        for ids, x, products in source(rows):
            products = centroids.update(x, products)
            cluster, _ = centroids.nearest(products)
            for number in np.unique(cluster).tolist():
                own = x[cluster == number]
                sums[number, :dims] += own.sum(axis=0, dtype=np.int64)
                sums[number, dims] += len(own)
            yield pickle.dumps((ids, x, _small(products)), protocol=5), None
        yield None, sums.ravel().tolist()

    return run


def _means(state: DataFrame, now: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster, from the sums of all tasks."""
    found = (state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "part"))
             .groupBy("place").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("sum")).collect())
    k, dims = now.shape
    sums = np.zeros(k * (dims + 1), object)
    for r in found:
        sums[r.place] = int(r.sum)
    sums = sums.reshape(k, dims + 1)
    return np.array([[s // count for s in of] if count else old
                     for *of, count, old in zip(*sums.T, now)], np.int64).reshape(k, dims)
