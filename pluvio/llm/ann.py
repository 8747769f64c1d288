"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is linked to its nearest neighbours, and this graph is cut
into equal parts with few links between them. A small network learns
which part a vector belongs to. It files every vector under its likeliest
part, and sends a query to the parts where its neighbours probably are;
there they are ranked by their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows
from pluvio.llm.vectors import best, pack, unpack, usable

#: Vectors of a part that are searched together, on average; larger parts take several slots.
SLOT_ROWS = 6144


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Each vector's nearest others by inner product, a block of rows at a time."""
    count = min(neighbours, len(vectors) - 1)
    found = []
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, max(count - 1, 0), axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12,
                   slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of about equal size that keep neighbours together.

    Starts from equal slabs along random directions, then moves vectors to the
    part of most of their neighbours, strongest wish first, while it has room.
    """
    random = np.random.default_rng(3)
    label = np.zeros(len(vectors), np.int64)
    pieces = [np.arange(len(vectors))]
    while len(pieces) < parts:
        largest = pieces.pop(max(range(len(pieces)), key=lambda i: len(pieces[i])))
        own = vectors[largest] - vectors[largest].mean(axis=0)
        direction = random.normal(size=own.shape[1])
        for _ in range(8):  # towards the direction of the largest spread
            direction = own.T @ (own @ direction)
            direction /= np.linalg.norm(direction) + 1e-12
        order = np.argsort(own @ direction, kind="stable")
        pieces += [largest[order[:len(order) // 2]], largest[order[len(order) // 2:]]]
    for i, piece in enumerate(pieces):
        label[piece] = i
    room = int(slack * len(vectors) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in graph.T:
            np.add.at(votes, (np.arange(len(vectors)), label[column]), 1)
            np.add.at(votes, (column, label), 1)  # links count from both ends
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), label]
        sizes = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())].tolist():
            if sizes[wish[i]] < room:
                sizes[label[i]] -= 1
                sizes[wish[i]] += 1
                label[i] = wish[i]
    return label


class Router:
    """A network with one hidden layer that tells which parts hold a vector's neighbours."""

    def __init__(self, vectors: np.ndarray, parts: int = 16, neighbours: int = 20,
                 hidden: int = 128, epochs: int = 20):
        random = np.random.default_rng(5)
        self.parts = max(1, min(parts, len(vectors)))
        graph = neighbour_graph(vectors, neighbours)
        label = balanced_parts(vectors, graph, self.parts)
        # The target: where the vector itself and its neighbours are.
        target = np.zeros((len(vectors), self.parts))
        for column in [np.arange(len(vectors)), *graph.T]:
            np.add.at(target, (np.arange(len(vectors)), label[column]), 1)
        target /= target.sum(axis=1, keepdims=True)
        self.scale = 1 / (np.sqrt((vectors ** 2).mean()) + 1e-12)
        self.weights = [random.normal(0, vectors.shape[1] ** -0.5, (vectors.shape[1], hidden)),
                        np.zeros(hidden), random.normal(0, hidden ** -0.5, (hidden, self.parts)),
                        np.zeros(self.parts)]
        first, second, step = ([np.zeros_like(w) for w in self.weights],
                               [np.zeros_like(w) for w in self.weights], 0)
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(vectors)), -(-len(vectors) // 128)):
                step += 1
                inputs = vectors[rows] * self.scale
                inner = np.maximum(inputs @ self.weights[0] + self.weights[1], 0)
                wrong = (_softmax(inner @ self.weights[2] + self.weights[3]) - target[rows]) / len(rows)
                back = wrong @ self.weights[2].T * (inner > 0)
                for i, gradient in enumerate((inputs.T @ back, back.sum(axis=0),
                                              inner.T @ wrong, wrong.sum(axis=0))):
                    first[i] = 0.9 * first[i] + 0.1 * gradient
                    second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
                    self.weights[i] -= (0.002 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                                        * first[i] / (np.sqrt(second[i]) + 1e-8))

    def route(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest parts of each vector, likeliest first."""
        inner = np.maximum(vectors * self.scale @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")[:, :count]


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def search_near(vectors: DataFrame, is_query: Column, k: int = 20, parts: int = 16, probes: int = 12,
                sample_rows: int = 8192, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """For each query row, its ``k`` nearest other rows by inner product, as found.

    Returns query_id, rank (from 1), vec_id and score (in double precision); ties go to
    the smaller vec_id. Rows without an id and vectors that are null, empty, zero or
    hold null or non-finite components take no part. The router learns from
    about ``sample_rows`` vectors; every vector is indexed. ``probes`` of the
    ``parts`` are searched for each query: more find more. Where these hold fewer than
    ``k`` other vectors, further parts are searched.

    Rows that share an id are searched and found each, but never by one another, and their results
    share one ranking. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    every = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    total = every.count()
    share = F.pmod(F.xxhash64("id", F.lit(29)), F.lit(1_000_000)) / 1_000_000
    sample = every.where(share < sample_rows / max(total, 1)).orderBy("id").select("vector").collect()
    if not sample:  # so few vectors that none was chosen
        sample = every.limit(1).select("vector").collect() or [([1.0],)]
    router = every.sparkSession.sparkContext.broadcast(
        Router(np.array([row[0] for row in sample]), parts))

    def likeliest(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(rows, 1024):
            yield from router.value.route(np.array([v for v, in some]), 1).tolist()

    sizes = np.zeros(router.value.parts, np.int64)
    for part, size in (map_rows(every, {"vector": F.col("vector")}, "part int", likeliest)
                       .groupBy("part").count().collect()):
        sizes[part] = size

    def assign(count: int, least: int):
        def run(rows: Iterator[tuple]) -> Iterable[tuple]:
            for some in batched(rows, 1024):
                routes = router.value.route(np.array([v for _, v in some]), len(sizes))
                # Further parts as long as those before hold no more than ``least`` vectors.
                held = np.cumsum(sizes[routes], axis=1) - sizes[routes]
                needed = np.maximum((held <= least).sum(axis=1), count)
                for (own_id, vector), found, visited in zip(some, routes.tolist(), needed.tolist()):
                    for part in found[:visited]:
                        yield part, own_id, vector
        return run

    def filed(rows: DataFrame, count: int, least: int, slots: list[int], size: int, name: str) -> DataFrame:
        """Blocks of the rows of each part and slot."""
        def run(found: Iterator[tuple]) -> Iterable[tuple]:
            for (part, slot), own in groupby(found, key=lambda row: row[:2]):
                for some in batched(own, size):
                    yield part, slot, pack([r[2] for r in some], [r[3] for r in some])

        columns = {"id": F.col("id"), "vector": F.col("vector")}
        routed = map_rows(rows, columns, "part int, id bigint, vector array<double>",
                          assign(count, least))
        slot = F.pmod(F.xxhash64("id", F.lit(31)), _of_part(slots)).cast("int")
        return map_rows(routed.withColumn("slot", slot).repartition("part", "slot")
                        .sortWithinPartitions("part", "slot"),
                        {"part": F.col("part"), "slot": F.col("slot"), **columns},
                        f"part int, slot int, {name} binary", run, 4)

    queries = every.join(vectors.where(is_query).select(F.col(id_col).alias("id")).distinct(),
                         "id", "left_semi")
    # No task files or searches more than a slot at once, however many rows a part has. Any part may
    # be asked by all queries, so their slots follow the whole table; each of their blocks
    # then visits every slot of its part.
    slots = [max(1, -(-size // SLOT_ROWS)) for size in sizes.tolist()]
    data = filed(every, 1, -1, slots, 8192, "data")
    # A query's own vector is among those it meets, so k + 1 are enough.
    asked = filed(queries, probes, k, [max(1, -(-total // SLOT_ROWS))] * len(slots), 512, "queries")
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), _of_part(slots) - 1)))
    visits = data.join(asked, ["part", "slot"])

    def rank(rows: Iterator[tuple]) -> Iterable[tuple]:
        for data, asked in rows:
            ids, matrix = unpack(data)
            by_id = np.argsort(ids)  # so that a stable sort gives ties to smaller ids
            ids, matrix = ids[by_id], matrix[by_id]
            for query_id, query in zip(*unpack(asked)):
                scores = matrix @ query
                scores[ids == query_id] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                slack = 1e-9 * (1 + abs(least)) if least > -np.inf else 0
                near = np.flatnonzero((scores >= least - slack) & (scores > -np.inf))
                # Row by row, equal vectors get equal scores.
                exact = (matrix[near] * query).sum(axis=1)
                for i in np.argsort(-exact, kind="stable")[:k].tolist():
                    yield int(query_id), int(ids[near[i]]), float(exact[i])

    found = map_rows(visits, {"data": F.col("data"), "queries": F.col("queries")},
                     "query_id bigint, vec_id bigint, score double", rank)
    return best(found, k, "double")


def _of_part(values: list[int]) -> Column:
    """The value that belongs to a row's part."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("part") + 1)
