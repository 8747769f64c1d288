"""Exact search for the highest inner products with metric trees.

One more component makes all vectors of a tree equally long; then the highest inner
product is the smallest distance, and the triangle inequality holds. A tree
is made of pages. Each page has a centre and a covering radius, and knows
its distance to its parent's centre. The search takes the nearest page
first and skips pages and vectors that the stored distances rule out,
without computing their own.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import map_rows, stored
from pluvio.llm.vectors import best, blocks, unpack, usable

#: Trees are spread over so many keys, each of which meets every block of queries.
SPREAD = 64


class MetricTree:
    """A tree of pages over some vectors with whole-number components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 128, fan_out: int = 8):
        self.ids, self.vectors, self.page, self.fan_out = ids, vectors, page, fan_out
        squares = (vectors ** 2).sum(axis=1)
        self.longest = float(squares.max())
        points = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        #: Inner nodes: centres, radii, parent distances and numbers of their children;
        #: leaves: the rows they hold and the distance of each to the centre.
        self.nodes: list[tuple] = []
        centre = points.mean(axis=0)
        self.root = (centre, self._build(points, np.arange(len(ids)), centre))

    def _build(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> int:
        if len(rows) <= self.page:
            self.nodes.append((rows, np.linalg.norm(points[rows] - centre, axis=1)))
            return len(self.nodes) - 1
        parts = [rows]
        while len(parts) < self.fan_out and len(parts[0]) > self.page:
            # Halve the largest part between two distant points; equal points split evenly.
            own = points[parts[0]]
            one = own[np.linalg.norm(own - own[0], axis=1).argmax()]
            far = np.linalg.norm(own - one, axis=1)
            lean = far - np.linalg.norm(own - own[far.argmax()], axis=1)
            order = np.argsort(lean, kind="stable")
            half = len(order) // 2
            parts = sorted([*parts[1:], parts[0][order[:half]], parts[0][order[half:]]],
                           key=len, reverse=True)
        centres = np.stack([points[p].mean(axis=0) for p in parts])
        radii = np.array([np.linalg.norm(points[p] - c, axis=1).max() for p, c in zip(parts, centres)])
        children = [self._build(points, p, c) for p, c in zip(parts, centres)]
        self.nodes.append((centres, radii, np.linalg.norm(centres - centre, axis=1), children))
        return len(self.nodes) - 1

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), without the query's own row."""
        point = np.append(query, 0.0)
        square = float(query @ query)
        exact = float(np.abs(query).max()) * self.longest ** 0.5 * len(query) < 2 ** 53
        found: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        limit = np.inf
        centre, root = self.root
        start = float(np.linalg.norm(point - centre))
        waiting = [(0.0, root, start)]
        while waiting:
            nearest, node, distance = heapq.heappop(waiting)
            if nearest > limit:
                break
            if len(self.nodes[node]) == 4:
                centres, radii, to_parent, children = self.nodes[node]
                near = np.flatnonzero(np.abs(distance - to_parent) - radii <= limit)
                own = np.linalg.norm(centres[near] - point, axis=1)
                for i, away in zip(near.tolist(), own.tolist()):
                    if away - radii[i] <= limit:
                        heapq.heappush(waiting, (max(0.0, away - radii[i]), children[i], away))
                continue
            rows, to_centre = self.nodes[node]
            rows = rows[np.abs(distance - to_centre) <= limit]
            rows = rows[self.ids[rows] != query_id]
            scores = (self.vectors[rows] @ query if exact
                      else self.vectors[rows].astype(np.int64) @ query.astype(np.int64))
            if len(found) == k:
                worth = scores >= found[0][0]
                rows, scores = rows[worth], scores[worth]
            for score, own_id in zip(scores.tolist(), self.ids[rows].tolist()):
                entry = (int(score), -own_id)
                if len(found) < k:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
            if len(found) == k:
                # A little slack keeps ties in spite of rounding.
                limit = max(0.0, square + self.longest - 2 * found[0][0]) ** 0.5 * (1 + 1e-9) + 1e-6
        return [(score, -own_id) for score, own_id in found]


def search_exact(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 tree_rows: int = 8192) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components x become floor(scale * x), so scores are whole numbers. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Rows
    without an id and vectors that are null, empty or hold null or non-finite
    components take no part. All vectors must have the same length. Trees are
    built where the rows are read; blocks of queries then visit every tree.

    Rows that share an id are searched and found each, but never by one another, and their results
    share one ranking. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    whole = usable(vectors, id_col, vector_col).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))

    def grow(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (block,) in rows:
            tree = MetricTree(*unpack(block))
            yield int(tree.ids[0]), pickle.dumps(tree, protocol=5)

    trees = stored(map_rows(blocks(whole, tree_rows), {"block": F.col("block")},
                            "first bigint, tree binary", grow, 4), "trees")
    queries = blocks(whole.join(vectors.where(is_query).select(F.col(id_col).alias("id")).distinct(),
                                "id", "left_semi"), 256)
    queries = queries.select("block", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slot"))
    # Blocks are far larger than Spark estimates, so it must not gather them on the driver to broadcast them.
    visits = trees.withColumn("slot", F.pmod(F.xxhash64("first"), F.lit(SPREAD)).cast("int")).join(
        queries.hint("merge"), "slot")

    def visit(rows: Iterator[tuple]) -> Iterable[tuple]:
        for tree, block in rows:
            tree = pickle.loads(tree)
            for query_id, query in zip(*unpack(block)):
                for score, own_id in tree.search(int(query_id), query, k):
                    yield int(query_id), own_id, score

    found = map_rows(visits, {"tree": F.col("tree"), "block": F.col("block")},
                     "query_id bigint, vec_id bigint, score bigint", visit)
    return best(found, k, "bigint")
