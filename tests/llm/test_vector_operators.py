"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import ann, metric_search

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(8)
    found = random.normal(size=(1500, 8)).astype(np.float32)
    found[100:300] = found[100]  # many equal vectors
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9000, None, None), (9050, [1.0, None] + [0.0] * 6, None), (9100, [float("nan")] * 8, None),
           (9150, [float("inf")] * 8, None)]
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_exact_search_equals_brute_force(table, vectors):
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    got = metric_search.search_exact(table, F.col("vec_id") % 50 == 0, k=5, tree_rows=400).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    for query in range(0, 1500, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        assert [found[query, n + 1] for n in range(5)] == [(i, scores[i]) for i in order]
    assert len(got) == 5 * 30


def test_exact_search_gathers_no_vectors_on_the_driver(table):
    found = metric_search.search_exact(table, F.col("vec_id") % 50 == 0, tree_rows=400)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [slot" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_near_search_finds_most(table, vectors):
    rows = ann.search_near(table, F.col("vec_id") % 20 == 0, k=10).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = []
    for query in range(0, 1500, 20):
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [n for n, _, _ in found] == list(range(1, 11))
        assert np.allclose([s for _, _, s in found], [exact[query, i] for _, i, _ in found])
        least = np.sort(np.delete(exact[query], query))[-10]
        hits.append(np.mean([s >= least - 1e-9 for _, _, s in found]))
    assert np.mean(hits) >= 0.9


def test_few_and_no_vectors(table):
    few = table.where("vec_id < 3")
    assert metric_search.search_exact(few, F.col("vec_id") == 0).count() == 2
    assert ann.search_near(few, F.col("vec_id") == 0).count() == 2
    none = table.where("vec_id = 9000")
    assert metric_search.search_exact(none, F.col("vec_id") == 9000).count() == 0
    assert ann.search_near(none, F.col("vec_id") == 9000).count() == 0


@pytest.mark.parametrize("search", [metric_search.search_exact, ann.search_near])
def test_rows_that_share_an_id_share_a_ranking(spark, search):
    rows = [(1, [1.0, 0.0], None), (1, [0.0, 2.0], None), (2, [3.0, 0.0], None), (3, [0.0, 1.0], None)]
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1, k=3, **(
        {"scale": 1} if search is metric_search.search_exact else {})).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 2, 3), (2, 3, 2), (3, 2, 0)]


def test_small_parts_still_give_all_neighbours(table):
    few = table.where("vec_id < 24")
    found = ann.search_near(few, F.col("vec_id") >= 0, k=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 20 for i in range(24)}


def test_large_parts_are_searched_in_slots(table, monkeypatch):
    whole = ann.search_near(table, F.col("vec_id") % 20 == 0, k=10).collect()

    def pack(ids, vectors):
        assert len(ids) <= 60  # the 200 equal vectors belong to one part
        return packed(ids, vectors)

    packed = ann.pack
    monkeypatch.setattr(ann, "SLOT_ROWS", 20)
    monkeypatch.setattr(ann, "pack", pack)
    assert sorted(ann.search_near(table, F.col("vec_id") % 20 == 0, k=10).collect()) == sorted(whole)
