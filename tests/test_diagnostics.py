"""Raw-table diagnostics against the same diagnostics stated in SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from pluvio.operators import diagnostics
from pluvio.plans import observe


def _oracle(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_current AS SELECT * FROM "
                f"read_parquet('{folder}/raw_current.parquet')")
    return sorted(tuple(str(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (observe.late_arrivals, diagnostics.LATE_ARRIVALS_SQL),
    (observe.repeated_polls, diagnostics.REPEATED_POLLS_SQL),
])
def test_matches_oracle(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    got = sorted(tuple(str(v) for v in r) for r in query(spark, folder).collect())
    assert got == _oracle(folder, sql)
