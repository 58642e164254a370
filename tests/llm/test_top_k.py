"""Largest inner products against a full comparison. All vectors are made up for the tests."""

from __future__ import annotations

import random

import pytest

from odflow.llm import top_k

SCHEMA = "vec_id long, embedding array<long>, score long, version string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA).repartition(3)


def ranking(rows, query, k):
    own, q = query
    scored = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in rows if i != own and len(v) == len(q))
    return [(i, -s) for s, i in scored[:k]]


def found_for(df):
    out: dict = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("spread", [1, 40, 3_000, 10**8])
def test_matches_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 200)
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(5)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]  # many equal scores
    queries = [r for r in rows if r[0] % 50 == 0]
    found = found_for(top_k.top_inner_products(vectors(spark, rows), vectors(spark, queries), 7))
    assert found == {q[0]: ranking(rows, q, 7) for q in queries}


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [5, 0]), (3, [5, 0]), (4, [1]), (5, [2]), (6, [0, 0])]
    useless = [(None, [9, 9]), (7, None), (8, [1, None]), (9, []), (10, [2**40, 0])]
    queries = [(1, [1, 2]), (1, [1, 2]), (2, [5, 0]), (4, [1]), *useless]
    found = found_for(top_k.top_inner_products(vectors(spark, rows + useless), vectors(spark, queries), 3))
    assert found == {1: [(2, 5), (3, 5), (6, 0)], 2: [(3, 25), (1, 5), (1, 5)], 4: [(5, 2)]}
    assert top_k.top_inner_products(vectors(spark, []), vectors(spark, queries)).count() == 0
    assert top_k.top_inner_products(vectors(spark, rows), vectors(spark, [])).count() == 0
