"""Exact vector search against a full product."""

import numpy as np
import pytest

from wardline.llm import top_k

SCHEMA = "id bigint, vector array<double>"


def expected(rows, queries, k):
    found = {}
    for q, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def search(spark, rows, queries, k):
    got = {}
    for r in top_k.top_k(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return got


@pytest.mark.parametrize("copies", [0, 300])
def test_matches_full_product(spark, monkeypatch, copies):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 7)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(copies)]
    assert search(spark, rows, rows[::20], 5) == expected(rows, rows[::20], 5)


def test_odd_vectors(spark):
    good = [(1, [1.0, 2.0]), (2, [3.0]), (3, [-1.0, -1.0])]
    bad = [(4, None), (5, []), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0])]
    got = search(spark, good + bad, good + bad, 5)
    assert got == {1: [(2, 3), (3, -3)], 2: [(1, 3), (3, -3)], 3: [(1, -3), (2, -3)]}


def test_no_vectors(spark):
    assert search(spark, [], [], 5) == {}
    assert search(spark, [(1, [1.0])], [(1, [1.0])], 5) == {}


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(9)]
    assert search(spark, rows * 3, rows[:2] * 2, 5) == expected(rows, rows[:2], 5)
