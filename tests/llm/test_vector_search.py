"""The vector search against all products. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_search
from quarry.llm.vector_search import find_nearest

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    found = []
    for query, vector in usable:
        if query % 20 == 0:
            near = sorted((-float(np.einsum("i,i->", vector, other)), i) for i, other in usable if i != query and len(other) == len(vector))
            found += [(query, rank, i, pytest.approx(-score, rel=1e-12)) for rank, (score, i) in enumerate(near[:k], 1)]
    return sorted(found)


def check(spark, rows: list[tuple], k: int = 20) -> None:
    vectors = spark.createDataFrame([(*row, 1, "clash") for row in rows], SCHEMA).repartition(4)
    got = find_nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k)
    assert sorted(map(tuple, got.collect())) == brute(rows, k)


def test_search_equals_all_products(spark, monkeypatch):
    r = np.random.default_rng(3)
    spread = r.normal(size=(900, 12)) * np.exp(r.normal(size=(900, 1)) * 3)
    close = r.normal(size=12) + r.normal(size=(300, 12)) * 1e-4
    same = np.tile(r.normal(size=12).round(1), (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([spread, close, same]).astype(np.float32))]
    rows = [rows[i] for i in r.permutation(len(rows))]
    check(spark, rows)
    monkeypatch.setattr(vector_search, "HELD_QUERIES", 20)  # several groups of queries
    check(spark, rows, k=3)


def test_odd_vectors(spark):
    one = [1.0, 2.0]
    rows = [(0, one), (1, one), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, one),
            (20, [3.0, 1.0, 1.0]), (21, [1.0, 1.0, 1.0]), (40, [-1.0, 1e-30]), (60, [5.0]), (80, [0.0, 0.0]), (8, [1e-38, 1e-40])]
    check(spark, rows)


def test_long_vectors(spark):
    r = np.random.default_rng(4)
    check(spark, [(i, r.normal(size=1_500).astype(np.float32).tolist()) for i in range(60)], k=5)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_nearest(none, none).count() == 0
