"""The largest inner products equal those of a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import inner_products

SCHEMA = "vec_id long, embedding array<double>, `class` string, length int, block int"


def _expected(vectors: dict[int, list[int]], queries, k):
    found = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def _search(spark, rows, k=10):
    vectors = inner_products.quantized(spark.createDataFrame([(i, v, "x", 1, None) for i, v in rows], SCHEMA), 8)
    return sorted(map(tuple, inner_products.largest_products(vectors, vectors.where("vec_id % 5 = 0"), k).collect()))


@pytest.mark.parametrize("bucket", [50, 16_384])
def test_products_equal_full_comparison(spark, monkeypatch, bucket):
    for name, size in (("BUCKET", bucket), ("QUERY_BLOCK", 2 * bucket), ("FIRST", 40)):
        monkeypatch.setattr(inner_products, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    rows = [(i, ((centres[i % 8] + rng.normal(size=12) * 0.1) * rng.choice([0.01, 1, 1, 5])).tolist()) for i in range(600)]
    rows += [(i, [1.0] * 12) for i in range(600, 700)] + [(700, [0.0] * 12), (705, [0.0] * 12)]  # many ties
    want = _expected({i: np.floor(np.array(v) * 8).astype(int).tolist() for i, v in rows}, range(0, 706, 5), 10)
    odd = [(None, [1.0] * 12), (801, None), (810, [None] + [1.0] * 11), (815, [float("nan")] * 12), (820, [float("inf")] * 12), (3, rows[3][1])]
    assert _search(spark, rows + odd) == want


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, -2.0]), (5, [3.0]), (10, [])]
    assert _search(spark, rows) == [(0, 1, 1, -320)]
    assert _search(spark, []) == []


def test_both_ways_of_pruning_lose_nothing():
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(3000, 6)) * 50).astype(np.int64)
    rows[:, 0] += 4000 * (rng.random(3000) < 0.01)
    bucket, used = inner_products.Bucket(np.arange(3000), rows), []
    queries = rows[np.abs(rows[:, 0]) > 3000]
    full = queries @ rows.T
    least = np.partition(full, -20, axis=1)[:, -20]
    lengths = np.linalg.norm(queries, axis=1)
    for q, length, low, products in zip(queries, lengths, least, full, strict=True):
        places = bucket.candidates(q, length, low / length / bucket.lengths.max())
        used.append(places is not None)
        assert places is None or np.isin(np.flatnonzero(products >= low), places).all()
    assert any(used)


def test_large_components():
    one = np.array([[2**40, 3]])
    with pytest.raises(OverflowError):
        inner_products.exact_products(one, one)
    assert inner_products.exact_products(np.array([[2**30, 1]]), np.array([[2**30, 1]])).tolist() == [[2**60 + 1]]
