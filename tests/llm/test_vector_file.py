"""Exact vector search against all products, on small made-up vectors."""

import numpy as np
import pytest

from cardwatch.llm import vector_file


def plain_search(rows, queries, k):
    """Best k of all rows for each query; rows are distinct (ID, vector) pairs."""
    out = []
    for query, q in queries:
        scored = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query and len(v) == len(q)]
        out += [(query, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,spread,group_rows", [(6, 3, 40), (6, 90_000, 50), (1, 1, 1000)])
def test_search_equals_all_products(spark, size, spread, group_rows):
    rng = np.random.default_rng(size + spread)
    x = rng.integers(-spread, spread + 1, (300, size)).astype(float) + 0.25
    x[50:150] = x[50]  # many copies of one vector
    x[200] = 0
    rows = list(enumerate(x.tolist())) + [(7, x[7].tolist()), (8, x[9].tolist()), (400, [1.0] * (size + 1)),
                                          (401, [2.0] * (size + 1)), (402, [])]
    odd = [(500, None), (501, [float("nan")] * size), (502, [None] * size), (None, x[0].tolist()), (503, [float("inf")] * size)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, embedding array<double>, rank int, kept string")
    found = vector_file.whole_numbers(table, 2)
    got = vector_file.highest_products(found, found.filter("vec_id % 10 = 0 or vec_id = 8"), 5, group_rows, 15).collect()
    whole = sorted({(i, tuple(int(np.floor(2 * c)) for c in v)) for i, v in rows})
    assert sorted(map(tuple, got)) == plain_search(whole, [r for r in whole if r[0] % 10 == 0 or r[0] == 8], 5)


def test_no_vectors(spark):
    none = vector_file.whole_numbers(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_file.highest_products(none, none).count() == 0


def test_few_vectors_stay_possible():
    rng = np.random.default_rng(3)
    exact = rng.normal(size=(20, 5000)) * 100
    loose = rng.random(exact.shape) * 5
    chance = vector_file.possible(exact - loose, exact + 5 - loose, 6)
    best = np.argsort(-exact, 1)[:, :6]
    assert np.take_along_axis(chance, best, 1).all() and chance.mean() < 0.01
