import math

import numpy as np
import pytest
from mercato.llm.whitening import by_component, whiten

SHAPE = "vec_id long, embedding array<float>, label int, key string, weight int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, 1, "own", 2) for i, v in enumerate(vectors)], SHAPE)


def made(seed: int, n: int, d: int) -> list[list[float]]:
    pick = np.random.default_rng(seed)
    return (pick.normal(size=(n, d)) @ pick.normal(size=(d, d))).astype(np.float32).tolist()


def check(found, vectors, most):
    grid = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors], dtype=object)
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    wanted = centred @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in found])
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got, wanted * signs, atol=1e-8)
    assert np.allclose(found[0].explained, values / (centred**2).sum() * n, rtol=1e-9)
    assert [r.deviation for r in found] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9


def test_equals_plain_whitening_with_repeated_vectors(spark):
    vectors = made(1, 300, 6)
    vectors += [vectors[0]] * 200 + vectors[5:40]
    found = whiten(table(spark, vectors).repartition(5), most=4).orderBy("vec_id").collect()
    check(found, vectors, 4)
    long = by_component(whiten(table(spark, vectors), most=4))
    assert long.count() == 4 * len(vectors) and {r.component for r in long.select("component").distinct().collect()} == {1, 2, 3, 4}


def test_fit_on_distinct_vectors(spark):
    vectors = made(2, 50, 3)
    once = {r.vec_id: [abs(c) for c in r.whitened] for r in whiten(table(spark, vectors)).collect()}
    again = whiten(table(spark, vectors + vectors[:20] * 5), by_rows=False).where("vec_id < 50").collect()
    for row in again:
        assert row.n == 50 and [abs(c) for c in row.whitened] == pytest.approx(once[row.vec_id], abs=1e-8)


def test_odd_vectors_are_left_out(spark):
    vectors = made(3, 60, 4)
    odd = [None, [], [1.0, None, 2.0, 3.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0], [3e38, 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows = table(spark, vectors).union(table(spark, odd, 100)).orderBy("vec_id")
    found = whiten(rows).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(60))
    check(found, vectors, 4)


def test_no_variance_and_no_rows(spark):
    same = whiten(table(spark, [[1.0, 2.0]] * 5)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(5, 0, [], None)] * 5
    flat = whiten(table(spark, [[1.0, float(i)] for i in range(9)])).collect()
    assert {len(r.whitened) for r in flat} == {1}
    assert whiten(table(spark, [None])).count() == 0 == by_component(whiten(table(spark, [None]))).count()


def test_deviation_stays_exact_for_large_values(spark):
    vectors = [[1e9, 0.0], [-1e9, 1.0], [5e7, 2.0]]
    found = whiten(table(spark, vectors)).orderBy("vec_id").collect()
    grid = [[math.floor(64 * np.float64(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*grid, strict=True)]
    exact = [sum((3 * int(c) - int(s)) ** 2 for c, s in zip(row, sums, strict=True)) for row in grid]
    assert [r.deviation for r in found] == [value if value < 2**63 else None for value in exact]
