import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import neighbours

SHAPE = "vec_id long, embedding array<float>, rank string"


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 16)) + 3 * rng.normal(size=(9, 16)).repeat(100, axis=0)
    points[800:810] = points[800]
    return dict(enumerate(points.astype(np.float32).tolist()))


def expected(vectors: dict[int, list[float]], k: int) -> dict[int, list[tuple[float, int]]]:
    points = np.array(list(vectors.values()), np.float64)
    return {q: sorted((float(np.sqrt(((points[i] - points[q]) ** 2).sum())), i) for i in vectors if i != q)[:k] for q in vectors if q % 20 == 0}


@pytest.mark.parametrize(("factor", "recall"), [(1.0, 1.0), (0.9, 0.9)])
def test_against_brute_force(spark, monkeypatch, vectors, factor, recall):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    odd = [(-20, None, ""), (-40, [], ""), (-60, [0.0] * 16, ""), (-80, [float("nan")] * 16, ""), (-100, [None] * 16, ""), (None, [1.0] * 16, "")]
    table = spark.createDataFrame([(i, v, "own") for i, v in vectors.items()] + odd, SHAPE)
    rows = neighbours.search(table, F.col("vec_id") % 20 == 0, k=10, factor=factor).collect()
    truth, hits = expected(vectors, 10), 0
    for query, nearest in truth.items():
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert [r[1:] for r in own] == sorted((r[1:] for r in own), key=lambda r: (r[1], r[0]))
        hits += len({r[1] for r in own} & {i for _, i in nearest})
        if factor == 1:
            assert [r[1] for r in own] == [i for _, i in nearest] and np.allclose([r[2] for r in own], [d for d, _ in nearest])
    assert {r.query_id for r in rows} == set(truth)
    assert hits >= recall * 10 * len(truth)


def test_few_candidates_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], ""), (2, [4.0], "")], SHAPE)
    rows = neighbours.search(table, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 1, 1.0), (2, 2, 3.0)]
    assert neighbours.search(table.limit(0), F.col("vec_id") == 0).count() == 0
