import numpy as np
import pytest
from basketlens.llm import neighbours
from basketlens.llm.neighbours import nearest_neighbours

KINDS = "vec_id long, embedding array<float>, size string"


def brute_force(rows, asks, count):
    sound = [(i, np.array(v, np.float64)) for i, v, _ in rows
             if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    found = []
    for at, (query, a) in enumerate(sound):
        if asks(query):
            scores = sorted((-round(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 12), other) for k, (other, b) in enumerate(sound)
                            if k != at and len(a) == len(b))
            found += [(query, rank, other, pytest.approx(-score)) for rank, (score, other) in enumerate(scores[:count], 1)]
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("block", [16384, 50])
def test_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block // 8)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), "x") for i in range(300)]
    rows += [(i, rows[i % 3][1], "x") for i in range(300, 360)]  # many equal vectors
    rows += [(400, None, "x"), (405, [0.0] * 8, "x"), (410, [None] + [1.0] * 7, "x"), (415, [float("nan")] * 8, "x"),
             (420, [float("inf")] + [1.0] * 7, "x"), (425, [1.0, 2.0], "x"), (430, [1.0, 2.5], "x"), (None, [1.0] * 8, "x"), (435, [1e-30] * 8, "x")]
    found = nearest_neighbours(spark.createDataFrame(rows, KINDS), "vec_id % 5 = 0").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0, 5)


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, [1.0, 0.0], "x"), (5, [1.0, 0.0], "x"), (6, [0.0, 1.0], "x")]
    found = nearest_neighbours(spark.createDataFrame(rows, KINDS), "vec_id = 5").collect()
    assert sorted(map(tuple, found)) == [(5, 1, 5, 1.0), (5, 1, 5, 1.0), (5, 2, 6, 0.0), (5, 2, 6, 0.0)]
    assert nearest_neighbours(spark.createDataFrame([], KINDS), "vec_id = 5").count() == 0
