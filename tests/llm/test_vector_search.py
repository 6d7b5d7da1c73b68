import math

import numpy as np

from shelfsync.llm import vector_search as V


def brute_force(rows, queries, k):
    out = set()
    for q, x in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows.items() if i != q)[:k]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)}
    return out


def test_equals_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(V, "CANDIDATES_PER_TILE", 50)
    monkeypatch.setattr(V, "QUERIES_PER_TILE", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24)) * 40
    rows = {i: [int(v) for v in centres[i % 6] + rng.normal(size=24) * 9] for i in range(300)}
    rows |= {1000 + i: rows[i] for i in range(40)}  # ties
    frame = spark.createDataFrame([*rows.items(), (5, rows[5]), (7001, None), (None, rows[1])], "vec_id long, vector array<bigint>")
    got = V.top_k(frame, frame.filter("vec_id % 9 = 0"), 5)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, {i: x for i, x in rows.items() if i % 9 == 0}, 5)


def test_few_rows_and_unusable_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 2.0]), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = frame.select("vec_id", V.quantised(frame["embedding"]).alias("vector"))
    assert [tuple(r) for r in V.top_k(vectors, vectors.filter("vec_id = 0")).collect()] == [(0, 1, 1, 128 * 256 - 512)]
    assert V.top_k(vectors.limit(0), vectors).count() == 0


def test_segment_bound_never_exceeds_the_distance():
    x = np.random.default_rng(1).normal(size=(50, 30))
    exact = ((x - x[0]) ** 2).sum(axis=1)
    bounds = [V.squared_distance_bound(s[0], s) for s in (V.Summary(x, n).values for n in V.SEGMENTS)]
    assert all((b <= exact + 1e-9).all() for b in bounds)
    assert bounds[-1].mean() > bounds[0].mean()
