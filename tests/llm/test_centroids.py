"""Clustering against a plain version that measures every distance."""

import hashlib
import math
import random

import numpy as np

from lakeworks.llm import centroids


def plainly(rows, k, rounds, dims, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    cents = [v for _, v in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(cents))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for j, vs in groups.items():
            cents[j] = [sum(x) // len(vs) for x in zip(*vs)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), cents


def made_up(seed, n=400, dims=6):
    rng = random.Random(seed)
    middles = [[rng.uniform(-3, 3) for _ in range(dims)] for _ in range(7)]
    rows = [(i, [rng.gauss(m, 0.3) for m in rng.choice(middles)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(50)] + [rows[3]] * 2  # ties and repeated rows
    return rows + [(9000, None), (9001, []), (9002, [1.0] * (dims - 1)), (9003, [None] + [1.0] * (dims - 1)),
                   (9004, [float("nan")] * dims), (9005, [float("inf")] + [0.0] * (dims - 1))]


def test_equals_all_distances(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, v string")
        got, cents = centroids.cluster(vectors, clusters=9, rounds=3, dimensions=6)
        want, want_cents = plainly(rows, 9, 3, 6, 64)
        assert sorted(map(tuple, got.collect())) == want
        assert cents.tolist() == want_cents


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [-0.01, 3.0])]
    got, cents = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), dimensions=2)
    assert {r.vec_id: r.distance for r in got.collect()} == {1: 0, 2: 0} and len(cents) == 2
    got, cents = centroids.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"), dimensions=2)
    assert got.collect() == [] and len(cents) == 0


def test_pivots_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    cents = rng.integers(-400, 400, (16, 64))
    v = cents[rng.integers(0, 16, 5000)] + rng.integers(-9, 9, (5000, 64))
    table = np.sqrt(np.stack([((v - p) ** 2).sum(axis=1) for p in cents], axis=1).astype(float))
    label, distance, computed = centroids.nearest(v, table, cents, cents)
    every = ((v[:, None] - cents) ** 2).sum(axis=2)
    assert (label == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < 2 * len(v)
