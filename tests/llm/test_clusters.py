"""Vector clusters against comparing every pair in plain integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from opslens.llm.clusters import cluster, lower_bounds, squared

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, x int"


def vector_rows(dims):
    """Made-up vectors around a few centres, with copies, ties and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(5)]
    rows = [[i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]] for i in range(200)]
    rows += [[200, rows[0][1]], [201, rows[0][1]], [5, rows[5][1]], [202, [0.0] * dims], [203, [300.0] * dims]]
    rows += [[204, None], [205, []], [206, [1.0] * (dims + 1)], [207, [None] + [1.0] * (dims - 1)], [208, [math.nan] * dims],
             [209, [math.inf] * dims], [210, [1e30] * dims]]
    return [(i, v, "a", "b", 1) for i, v in rows]


def compared(rows, k, rounds, dims, seed):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v and len(v) == dims and all(x is not None and abs(x) < 1e6 for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        labels = [n for _, n in assign()]
        for n in set(labels):
            members = [v for (_, v), label in zip(kept, labels) if label == n]
            centroids[n] = [sum(c) // len(members) for c in zip(*members)]
    found = assign()
    inertia = [sum(d for d, n in found if n == c) for c in range(len(centroids))]
    return sorted((i, n, d, inertia[n], sum(inertia), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(kept, found))


def test_clusters_equal_those_of_comparing_all_pairs(spark):
    rows = vector_rows(6)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for k, rounds in ((7, 4), (1, 1), (300, 1)):
        got = cluster(vectors, k=k, rounds=rounds, dims=6, seed="s").collect()
        assert sorted(map(tuple, got)) == compared(rows, k, rounds, 6, "s")


def test_an_empty_table_has_no_clusters(spark):
    assert cluster(spark.createDataFrame([], SCHEMA), k=3, rounds=2, dims=6).collect() == []


def test_bounds_never_exceed_the_distance_and_rule_out_most_far_centroids():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (8, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (400, 16))
    pivots = vectors[::90]
    low = lower_bounds(np.sqrt(squared(vectors[:, None], pivots[None]).astype(float)), pivots, centres)
    exact = squared(vectors[:, None], centres[None])
    assert (low <= exact).all()
    assert (low > exact.min(axis=1, keepdims=True)).mean() > 0.5
