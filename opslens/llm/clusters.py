"""Centroid clustering of vectors in exact integers, where pivots rule out far centroids.

Every vector is stored with its distances to a few fixed pivots. For a pair of
pivots p and q, Ptolemy's inequality bounds the distance of a vector x and a
centroid c from below:

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

so each round computes the distances of centroids to pivots once, and compares a
vector exactly only with centroids that the bounds, rounded down, leave open.
The result is that of comparing all pairs.

Only centroids and their sums pass through the driver: ``k`` rows a round.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import written

PIVOTS = 5  # every two of them bound a distance
SLACK = 1e-12  # relative; some thousand times what rounding may add to a bound
LARGEST = 1 << 27  # squared distances of 64 such components still fit a long


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of vectors along the last axis."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """A lower bound of every vector's squared distance to every centroid."""
    centroid_pivots = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))
    low = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        apart = np.sqrt(float(squared(pivots[p], pivots[q])))
        if apart:
            one = np.outer(to_pivots[:, p], centroid_pivots[:, q])
            other = np.outer(to_pivots[:, q], centroid_pivots[:, p])
            np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / apart, out=low)
    return low * low * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and its squared distance."""
    low = lower_bounds(to_pivots, pivots, centroids)
    label = low.argmin(axis=1)
    best = squared(vectors, centroids[label])
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((low[:, number] <= best) & (label != number))
        found = squared(vectors[open_], centroid)
        better = (found < best[open_]) | ((found == best[open_]) & (number < label[open_]))
        label[open_[better]], best[open_[better]] = number, found[better]
    return label, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def cluster(vectors: DataFrame, *, k: int, rounds: int, dims: int, scale: int = 256, seed: str = "0") -> DataFrame:
    """Assign every vector (``vec_id``, ``embedding``) to one of ``k`` centroids.

    A component x counts as the integer floor(``scale`` * x). The first centroids
    are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; each of
    ``rounds`` rounds then moves them to the floor of their vectors' mean, and a
    centroid without vectors stays. Gives ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid_sha256`` of the final centroid.

    Vectors that are null, have another number of components, or hold a null, a
    non-finite number or one too large for exact distances take no part. Repeated
    rows each count and get a row each. With fewer than ``k`` vectors, each is a
    centroid; an empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.select("vec_id", "embedding").where(usable).select("vec_id", whole.alias("x"))

    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(name.asc_nulls_last(), "x").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["x"] for r in first], np.int64)
    pivots = centroids[:PIVOTS]

    def measured(batches):
        for batch in batches:
            x = matrix(batch.column("x"), dims).astype(np.int64)
            away = np.sqrt(squared(x[:, None], pivots[None]).astype(float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(away), pa.list_(pa.float64()))], ["vec_id", "x", "to_pivots"])

    stored = written(kept.mapInArrow(measured, "vec_id long, x array<int>, to_pivots array<double>"), "vectors")

    def assigned(batches, centroids):
        for batch in batches:
            x = matrix(batch.column("x"), dims).astype(np.int64)
            yield batch, x, *nearest(x, matrix(batch.column("to_pivots"), len(pivots)), pivots, centroids)

    def sums_by(centroids):
        def run(batches):
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, x, label, _ in assigned(batches, centroids):
                count += np.bincount(label, minlength=len(centroids))
                np.add.at(total, label, x)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                ["cluster", "n", "total"])
        return run

    for _ in range(rounds):
        parts = stored.mapInArrow(sums_by(centroids), "cluster int, n long, total array<long>")
        means = parts.select("cluster", "n", F.posexplode("total").alias("i", "part")).groupBy("cluster", "i").agg(
            F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        centroids = centroids.copy()
        for r in means.collect():  # one row per centroid and component
            centroids[r["cluster"], r["i"]] = int(r["total"]) // r["n"]

    def final(batches):
        for batch, _, label, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = written(stored.mapInArrow(final, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in result.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")
