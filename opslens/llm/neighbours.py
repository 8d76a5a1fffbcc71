"""Nearest vectors by several shifted space-filling curves.

Each curve projects the vectors on a few random directions, shifts them and
orders them along a Hilbert curve, so near vectors often get near keys. Spark
cuts every curve into ranges of about equally many rows. A query visits its own
range and the neighbouring ones on each curve; the best candidates of all
visits are merged and ranked by their true inner product.

The wider the windows and the more curves, the fewer neighbours are missed.
Vectors without structure need wide windows: for random directions in 64
dimensions, the defaults find about 95 % of the true neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVES = 7
RANGES = 10  # per curve; a query visits up to three
DIMENSIONS, BITS = 8, 6
BLOCK_ROWS = 4096  # vectors of a range beyond this are dealt to several tasks
TIE = 1e-9  # candidates this near to the last place are ranked exactly


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of points given as rows of integer coordinates below ``2**bits``."""
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip = np.where(x[-1] >> bit & 1, flip ^ ((1 << bit) - 1), flip)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ flip) >> bit & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one curve; its directions and shift follow from its number."""
    random = np.random.default_rng(curve)
    directions = np.linalg.qr(random.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    spread = 3 / np.sqrt(vectors.shape[1])
    places = (vectors @ directions + random.uniform(-spread / 4, spread / 4, directions.shape[1])) / spread
    return hilbert_keys(np.clip((places + 1) * 2 ** (BITS - 1), 0, 2 ** BITS - 1), BITS)


def best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray, k: int):
    """The ``k`` candidates with the largest inner products, ties to smaller ids."""
    other = np.flatnonzero(ids != query_id)
    if len(other) > k:
        other = other[rough[other] >= np.partition(rough[other], len(other) - k)[len(other) - k] - TIE]
    exact = (vectors[other] * query).sum(axis=1)
    order = np.lexsort((ids[other], -exact))[:k]
    return ids[other][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors to each query by largest inner product, in double precision.

    Both tables have ``vec_id`` and ``embedding``. Gives ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, ties going to the smaller ``vec_id``; all
    candidates, if fewer than ``k``. A query never finds its own id, and rows
    that repeat an id and vector count once. Rows with a null id and vectors
    that are null, all zero, of another length than most, or hold a null or
    non-finite number take no part. Other columns are ignored.
    """
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    def clean(df):
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
                         ).where(usable).dropDuplicates(["vec_id", "embedding"])

    vectors, queries = clean(vectors), clean(queries)
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = F.size("embedding") == (length["n"] if length else 0)

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.array(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
            unit = data / np.abs(data).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = np.stack([curve_keys(unit, c) for c in range(CURVES)], axis=1)
            yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    def placed(df):
        on_curves = df.where(same).mapInArrow(place, "vec_id long, embedding array<double>, keys array<long>")
        return on_curves.select("vec_id", "embedding", F.posexplode("keys").alias("curve", "key"))

    # A curve's range bounds are a few numbers, whatever the number of vectors.
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = F.broadcast(placed(vectors).groupBy("curve").agg(
        F.array_distinct(F.percentile_approx("key", shares, 10_000)).alias("bounds")))
    range_of = F.size(F.filter("bounds", lambda b: b < F.col("key")))
    candidates = placed(vectors).join(bounds, "curve").select("curve", range_of.alias("range"), "vec_id", "embedding")
    blocks = F.broadcast(candidates.groupBy("curve", "range").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    candidates = candidates.join(blocks, ["curve", "range"]).select(
        "curve", "range", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("query"),
        "vec_id", "embedding")
    visits = (placed(queries).join(bounds, "curve")
              .select("curve", F.explode(F.sequence(range_of - 1, range_of + 1)).alias("range"), "vec_id", "embedding")
              .join(blocks, ["curve", "range"])
              .select("curve", "range", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                      F.lit(True).alias("query"), "vec_id", "embedding"))

    def search(batches):
        task, ids, parts = None, [], []

        for batch in batches:
            tasks = list(zip(*(batch.column(c).to_pylist() for c in ("curve", "range", "block", "query"))))
            data = np.array(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
            names = batch.column("vec_id").to_numpy()
            cuts = [0, *(i for i in range(1, len(tasks)) if tasks[i] != tasks[i - 1]), len(tasks)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if tasks[a][:3] != task:
                    task, ids, parts = tasks[a][:3], [], []
                if not tasks[a][3]:
                    ids.append(names[a:b])
                    parts.append(data[a:b])
                    continue
                if not ids:
                    continue
                ids, parts = [np.concatenate(ids)], [np.concatenate(parts)]
                for i in range(a, b, 512):
                    rough = data[i:min(b, i + 512)] @ parts[0].T
                    found = [best(ids[0], parts[0], names[i + j], data[i + j], r, k) for j, r in enumerate(rough)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(names[i:i + len(found)], [len(f[0]) for f in found])),
                         pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                        ["query_id", "vec_id", "score"])

    order = ["curve", "range", "block", "query"]
    found = (candidates.unionByName(visits).repartition("curve", "range", "block").sortWithinPartitions(*order)
             .mapInArrow(search, "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
