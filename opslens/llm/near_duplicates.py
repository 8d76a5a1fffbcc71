"""Groups of nearly equal documents by MinHash with one shifted permutation.

Every document becomes its set of word groups. A first permutation scatters the
set's hashes over a circle, and a second one, shifted round the circle by one
step per coordinate, gives all coordinates of the signature. Signatures are cut
into bands; sets that agree in a band are candidates. Candidates are then
compared on their full sets:

- equal sets count as one from the start, however many copies there are;
- candidates that hang together form a cluster, and only texts of clusters are read again;
- a cluster beyond ``BLOCK`` sets is compared block by block. Sets whose sizes rule out a link never meet, and each
  task holds two blocks at most, so a cluster of any size is compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.components import connected_components
from opslens.llm.hashing import mixed, shingles
from opslens.llm.storage import written

BLOCK = 512
BANDS, ROWS = 32, 6  # at a similarity of 0.85 a pair shares no band once in four million times, at 0.8 once in 15,000


def second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(hashes: np.ndarray, n: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of a set of 64-bit hashes."""
    first = mixed(hashes).astype(np.uint32)
    shifts, lowest = np.arange(n, dtype=np.uint32), np.full(n, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(first), 512):
        np.minimum(lowest, second_permutation(first[i:i + 512, None] + shifts).min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit name of a set, never the same for different sets but by a chance of 2**-64 a pair."""
    return int(mixed(np.add.reduce(mixed(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))[None]).view(np.int64)[0])


def linked(sets: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is similar enough between (or, with one side, among) the sets; no redundant ones."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    sizes = np.array([len(s) for s in sets])
    found = []
    if len(sets) <= 12:
        pairs = ((i, j, None) for i in range(len(sets)) for j in range(i))
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, column = owner[count[column] > 1], column[count[column] > 1]
        _, column = np.unique(column, return_inverse=True)
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (first, first + 4096))
            part = np.zeros((len(sets), 4096), np.float32)
            part[owner[a:b], column[a:b] - first] = 1
            common += part @ part.T
        near = np.tril(100 * common >= percent * (sizes[:, None] + sizes - common), -1)
        pairs = ((i, j, True) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))))
    across = len(set(sides)) > 1
    for i, j, near in pairs:
        if across and sides[i] == sides[j] or find(i) == find(j):
            continue
        if near is None:
            if 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            near = 100 * common >= percent * (sizes[i] + sizes[j] - common)
        if near:
            root[find(i)] = find(j)
            found.append((i, j))
    return found


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` whose texts are at least ``percent`` % similar, directly or through others.

    Similarity is the Jaccard index of the sets of ``words``-word groups (see
    ``hashing.shingles``). Gives one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` of the group, null if
    it has none), ``kept`` (whether that is the row's own id), ``group_id``
    (null without words) and ``text_hash``. Null texts and texts
    without words stay alone. Rows without an id are grouped, but kept only
    where no row of the group has one. Other columns are ignored.
    """
    def sign(batches):
        for part in slices(batches):
            sets = [shingles(t, words) for t in utf8(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_id", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"), "signatures")

    # Sets that share a band hang together through the smallest set of that band.
    bands = (signed.where("set_id is not null").groupBy("set_id").agg(F.first("bands").alias("bands"))
             .select("set_id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = bands.join(shared, "band").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    clusters = connected_components(candidates)

    links = written(_verified(texts, signed, clusters, words, percent), "links")
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = signed.drop("bands").join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = grouped.where("set_id is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component", "left").withColumn(
        "component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                        F.col("component").alias("group_id"), "text_hash")


def without_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of ``near_duplicates``, with all its columns.

    The row with the smallest ``doc_id`` stays; texts without words stay too,
    once for each id. Of equal rows, one stays.
    """
    groups = near_duplicates(docs, words=words, percent=percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    chosen = groups.where("group_id is not null").groupBy("group_id").agg(first).select("first.doc_id", "first.text_hash").unionByName(
        groups.where("group_id is null").select("doc_id", "text_hash").distinct())
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(chosen, rows.id.eqNullSafe(chosen.doc_id) & (rows.hash == chosen.text_hash), "left_semi")
    copy = F.row_number().over(Window.partitionBy("id", "hash").orderBy("id"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")


def _verified(texts: DataFrame, signed: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets of the same cluster, confirmed on the full sets."""
    # Linked sets differ in size by less than one step of this scale, so they lie in the same or in neighbouring classes.
    step = -math.log(percent / 100) if percent < 100 else 1.0
    members = (signed.where("set_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
               .join(clusters.withColumnRenamed("node", "set_id"), "set_id")
               .withColumn("class", F.floor(F.log("n") / step).cast("int")))
    counts = members.groupBy("component", "class").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                                       F.count("*").alias("sets"))
    shape = counts.groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "blocks"))).alias("blocks"), F.sum("sets").alias("sets"))
    placed = members.join(shape, "component").withColumn(
        "block", F.expr("cast(pmod(xxhash64(set_id), blocks[class]) as int)"))
    # A task compares two blocks, named by (class, block) pairs in order; small clusters need one task.
    task = F.expr(f"""
        case when sets <= {2 * BLOCK} then array(struct(0 as c, 0 as i, 0 as d, 0 as j, 0 as side))
        else concat(
          transform(sequence(0, blocks[class] - 1),
                    k -> struct(class as c, least(block, k) as i, class as d, greatest(block, k) as j, block as side)),
          if(blocks[class + 1] is null, array(), transform(sequence(0, blocks[class + 1] - 1),
                    k -> struct(class as c, block as i, class + 1 as d, k as j, -1 as side))),
          if(blocks[class - 1] is null, array(), transform(sequence(0, blocks[class - 1] - 1),
                    k -> struct(class - 1 as c, k as i, class as d, block as j, -2 as side)))) end""")
    placed = placed.select(F.col("doc_id").alias("id"), "set_id", "component", task.alias("tasks"))

    def read_sets(batches):
        for part in slices(batches):
            sets = [shingles(t, words) for t in utf8(part)]
            part = part.drop_columns(["text"]).append_column("hashes", pa.array([s.tobytes() for s in sets], pa.binary()))
            # Rows may share a doc_id; only the text that the set came from counts.
            yield part.filter(pa.array([len(s) > 0 and set_id(s) == k for s, k in
                                        zip(sets, part.column("set_id").to_pylist())], pa.bool_()))

    sets = texts.join(placed, texts.doc_id.eqNullSafe(placed.id)).select("text", "set_id", "component", "tasks")
    sets = sets.mapInArrow(read_sets, "set_id long, component long, tasks array<struct<c: int, i: int, d: int, j: int, "
                                      "side: int>>, hashes binary")
    sets = sets.select("component", F.explode("tasks").alias("t"), "set_id", "hashes").select(
        F.xxhash64("component", "t.c", "t.i", "t.d", "t.j").alias("task"), "t.side", "set_id", "hashes")

    def compare(batches):
        task, members = None, {}

        def links():
            names = list(members)
            pairs = linked([m[1] for m in members.values()], [m[0] for m in members.values()], percent)
            return pa.RecordBatch.from_arrays([pa.array([names[i] for i, _ in pairs], pa.int64()),
                                               pa.array([names[j] for _, j in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            for t, side, name, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                if t != task and members:
                    yield links()
                    members = {}
                task = t
                members[name] = side, np.frombuffer(hashes, np.uint64)
        if members:
            yield links()

    return sets.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")
