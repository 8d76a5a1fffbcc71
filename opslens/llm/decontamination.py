"""Finding benchmark items inside training documents.

Every window of a document that is as long as an item gets a SimHash of its
words, computed for all windows at once from running sums. Items are indexed by
the four 16-bit blocks of their fingerprints, each with all values one bit away:
fingerprints at most ``RADIUS`` bits apart agree in some block up to one bit, so
the index misses none of them. Candidates are then compared exactly, on the
weighted sets of their word groups.

Windows come in lengths on a geometric scale; an item is represented by its
first and its last words of the next smaller length, and compared in full.

The benchmark is stored in blocks of bounded size, which tasks read from shared
storage; neither the plan nor Spark's driver ever holds its texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.storage import new_folder
from opslens.llm.words import word_hashes
from opslens.session import open_store

RADIUS = 7
GROUP_WORDS = 5
BLOCK_BYTES = 4 << 20  # items in one task's index; larger benchmarks take one pass over the documents per block
ITEM_BYTES = 64  # what an item takes besides its text
CHUNK_WORDS = 1 << 15

# Spreads the bits of a byte over the bytes of a 64-bit number, so that sums count each bit apart (up to 255).
SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)).view("<u8").ravel()


def folded_hashes(text: bytes | None) -> np.ndarray:
    """Word hashes that do not depend on the case of letters of any script."""
    return word_hashes(text if not text or text.isascii() else text.decode().lower().encode())


def window_length(n_words: int) -> int:
    """The largest length on the scale that an item of ``n_words`` fills."""
    length = GROUP_WORDS
    while max(length + 1, length * 5 // 4) <= min(n_words, 240):
        length = max(length + 1, length * 5 // 4)
    return min(length, n_words)


def running_counts(hashes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    np.cumsum(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words."""
    counts = (sums[length:] - sums[:-length]).view(np.uint8)
    return np.packbits(counts > length // 2, axis=1).view(np.uint64).ravel()


def word_groups(hashes: np.ndarray) -> Counter:
    """How often each group of five words stands in a sequence; a shorter one is a group itself."""
    names = hashes.tolist()
    return Counter(tuple(names[i:i + GROUP_WORDS]) for i in range(max(1, len(names) - GROUP_WORDS + 1)))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard index: common occurrences over all occurrences."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


class ItemIndex:
    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(i, h, word_groups(h)) for i, h in ((i, folded_hashes(t.encode())) for i, t in items) if len(h)]
        by_length: dict[int, list[tuple[int, int, int]]] = {}
        for k, (_, hashes, _) in enumerate(self.items):
            length = window_length(len(hashes))
            prints = fingerprints(running_counts(hashes), length)
            for start in {0, len(hashes) - length}:
                by_length.setdefault(length, []).append((int(prints[start]), k, start))
        self.classes = []
        near = np.array([0, *(1 << b for b in range(16))], np.uint16)
        for length, entries in sorted(by_length.items()):
            prints = np.array([e[0] for e in entries], np.uint64)
            table = np.zeros((4, 1 << 16), bool)
            for block, values in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
                table[block, (values[:, None] ^ near).ravel()] = True
            self.classes.append((length, prints, entries, table))

    def search(self, hashes: np.ndarray, doc_of: np.ndarray, percent: int) -> dict[tuple[int, int], tuple]:
        """Best place of each item in each document of a run of words: (similarity, first word, words)."""
        found: dict[tuple[int, int], tuple] = {}
        sums = running_counts(hashes)
        for length, prints, entries, table in self.classes:
            if len(hashes) < length:
                continue
            windows = fingerprints(sums, length)
            blocks = windows.view(np.uint16).reshape(-1, 4)
            some = np.flatnonzero(table[0][blocks[:, 0]] | table[1][blocks[:, 1]] | table[2][blocks[:, 2]] | table[3][blocks[:, 3]])
            for a in range(0, len(prints), 256):
                near = np.bitwise_count(windows[some, None] ^ prints[a:a + 256]) <= RADIUS
                for place, entry in zip(*map(np.ndarray.tolist, np.nonzero(near))):
                    _, item, offset = entries[a + entry]
                    name, words, groups = self.items[item]
                    first = int(some[place]) - offset
                    end = first + len(words)
                    if first < 0 or end > len(hashes) or doc_of[first] != doc_of[end - 1]:
                        continue
                    score = similarity(groups, word_groups(hashes[first:end]))
                    key = int(doc_of[first]), name
                    if 100 * score >= percent and (score, -first) > found.get(key, (0, 0))[:2]:
                        found[key] = score, -first, len(words)
        return found


def _matches(texts: list[bytes | None], index: ItemIndex, percent: int) -> dict[tuple[int, int], tuple]:
    """Matches in each text, in runs of whole texts so that short ones share the array work."""
    found, held, size = {}, [], 0
    for n, text in enumerate(texts):
        hashes = folded_hashes(text)
        held.append((n, hashes))
        size += len(hashes)
        if size >= CHUNK_WORDS or n == len(texts) - 1:
            starts = {k: s for (k, _), s in zip(held, np.cumsum([0, *(len(h) for _, h in held)]).tolist())}
            docs = np.repeat([k for k, _ in held], [len(h) for _, h in held])
            for (doc, item), (score, first, words) in index.search(np.concatenate([h for _, h in held]), docs, percent).items():
                found[doc, item] = score, -first - starts[doc], words
            held, size = [], 0
    return found


def _blocks(benchmark: DataFrame) -> list[str]:
    """Store the items in blocks of about ``BLOCK_BYTES`` and name their folders."""
    spark, folder = benchmark.sparkSession, new_folder(benchmark.sparkSession, "benchmark")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 0
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(-(-size // BLOCK_BYTES) or 1))
    items.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(folder)
    stored = spark.read.schema("item_id long, text string, block long").parquet(folder)
    return [f"{folder}/block={r.block}" for r in stored.select("block").distinct().orderBy("block").collect()]


def _stored_index(folder: str) -> ItemIndex:
    store, path = open_store(folder)
    items = dataset(path, filesystem=store, format="parquet").to_table(["item_id", "text"])
    return ItemIndex(list(zip(*(c.to_pylist() for c in items.columns))))


def find_items(docs: DataFrame, benchmark: DataFrame, *, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item, or text at least ``percent`` % similar to it.

    Gives one row per row of ``docs`` and item found in it: ``doc_id``,
    ``item_id``, ``similarity`` of the best place, its ``first_word`` (from 0)
    and ``n_words``; any of several equally good places may be given. Null and empty texts and items match nothing, nor do items
    without an id; rows of ``docs`` without an id are reported without one.
    Other columns are ignored.
    """
    texts, schema = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), (
        "doc_id long, item_id long, similarity double, first_word long, n_words long")

    def searching(folder):
        def search(batches):
            index = _stored_index(folder)
            for part in slices(batches):
                ids = part.column("doc_id").to_pylist()
                rows = [(ids[doc], item, *m) for (doc, item), m in _matches(utf8(part), index, percent).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], pa.float64() if i == 2 else pa.int64()) for i in range(5)],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])
        return search

    found = docs.sparkSession.createDataFrame([], schema)
    for folder in _blocks(benchmark):
        found = found.unionByName(texts.mapInArrow(searching(folder), schema))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame, *, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_items`` finds nothing."""
    def clean(folder):
        def keep(batches):
            index = _stored_index(folder)
            for part in slices(batches):
                found = {doc for doc, _ in _matches(utf8(part), index, percent)}
                yield part.filter(pa.array([n not in found for n in range(part.num_rows)], pa.bool_()))
        return keep

    for folder in _blocks(benchmark):
        docs = docs.mapInArrow(clean(folder), docs.schema)
    return docs
