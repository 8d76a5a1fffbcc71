"""Packing tokenised documents into fixed-size training windows with little padding.

Each task packs its own documents, so no text is shuffled. Documents are cut
into pieces, and pieces fill groups of windows by Karmarkar-Karp multiway
differencing: two partial partitions with the largest imbalance are merged so
that the fullest windows of one meet the emptiest of the other, until one
near-equal partition is left. If a window then exceeds the capacity, the group
gets one window more.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.tokens import text_encoder

GROUP_WINDOWS = 128
SLACK_TOKENS = 4  # room left in each window of a group for what differencing cannot even out
PIECES_PER_WINDOW = 6


def difference(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Deal items with ``sizes`` to ``n_windows`` near-equal windows; gives the items of each window."""
    heap, merges = [], []
    for item, size in enumerate(sizes):
        sums = np.zeros(n_windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, sums = heapq.heappop(heap)
        _, b, more = heapq.heappop(heap)
        sums = sums + more[::-1]
        ranked = sums.argsort(kind="stable")
        sums = sums[ranked] - sums[ranked[0]]
        node = len(sizes) + len(merges)
        merges.append((a, b, ranked))
        heapq.heappush(heap, (-int(sums[-1]), node, sums))
    windows: list[list[int]] = [[] for _ in range(n_windows)]
    # Undo the merges from the last to the first: each side learns which window its own ones became.
    became = {node: np.arange(n_windows) for _, node, _ in heap}
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, ranked = merges[node - len(sizes)]
        now = np.empty(n_windows, np.int64)
        now[ranked] = became.pop(node)
        became[a], became[b] = now, now[::-1]
    for item, window in became.items():
        windows[window[-1]].append(item)
    return windows


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity`` for items that each fit in one."""
    n_windows = -(-sum(sizes) // capacity)
    while True:
        windows = difference(sizes, n_windows)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return [w for w in windows if w]
        n_windows += 1


def pack(docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048, word_by_word: bool = False,
         with_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` into windows of at most ``capacity`` tokens.

    Gives one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` (checksum of its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` of its window,
    ``offset`` there and, if asked for, ``token_ids``. Each id lies in one
    piece. ``end_id`` closes each document, so null and empty texts give one
    piece of one token; repeated rows and null ids are packed like any other,
    and other columns of ``docs`` are ignored.
    """
    def run(batches):
        encoder = text_encoder(tokenizer_file, word_by_word)
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        next_window = TaskContext.get().partitionId() << 33
        longest = capacity // PIECES_PER_WINDOW
        room = GROUP_WINDOWS * (capacity - SLACK_TOKENS)
        pending, held, out = [], 0, []

        def place(windows):
            nonlocal next_window
            for window in windows:
                offset, merged = 0, []
                for doc, start, length in sorted(window, key=lambda p: (p[0][1], p[1])):
                    if merged and merged[-1][0] is doc and merged[-1][1] + merged[-1][2] == start:
                        merged[-1][2] += length
                    else:
                        merged.append([doc, start, length])
                for (doc_id, _, ids), start, length in merged:
                    piece = np.frombuffer(ids, encoder.dtype, length, start * width)
                    row = (doc_id, start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(ids) // width,
                           next_window, offset)
                    out.append((*row, piece.astype(np.int32)) if with_ids else row)
                    offset += length
                next_window += 1

        def flush():
            nonlocal pending, held
            place([pending[i] for i in w] for w in fill_windows([p[2] for p in pending], capacity))
            pending, held = [], 0

        def rows():
            nonlocal out
            columns = list(zip(*out)) or [()] * (7 + with_ids)
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            out = []
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], NAMES[:len(kinds)])

        n = 0
        for part in slices(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(utf8(part))):
                ids, n = ids + end, n + 1
                doc, total, start = (doc_id, n, ids), len(ids) // width, 0
                while total - start >= capacity:
                    place([[(doc, start, capacity)]])
                    start += capacity
                while start < total:
                    length = min(longest, total - start, room - held)
                    pending.append((doc, start, length))
                    start, held = start + length, held + length
                    if held == room:
                        flush()
            yield rows()
        flush()
        yield rows()

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long" + ", token_ids array<int>" * with_ids)


NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "token_ids"]
