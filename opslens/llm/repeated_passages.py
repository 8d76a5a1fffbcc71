"""Removal of long passages that occur more than once, with longest-previous-factor arrays.

A passage counts as repeated when it has ``min_bytes`` bytes and starts at two
places. The places are found without comparing all texts with each other:

1. Every window of ``min_bytes`` bytes is named by the smallest hash of the short strings in it. Equal windows have
   equal names, and neighbouring windows mostly share theirs, so a text becomes a few segments of windows with one name.
2. Only segments whose name occurs again are looked at further. Equal segments count as one.
3. The texts of the segments with one name meet in one task, which sorts all their windows as a suffix array. In suffix
   order, equal windows are neighbours, and the previous smaller position of each gives its earlier occurrence: the
   window's longest previous factor reaches ``min_bytes`` exactly if there is one.
4. A string that is frequent in the corpus names more text than a task should hold. Its windows are told apart by their
   own hashes instead, which Spark counts, so equal windows still meet but the texts of the name do not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.hashing import prefix_sums, span_hashes
from opslens.llm.storage import written

SHARD_BYTES = 1 << 17  # a task sorts the windows of about so much text at once
CROWDED_BYTES = 1 << 20  # segments of one name with more text are compared window by window
WINDOW_BLOCK = 1 << 12  # windows of one segment that are gathered in one row


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def segments(text: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name.

    Gives names, content hashes, first windows, numbers of windows, and 2 where
    the string behind the name stands more than once in the run, else 1.
    """
    if len(text) < min_bytes:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    short = max(1, min_bytes // 3)
    width = min_bytes - short + 1
    sums = prefix_sums(text)
    starts = np.arange(len(text) - short + 1)
    hashes = span_hashes(sums, starts, starts + short)
    names = sliding_minimum(hashes, width)
    first = np.append(0, np.flatnonzero(names[1:] != names[:-1]) + 1)
    count = np.diff(np.append(first, len(names)))
    content = span_hashes(sums, first, first + count - 1 + min_bytes)
    # Two equal name-giving strings of one run are each smallest in a window that starts or ends with them.
    smallest = np.zeros(len(hashes), bool)
    smallest[:len(names)] = hashes[:len(names)] == names
    smallest[width - 1:] |= hashes[width - 1:] == names
    at = np.flatnonzero(smallest)
    twin = at[:-1][(hashes[at[1:]] == hashes[at[:-1]]) & (np.diff(at) < width)]
    times = np.ones(len(first), np.int64)
    times[np.searchsorted(first, np.minimum(twin, len(names) - 1), "right") - 1] = 2
    return names[first].view(np.int64), content.view(np.int64), first, count, times


def dense_ranks(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    place_bits = len(keys).bit_length()
    if key_bits + place_bits > 64:
        return np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    # Key and place in one number: sorting those is faster than sorting places by key.
    packed = np.sort((keys << np.uint64(place_bits)) | np.arange(len(keys), dtype=np.uint64))
    keys, places = packed >> np.uint64(place_bits), packed & np.uint64((1 << place_bits) - 1)
    ranks = np.empty(len(keys), np.uint64)
    ranks[places] = np.cumsum(np.append(False, keys[1:] != keys[:-1]), dtype=np.uint64)
    return ranks


def window_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all windows of ``length`` bytes in suffix order, by prefix doubling; equal windows share a rank."""
    covered, ranks = 1, text.astype(np.uint64)
    while 2 * covered <= min(length, 4):
        ranks = (ranks[:-covered] << np.uint64(8 * covered)) | ranks[covered:]
        covered *= 2
    ranks = dense_ranks(ranks, 8 * covered)
    bits = len(text).bit_length()
    while covered < length:
        step = min(covered, length - covered)
        ranks = dense_ranks((ranks[:-step] << np.uint64(bits)) | ranks[step:], 2 * bits)
        covered += step
    return ranks


def previous_factors(contents: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the contents, in order: its content, and whether an equal one stands before or after it."""
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(contents)), sizes - min_bytes + 1)
    first = np.cumsum(np.append(0, sizes - min_bytes + 1))[:-1]
    places = np.arange(len(owner)) - first[owner] + (ends - sizes)[owner]
    ranks = window_ranks(text, min_bytes)[places]
    order = np.argsort(ranks, kind="stable")
    # The sort keeps text order among equal windows, so the previous smaller position of each is its neighbour.
    same = ranks[order][1:] == ranks[order][:-1]
    before, after = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    before[order[1:]], after[order[:-1]] = same, same
    return owner, before, after


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def repeated_passages(docs: DataFrame, *, min_bytes: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove passages of at least ``min_bytes`` bytes that also start elsewhere in ``docs``.

    Texts are taken as UTF-8 and judged as they came in; passages never span
    two rows. With ``keep_first``, the first occurrence, in order of ``doc_id``
    and position, stays; otherwise all go. Gives one row per row of ``docs``:
    ``doc_id``, ``n_bytes``, ``removed`` (disjoint byte spans in order) and
    ``kept`` (the remaining bytes, joined). A null text counts as empty, rows
    with a null ``doc_id`` come first, and rows equal in id and text repeat each
    other, all of them losing what they share. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))

    def cut(batches):
        for part in slices(batches):
            found = [segments(t, min_bytes) for t in utf8(part)]
            counts = [len(s[0]) for s in found]
            columns = [np.concatenate([s[i] for s in found]) for i in range(5)]
            rows = part.select(["doc_id", "row"]).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns[:2]), *rows.columns, *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                ["name", "content", "doc_id", "row", "first", "n", "times"])

    cut_up = texts.mapInArrow(cut, "name long, content long, doc_id long, row long, first int, n int, times int")
    again = cut_up.groupBy("name").agg(
        F.sum("times").alias("times"), (F.sum(F.col("n") + F.lit(min_bytes - 1)) > CROWDED_BYTES).alias("crowded"))
    repeated = written(cut_up.drop("times").join(again.where("times > 1").drop("times"), "name"), "repeated-segments")

    # Each content is read once, where it first occurs.
    place = F.struct("doc_id", "row", "first", "n")

    def sources(segments_):
        contents = segments_.groupBy("name", "content").agg(F.count("*").alias("times"), F.min(place).alias("at"))
        wanted = contents.select(F.col("at.row").alias("row"), F.struct(
            "name", "content", "times", "at.doc_id", "at.first", "at.n").alias("w")).groupBy("row").agg(
            F.collect_list("w").alias("wanted"))
        return texts.join(wanted, "row").select("row", "text", "wanted")

    def read(batches):
        for part in slices(batches):
            found = [w | {"row": row, "bytes": text[w["first"]:w["first"] + w["n"] - 1 + min_bytes]} for text, row, all_w
                     in zip(utf8(part), part.column("row").to_pylist(), part.column("wanted").to_pylist()) for w in all_w]
            yield pa.RecordBatch.from_pylist(found, CONTENT)

    pieces = sources(repeated.where("not crowded")).mapInArrow(read, "name long, content long, times long, doc_id long, row long, first int, bytes binary")

    def compare(batches):
        held, size = [], 0

        def factors():
            owner, before, after = previous_factors([h["bytes"] for h in held], min_bytes)
            bounds = np.searchsorted(owner, np.arange(len(held) + 1))
            out = []
            for h, a, b in zip(held, bounds[:-1], bounds[1:]):
                earlier = before[a:b]
                some = earlier | after[a:b] | (h["times"] > 1)
                out.append({"name": h["name"], "content": h["content"], "first_row": h["row"], "first_at": h["first"],
                            "earlier": runs(earlier), "anywhere": runs(some)})
            return pa.RecordBatch.from_pylist(out, FACTORS)

        for batch in batches:
            for h in batch.to_pylist():
                if size > SHARD_BYTES and h["name"] != held[-1]["name"]:
                    yield factors()
                    held, size = [], 0
                if not (held and (held[-1]["name"], held[-1]["content"]) == (h["name"], h["content"])):
                    held.append(h)
                    size += len(h["bytes"])
        if held:
            yield factors()

    spans = "array<struct<start: int, end: int>>"
    factors = pieces.repartition("name").sortWithinPartitions("name", "doc_id", "row", "first", "content").mapInArrow(
        compare, f"name long, content long, first_row long, first_at int, earlier {spans}, anywhere {spans}").select(
        "name", "content", "first_row", "first_at", F.col("earlier" if keep_first else "anywhere").alias("spans"))
    crowded = repeated.where("crowded")
    if not crowded.isEmpty():
        factors = factors.unionByName(_crowded_factors(sources(crowded), min_bytes, keep_first))
    is_first = (F.col("row") == F.col("first_row")) & (F.col("first") == F.col("first_at"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("end")))
    gone = F.when(is_first, F.col("spans")).otherwise(whole) if keep_first else F.col("spans")
    removed = (repeated.join(factors, ["name", "content"]).select("row", "first", F.explode(gone).alias("w"))
               .select("row", F.struct((F.col("first") + F.col("w.start")).alias("start"),
                                       (F.col("first") + F.col("w.end") - 1 + min_bytes).alias("end")).alias("span"))
               .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans")).mapInArrow(
                   _joined, f"row long, spans {spans}").withColumnRenamed("spans", "removed"))

    data = F.encode("text", "UTF-8")
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), F.col("removed.end")),
                      F.concat(F.col("removed.start"), F.array(F.length(data))),
                      lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))
    kept = F.when(F.col("removed").isNull(), data).otherwise(F.aggregate(
        gaps, F.unhex(F.lit("")), lambda out, g: F.concat(out, F.substring(data, g["start"] + 1, g["length"]))))
    return texts.join(removed, "row", "left").select(
        "doc_id", F.length(data).cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array().cast(spans)).alias("removed"), kept.alias("kept"))


def _crowded_factors(sources: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Repeated windows of the segments that ``sources`` lists, found by counting the windows' hashes.

    Gives ``name``, ``content``, ``first_row``, ``first_at`` and ``spans``; a
    segment has a row for each block of windows with a repeated one, and one without spans.
    """
    def windows(batches):
        held, size = [], 0
        for part in slices(batches):
            for text, row, wanted in zip(utf8(part), part.column("row").to_pylist(), part.column("wanted").to_pylist()):
                sums = prefix_sums(text)
                for w in wanted:
                    for start in range(0, w["n"], WINDOW_BLOCK):
                        i = np.arange(start, min(w["n"], start + WINDOW_BLOCK))
                        hashes = span_hashes(sums, w["first"] + i, w["first"] + i + min_bytes).view(np.int64)
                        same = [pa.repeat(pa.scalar(v, t), len(i)) for v, t in (
                            (w["name"], pa.int64()), (w["content"], pa.int64()), (w["times"], pa.int64()),
                            (w["doc_id"], pa.int64()), (row, pa.int64()), (w["first"], pa.int32()))]
                        held.append(pa.RecordBatch.from_arrays([*same, pa.array(i.astype(np.int32)), pa.array(hashes)], WINDOW))
                        size += len(i)
                        if size > SHARD_BYTES:
                            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                            held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    found = sources.mapInArrow(
        windows, "name long, content long, times long, doc_id long, row long, first int, i int, window long")
    at = F.col("first") + F.col("i")
    counted = found.groupBy("name", "window").agg(
        F.sum("times").alias("total"), F.min(F.struct("doc_id", "row", at.alias("at"))).alias("earliest")).where("total > 1")
    again = found.drop("times", "doc_id").join(counted, ["name", "window"])
    if keep_first:
        again = again.where((F.col("row") != F.col("earliest.row")) | (at != F.col("earliest.at")))
    segment = ["name", "content", F.col("row").alias("first_row"), F.col("first").alias("first_at")]
    spans = "array<struct<start: int, end: int>>"
    blocks = again.select(*segment, F.floor(F.col("i") / WINDOW_BLOCK).alias("block"), F.struct(
        F.col("i").alias("start"), (F.col("i") + 1).alias("end")).alias("span")).groupBy(
        "name", "content", "first_row", "first_at", "block").agg(F.array_sort(F.collect_set("span")).alias("spans")).drop(
        "block").mapInArrow(_joined, f"name long, content long, first_row long, first_at int, spans {spans}")
    # Later copies of a segment go whole, also where no window of its first copy is repeated.
    every = sources.select("row", F.explode("wanted").alias("w")).select(
        "w.name", "w.content", F.col("row").alias("first_row"), F.col("w.first").alias("first_at"),
        F.array().cast(spans).alias("spans"))
    return blocks.unionByName(every)


def _joined(batches):
    """Merge each row's sorted spans where they touch or overlap."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            out = []
            for s in spans:
                if out and s["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], s["end"])
                else:
                    out.append(dict(s))
            merged.append(out)
        yield batch.set_column(batch.schema.get_field_index("spans"), "spans", pa.array(merged, SPANS))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
CONTENT = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("times", pa.int64()), ("doc_id", pa.int64()),
                     ("row", pa.int64()), ("first", pa.int32()), ("bytes", pa.binary())])
WINDOW = ["name", "content", "times", "doc_id", "row", "first", "i", "window"]
FACTORS = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("first_row", pa.int64()), ("first_at", pa.int32()),
                     ("earlier", SPANS), ("anywhere", SPANS)])
