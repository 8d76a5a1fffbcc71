"""Quality of documents by the perplexity of a character model trained on trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over UTF-8 bytes,
one per language. Spark counts the n-grams of all trusted documents and joins
the counts of each order with those of the next shorter one, which gives a table
of probabilities and back-off weights, stored in shards by key range. Scoring
tasks look the n-grams of their documents up in one shard after the other, so
neither side is ever held whole.

A document is rejected where its perplexity, that of its least likely words, or
the variety of its longer n-grams lies outside what quantiles of the trusted
documents in its language allow. A word repeated over and over is as likely as
the word itself, so only variety tells such texts from prose.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.hashing import prefix_sums, span_hashes
from opslens.llm.storage import new_folder, written

ORDER = 4
SHARD_ROWS = 4_000_000
HELD_SHARDS = 2  # a task keeps so many shards in memory; a larger model is read again for every slice of text
SLICE_BYTES = 1 << 20  # text scored at once; arrays of its n-grams take some fifty times as much
PEAK_WORDS = 3  # the least likely words of a document that count by themselves
# Shares of trusted documents below the bounds of a language.
LOWEST, HIGHEST, HIGHEST_PEAK, LOWEST_VARIETY = 0.005, 0.995, 0.98, 0.005
VARIETY_BYTES = 16  # n-grams so long seldom stand twice in prose of any length
PRIOR = 100
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def language_key(lang: str | None) -> int:
    """24 bits that stand for a language in n-gram keys."""
    data = (lang or "").encode()
    return int(span_hashes(prefix_sums(data), np.array([0]), np.array([len(data)]))[0]) & 0xFFFFFF


def normal(text: bytes | None) -> np.ndarray:
    """Bytes of a text in lower case with single spaces, after a start of spaces."""
    return np.frombuffer(b" " * (ORDER - 1) + b" ".join((text or b"").lower().split()) + b" ", np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that ends in each byte after the start, as a number."""
    out = np.zeros(len(data) - ORDER + 1, np.int64)
    for i in range(ORDER):
        out = out << 8 | data[i:len(data) - ORDER + 1 + i]
    return out


def entry_key(order: int, weight: bool, language: int, gram):
    """Keys of the model table: probabilities of each order, and weights of contexts that back off from it."""
    return (2 * order + weight) << 56 | language << 32 | gram


def train(trusted: DataFrame) -> str:
    """Train on all rows of ``trusted`` (``text``, ``lang``); gives the folder of the model table."""
    spark = trusted.sparkSession

    def count(batches):
        grams_held, times_held = [], []

        def summed():
            found, place = np.unique(np.concatenate(grams_held), return_inverse=True)
            return [found], [np.bincount(place, np.concatenate(times_held)).astype(np.int64)]

        for part in slices(batches, slice_bytes=SLICE_BYTES):
            keys = [grams(normal(t)) | language_key(lang) << 32 for t, lang in
                    zip(utf8(part), part.column("lang").to_pylist()) if t and t.strip()]
            if keys:
                found, times = np.unique(np.concatenate(keys), return_counts=True)
                grams_held.append(found)
                times_held.append(times)
            if sum(map(len, grams_held)) > SLICE_BYTES:
                grams_held, times_held = summed()
                if len(grams_held[0]) > SLICE_BYTES // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(grams_held[0]), pa.array(times_held[0])], ["gram", "n"])
                    grams_held, times_held = [], []
        if grams_held:
            grams_held, times_held = summed()
            yield pa.RecordBatch.from_arrays([pa.array(grams_held[0]), pa.array(times_held[0])], ["gram", "n"])

    longest = trusted.select("text", "lang").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    language = F.col("gram").bitwiseAND(0xFFFFFF << 32)
    orders = {ORDER: written(longest, "ngrams")}
    for order in range(ORDER - 1, 0, -1):  # shorter ones count by how many different bytes precede them
        short = language.bitwiseOR(F.col("gram").bitwiseAND((1 << 8 * order) - 1))
        orders[order] = orders[order + 1].select(short.alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))

    every = None
    for order, table in orders.items():
        part = table.select(F.lit(order).alias("order"), F.least("n", F.lit(5)).alias("n"))
        every = part if every is None else every.unionByName(part)
    times = {(r["order"], r["n"]): r["count"] for r in every.groupBy("order", "n").count().collect()}  # 20 rows at most

    entries, lower = None, None
    for order in range(1, ORDER + 1):
        n1, n2, n3, n4 = (times.get((order, i), 0) for i in range(1, 5))
        share = n1 / (n1 + 2 * n2) if n1 else 0.5
        cuts = [min(i, max(0.1, i - (i + 1) * share * b / a)) if a and b else 0.5 * i
                for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        context = language.bitwiseOR(F.shiftright(F.col("gram").bitwiseAND((1 << 32) - 1), 8))
        table = orders[order].withColumn("context", context)
        weights = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("weight"))
        table = table.join(weights, "context")
        if lower is None:
            chance = F.lit(1 / 256)
        else:
            suffix = language.bitwiseOR(F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1))
            table = table.withColumn("suffix", suffix).join(lower.toDF("suffix", "below"), "suffix")
            chance = F.col("below")
        lower = table.select("gram", ((F.col("n") - cut) / F.col("total") + F.col("weight") * chance).alias("p"))
        part = lower.select((F.col("gram") + F.lit(2 * order << 56)).alias("key"), F.log2("p").alias("value")).unionByName(
            weights.select((F.col("context") + F.lit((2 * order + 1) << 56)).alias("key"), F.log2("weight").alias("value")))
        entries = part if entries is None else entries.unionByName(part)
    entries = written(entries, "model-entries")
    folder = new_folder(spark, "model")
    entries.repartitionByRange(max(1, -(-entries.count() // SHARD_ROWS)), "key").sortWithinPartitions("key").write.parquet(folder)
    return folder


class Model:
    """Looks up entries of a stored model table."""

    def __init__(self, folder: str) -> None:
        self._store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        self._files = sorted(f.path for f in self._store.get_file_info(fs.FileSelector(root))
                             if posixpath.basename(f.path).startswith("part-"))
        self._held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def _shards(self):
        for path in self._files:
            shard = self._held.get(path)
            if shard is None:
                with self._store.open_input_file(path) as f:
                    table = pq.read_table(f)
                shard = table["key"].to_numpy(), table["value"].to_numpy()
                if len(self._held) < HELD_SHARDS:
                    self._held[path] = shard
            if len(shard[0]):
                yield shard

    def values(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where the model has none."""
        out = np.full(len(keys), np.nan)
        for names, values in self._shards():
            at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
            hit = names[at] == keys
            out[hit] = values[at[hit]]
        return out

    def surprise(self, found: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Bits of surprise at the last byte of each n-gram."""
        bits, open_ = np.zeros(len(found)), np.arange(len(found))
        for order in range(ORDER, 0, -1):
            gram, language = found[open_] & ((1 << 8 * order) - 1), languages[open_]
            value = self.values(entry_key(order, False, language, gram))
            miss = np.isnan(value)
            bits[open_[~miss]] -= value[~miss]
            open_ = open_[miss]
            if not len(open_):
                return bits
            # A context that was never seen passes all its weight on.
            bits[open_] -= np.nan_to_num(self.values(entry_key(order, True, language[miss], gram[miss] >> 8)))
        bits[open_] += 8
        return bits


def variety(data: np.ndarray) -> float:
    """The share of distinct ones among a text's n-grams of ``VARIETY_BYTES`` bytes; 1 for shorter texts."""
    starts = np.arange(len(data) - VARIETY_BYTES + 1)
    if not len(starts):
        return 1.0
    found = np.sort(span_hashes(prefix_sums(data), starts, starts + VARIETY_BYTES))
    return (1 + np.count_nonzero(found[1:] != found[:-1])) / len(found)


def scores(texts: list[bytes | None], langs: list[str | None], model: Model) -> tuple[list[float | None], ...]:
    """Perplexity per byte of each text and of its least likely words, and its variety; None without words."""
    data = [normal(t) for t in texts]
    found = [grams(d) for d in data]
    sizes = [len(f) for f in found]
    keys = np.concatenate(found) | np.repeat([language_key(x) << 32 for x in langs], sizes)
    kinds, place = np.unique(keys, return_inverse=True)
    bits = model.surprise(kinds & 0xFFFFFFFF, kinds >> 32)[place]
    whole, peak, varieties = [], [], []
    for d, b in zip(data, np.split(bits, np.cumsum(sizes)[:-1])):
        d = d[ORDER - 1:]
        if len(d) < 2:
            whole.append(None)
            peak.append(None)
            varieties.append(None)
            continue
        varieties.append(variety(d))
        whole.append(float(2 ** b.mean()))
        ends = np.flatnonzero(d == 0x20)
        starts = np.append(0, ends[:-1] + 1)
        # Numbers, addresses and the like are no words; they say nothing about how a text is written.
        length = ends - starts
        letters = np.add.reduceat(LETTERS[d], starts) >= np.maximum(length - 1, 1)
        mean = (np.add.reduceat(b, starts) / (length + 1))[letters & (length > 2)]
        top = np.partition(mean, len(mean) - PEAK_WORDS)[-PEAK_WORDS:] if len(mean) > PEAK_WORDS else mean
        peak.append(float(2 ** top.mean()) if len(top) else 1.0)
    return whole, peak, varieties


def score(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``peak_perplexity`` and ``variety`` of every row of ``docs``."""
    def run(batches):
        model = Model(folder)
        for part in slices(batches, slice_bytes=SLICE_BYTES):
            found = scores(utf8(part), part.column("lang").to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), *(pa.array(s, pa.float64()) for s in found)],
                ["doc_id", "lang", "perplexity", "peak_perplexity", "variety"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        run, "doc_id long, lang string, perplexity double, peak_perplexity double, variety double")


def thresholds(scored: DataFrame, trusted: DataFrame) -> dict[str | None, dict[str, float]]:
    """Bounds per language, from the scores of the ``trusted`` documents; None holds those of all languages.

    Upper bounds come from the documents marked ``held_out``, which the model
    does not know; the lower ones from all, as known texts score lowest. A
    language's quantiles are averaged with those of all languages, taken
    relative to the language's median, which count as much as ``PRIOR`` documents.
    """
    new = F.when(F.col("held_out"), F.col("perplexity")), F.when(F.col("held_out"), F.col("peak_perplexity"))
    trusted = scored.join(trusted, "doc_id").where("perplexity is not null").select(
        "lang", F.col("perplexity").alias("low"), new[0].alias("high"), new[1].alias("peak"), "variety")
    shares = {"low": LOWEST, "high": HIGHEST, "peak": HIGHEST_PEAK, "variety": LOWEST_VARIETY}

    def quantiles(of):
        return [F.percentile_approx(of(b), F.lit(share)).alias(b) for b, share in shares.items()]

    of_all = trusted.agg(*quantiles(F.col)).first().asDict()
    if None in of_all.values():
        return {None: dict.fromkeys(shares)}
    middle = trusted.groupBy(F.col("lang").alias("l")).agg(*(F.median(b).alias(f"{b}_middle") for b in shares))
    relative = trusted.join(middle, F.col("lang").eqNullSafe(F.col("l"))).agg(
        *quantiles(lambda b: F.col(b) / F.col(f"{b}_middle"))).first()
    own = trusted.where("lang is not null").groupBy("lang").agg(
        *quantiles(F.col), *(F.median(b).alias(f"{b}_middle") for b in shares), *(F.count(b).alias(f"{b}_n") for b in shares))

    def blend(r, b):
        n = r[f"{b}_n"]
        return (n * r[b] + PRIOR * relative[b] * r[f"{b}_middle"]) / (n + PRIOR) if n else of_all[b]

    return {r["lang"]: {b: blend(r, b) for b in shares} for r in own.collect()} | {None: of_all}  # a row per language


def accepts(bounds: dict, lang: str | None, whole: float | None, peak: float | None, variety: float | None) -> bool:
    b = bounds.get(lang, bounds[None])
    if whole is None or b["low"] is None:
        return whole is not None
    return b["low"] <= whole <= b["high"] and peak <= b["peak"] and variety >= b["variety"]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[str, DataFrame, dict]:
    """Train on nine tenths of the trusted documents and set the bounds on the others.

    Trusted are the documents that ``labels`` (``doc_id``, ``quality``,
    ``toxic``) calls good and not toxic in every row it has for them. Gives the
    model's folder, the stored scores of all documents, and the bounds.
    """
    trusted = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(F.coalesce(F.col("quality") == 1, F.lit(False)) & F.coalesce(F.col("toxic") == 0, F.lit(False))).alias("good")
    ).where("good and doc_id is not null").withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    # The labels grow with the corpus, so they are merged, never broadcast, at any size.
    known = trusted.where("not held_out").select("doc_id").hint("merge")
    folder = train(texts.join(known, "doc_id", "left_semi"))
    scored = written(score(texts, folder), "scores")
    return folder, scored, thresholds(scored, trusted.select("doc_id", "held_out"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``lang``, ``perplexity``, ``peak_perplexity`` and ``accepted``.

    Texts that are null, empty or blank have no perplexity and are not accepted.
    A language without trusted documents, or a null one, is judged by the
    bounds of all languages together; without any trusted document every text
    with words is accepted. Repeated rows are scored alike, and other columns
    are ignored.
    """
    _, scored, bounds = fit(docs, labels)
    rows = [(lang, b["low"], b["high"], b["peak"], b["variety"]) for lang, b in bounds.items() if lang is not None]
    by_language = F.broadcast(docs.sparkSession.createDataFrame(
        rows, "lang string, low double, high double, peak double, least_variety double"))
    of_all = {k: F.lit(v).cast("double") for k, v in bounds[None].items()}
    low, high, peak = (F.coalesce(k, of_all[k]) for k in ("low", "high", "peak"))
    fits = F.col("perplexity").between(low, high) & (F.col("peak_perplexity") <= peak) & (
        F.col("variety") >= F.coalesce("least_variety", of_all["variety"]))
    return scored.join(by_language, "lang", "left").select(
        "doc_id", "lang", "perplexity", "peak_perplexity",
        (F.col("perplexity").isNotNull() & F.coalesce(fits, F.lit(True))).alias("accepted"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` accepts, with all their columns."""
    folder, _, bounds = fit(docs, labels)

    def keep(batches):
        model = Model(folder)
        for part in slices(batches, slice_bytes=SLICE_BYTES):
            langs = part.column("lang").to_pylist()
            judged = zip(langs, *scores(utf8(part), langs, model))
            yield part.filter(pa.array([accepts(bounds, *j) for j in judged], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
