"""Log probability of texts under a word model, by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood
estimates: that of the pair, that of the word alone, and an even one over all
words. The mixture depends on how often the first word was seen. Its weights are
learned by expectation-maximisation on a part of the training documents whose
counts are first taken out of the estimates.

Spark stores the tokens of the corpus in slices. Every slice sends its distinct
words and pairs, with their counts, to shards by key range; a shard adds them up
and answers each slice with the totals of what it asked for. However common a
word is, a slice sends it once, and no task holds more than a slice or a shard.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.hashing import BASE, mixed
from opslens.llm.storage import written

SLICE_TOKENS = 1 << 19
SHARD_TOKENS = 1 << 21
PIECE_BYTES = 1 << 20  # of a text are split into words at once
ROUNDS = 100  # of expectation-maximisation
UNSEEN, COUNTED, TUNING = 0, 1, 2  # kinds of documents

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
END = np.uint64(xxhash.xxh3_64_intdigest(b" ") & ~1)  # ends every document, and stands before its first word


def pack(values: np.ndarray) -> bytes:
    """Integers compressed with bytes of equal rank side by side."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def word_keys(text: bytes | None):
    """Even 64-bit keys of a text's words, A-Z in lower case, some at a time, then the end."""
    text, start = text or b"", 0
    while start < len(text):
        gap = WHITE_SPACE.search(text, start + PIECE_BYTES)
        stop = gap.start() if gap else len(text)
        found = [xxhash.xxh3_64_intdigest(w) for w in text[start:stop].lower().split()]
        yield np.array(found, np.uint64) & ~np.uint64(1)
        start = stop
    yield np.array([END])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Odd 64-bit keys of word pairs."""
    return mixed(first * np.uint64(BASE) + second) | np.uint64(1)


def token_slices(batches):
    """The tokens of a task's documents, in slices of one kind each; a long document may take several."""
    task, made = TaskContext.get().partitionId() << 32, 0
    held = {kind: [] for kind in (UNSEEN, COUNTED, TUNING)}
    size = dict.fromkeys(held, 0)

    def row(kind):
        nonlocal made
        made += 1
        ids, before, tokens = zip(*held[kind])
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        held[kind], size[kind] = [], 0
        return pa.RecordBatch.from_arrays([
            pa.array([task + made]), pa.array([kind], pa.int32()), pa.array([len(places)]),
            pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, tokens))], pa.list_(pa.int64())),
            pa.array([pack(np.array(before, np.uint64))]), pa.array([pack(np.diff(words, prepend=np.uint64(0)))]),
            pa.array([pack(places.astype(np.uint32))])], ["slice", "kind", "n", "ids", "lengths", "before", "words", "tokens"])

    for part in slices(batches):
        for doc_id, kind, text in zip(part.column("doc_id").to_pylist(), part.column("kind").to_pylist(), utf8(part)):
            last = END
            for tokens in word_keys(text):
                if len(tokens):
                    held[kind].append((doc_id, last, tokens))
                    size[kind] += len(tokens)
                    last = tokens[-1]
                if size[kind] >= SLICE_TOKENS:
                    yield row(kind)
    for kind in held:
        if held[kind]:
            yield row(kind)


def slice_keys(before: bytes, lengths, words: bytes, tokens: bytes):
    """Distinct keys of a slice in order, and where each token, its pair and the word before it stand among them."""
    token = np.cumsum(unpack(words, np.uint64), dtype=np.uint64)[unpack(tokens, np.uint32)]
    previous = np.roll(token, 1)
    previous[np.cumsum(lengths) - lengths] = unpack(before, np.uint64)
    keys, places = np.unique(np.concatenate([token, pair_keys(previous, token), previous]), return_inverse=True)
    return keys, *np.split(places, 3)


def requests(shards: int):
    """Each slice's keys and counts, as one row for each shard of the key range."""
    edges = np.array([i * (1 << 64) // shards for i in range(1, shards)], np.uint64)

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                keys, word, pair, _ = slice_keys(r["before"], np.array(r["lengths"]), r["words"], r["tokens"])
                count = np.bincount(word, minlength=len(keys)) + np.bincount(pair, minlength=len(keys))
                cuts = np.searchsorted(keys, edges)
                rows = [(i, r["slice"], r["kind"], pack(np.diff(k, prepend=np.uint64(0))), pack(n))
                        for i, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(count, cuts))) if len(k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["shard", "slice", "kind", "keys", "counts"])
    return run


def shard_totals(table: pa.Table) -> pa.Table:
    """Answer every slice with the counts of its keys in all training documents, and tuning slices with those in tuning ones.

    A row without a slice holds the shard's numbers of distinct words, of tokens, and of tokens for tuning.
    """
    parts = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
    kinds = table["kind"].to_numpy()
    sizes = list(map(len, parts))
    keys, places = np.unique(np.concatenate(parts), return_inverse=True)
    count = np.concatenate([unpack(n, np.int64) for n in table["counts"].to_pylist()])
    of_kind = np.repeat(kinds, sizes)
    counted, tuned = (np.zeros(len(keys), np.int64) for _ in range(2))
    np.add.at(counted, places, count * (of_kind != UNSEEN))
    np.add.at(tuned, places, count * (of_kind == TUNING))
    is_word = keys & np.uint64(1) == 0
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({
        "slice": pa.array([*table["slice"].to_pylist(), None], pa.int64()),
        "shard": pa.array([*table["shard"].to_pylist(), None], pa.int32()),
        "kind": pa.array([*kinds.tolist(), None], pa.int32()),
        "counted": pa.array([*map(pack, np.split(counted[places], cuts)), None], pa.binary()),
        "tuned": pa.array([*(pack(n) if kind == TUNING else None for kind, n in zip(kinds, np.split(tuned[places], cuts))), None],
                          pa.binary()),
        "numbers": pa.array([None] * len(parts) + [[int(np.count_nonzero(counted[is_word])), int(counted[is_word].sum()),
                                                    int(tuned[is_word].sum())]], pa.list_(pa.int64())),
    })


def counts_of(left: pa.Table, right: pa.Table, *columns: str):
    """Totals for every token of a slice: of its pair, of the word before and of itself."""
    r = left.to_pylist()[0]
    _, word, pair, previous = slice_keys(r["before"], np.array(r["lengths"]), r["words"], r["tokens"])
    right = right.sort_by("shard")
    for name in columns:
        total = np.concatenate([unpack(x, np.int64) for x in right[name].to_pylist()])
        yield total[pair], total[previous], total[word]


def estimates(pair: np.ndarray, previous: np.ndarray, word: np.ndarray, tokens: int):
    """Context bucket of every token, and its likelihood after the word before and by itself."""
    bucket = np.ceil(np.log2(previous + 1.0)).astype(int)  # 0 where the word before was never seen
    return bucket, pair / np.maximum(previous, 1), word / max(tokens, 1)


def octave(x: np.ndarray) -> np.ndarray:
    """Half octaves of positive numbers up to 1, from 0 on; -1 for zero."""
    return np.where(x > 0, np.rint(-2 * np.log2(np.where(x > 0, x, 1))), -1).astype(int)


def mixture(cells: list, even: float) -> np.ndarray:
    """Weights of pair, word and even estimates for each bucket, by expectation-maximisation.

    ``cells`` holds (bucket, tokens, mean pair estimate, mean word estimate). Every
    bucket also counts one token of the average mixture, so none weighs nothing.
    """
    weights = np.full((65, 3), 1 / 3)
    if cells:
        bucket, n, pair, word = (np.array(c, float) for c in zip(*cells))
        bucket = bucket.astype(int)
        likely = np.stack([pair, word, np.full(len(n), even)], axis=1)
        for _ in range(ROUNDS):
            share = weights[bucket] * likely
            share *= (n / share.sum(axis=1))[:, None]
            weights = np.tile(share.sum(axis=0) / n.sum(), (65, 1))
            np.add.at(weights, bucket, share)
            weights /= weights.sum(axis=1, keepdims=True)
    weights = np.maximum(weights, 1e-9)
    weights[0, 0] = 0  # nothing is known after a word never seen
    return weights / weights.sum(axis=1, keepdims=True)


def word_model_scores(documents: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Score every text by a model of those documents for which ``held_out`` is not true.

    Words are runs without ASCII white space, with A-Z in lower case; an end token
    closes each text and counts as one. Training documents for which ``tuning`` is true
    set the weights of the mixture, and count in the final estimates like the others.

    Gives ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (that of the model). A null or empty text is an end token alone. Rows with
    the same ``doc_id`` count as one document, whose tokens are added up, and so do rows
    without one. An empty table gives an empty result. Other columns are ignored.
    """
    kind = F.when(held_out, UNSEEN).when(tuning, TUNING).otherwise(COUNTED)
    corpus = written(documents.select("doc_id", kind.alias("kind"), "text").mapInArrow(
        token_slices, "slice long, kind int, n long, ids array<long>, lengths array<long>, before binary, words binary, tokens binary"),
        "token-slices")
    tokens = corpus.agg(F.sum("n")).first()[0] or 0
    totals = written(
        corpus.mapInArrow(requests(1 + tokens // SHARD_TOKENS), "shard int, slice long, kind int, keys binary, counts binary")
        .groupBy("shard").applyInArrow(
            shard_totals, "slice long, shard int, kind int, counted binary, tuned binary, numbers array<long>"), "totals")
    numbers = totals.where("slice is null").select(*[F.sum(F.col("numbers")[i]) for i in range(3)]).first()
    vocabulary, trained, tuned = (n or 0 for n in numbers)
    even = 1 / (vocabulary + 1)

    def cells(left, right):
        (pair, previous, word), (pair_out, previous_out, word_out) = counts_of(left, right, "counted", "tuned")
        bucket, pair, word = estimates(pair - pair_out, previous - previous_out, word - word_out, trained - tuned)
        kinds, places = np.unique(np.stack([bucket, octave(pair), octave(word)], axis=1), axis=0, return_inverse=True)
        return pa.table({"bucket": kinds[:, 0], "pair_octave": kinds[:, 1], "word_octave": kinds[:, 2],
                         "n": np.bincount(places), "pair": np.bincount(places, pair), "word": np.bincount(places, word)})

    def joined(part):
        return corpus.where(part).groupBy("slice").cogroup(totals.where("slice is not null").where(part).groupBy("slice"))

    # At most one row for each bucket and pair of half octaves, however large the corpus.
    found = joined(F.col("kind") == TUNING).applyInArrow(
        cells, "bucket long, pair_octave long, word_octave long, n long, pair double, word double").groupBy(
        "bucket", "pair_octave", "word_octave").agg(F.sum("n").alias("n"), F.sum("pair").alias("pair"), F.sum("word").alias("word"))
    weights = mixture([(r["bucket"], r["n"], r["pair"] / r["n"], r["word"] / r["n"]) for r in found.collect()], even)

    def scored(left, right):
        pair, previous, word = next(counts_of(left, right, "counted"))
        base = np.log10((word + 1) / (trained + vocabulary + 1))
        known = word > 0
        bucket, pair, word = estimates(pair, previous, word, trained)
        score = np.log10((weights[bucket] * np.stack([pair, word, np.full(len(word), even)], axis=1)).sum(axis=1))
        lengths = np.array(left["lengths"][0].as_py())
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": left["ids"][0].values, "held_out": np.full(len(lengths), left["kind"][0].as_py() == UNSEEN),
            "n_tokens": lengths, "n_known": np.add.reduceat(known.astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)})

    parts = joined(F.lit(True)).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return parts.groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
