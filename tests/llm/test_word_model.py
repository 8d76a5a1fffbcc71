"""The word model against plain counts, and its gain on texts it has not seen."""

from __future__ import annotations

import random
from collections import Counter
from math import isclose, log10

import numpy as np
from opslens.llm import word_model
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, kind string, n long"


def corpus():
    """Made-up texts in which words follow each other with a pattern, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(120):
        at, text = rng.randrange(200), []
        for _ in range(rng.randint(5, 200)):
            text.append(words[at])
            at = (7 * at + rng.randrange(3)) % 200
        rows.append((i, " ".join(text)))
    long_text = " ".join(rng.choice(words) for _ in range(60_000))
    rows += [(120, None), (121, ""), (122, " \t\n "), (123, "x" * 50_000), (124, long_text), (125, "W1 w1 W1\tÉ é"), (126, rows[0][1])]
    return [(i, t, "k", 0) for i, t in rows]


def scored(docs):
    return word_model.word_model_scores(docs, held_out=F.col("doc_id") % 7 == 2, tuning=F.col("doc_id") % 7 == 3)


def test_counts_and_base_scores_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(word_model, "SLICE_TOKENS", 3000)  # so that texts span slices, and slices shards
    monkeypatch.setattr(word_model, "SHARD_TOKENS", 20_000)
    monkeypatch.setattr(word_model, "PIECE_BYTES", 5000)
    rows = corpus()
    got = {r["doc_id"]: r for r in scored(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    trained = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total, distinct = sum(trained.values()), len(trained)
    assert got.keys() == tokens.keys()
    for i, text in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            i % 7 == 2, len(text), sum(trained[w] > 0 for w in text), total)
        assert isclose(r["base_score"], sum(log10((trained[w] + 1) / (total + distinct + 1)) for w in text), rel_tol=1e-9)
    unseen = [r for r in got.values() if r["held_out"] and r["n_tokens"] > 1 and r["doc_id"] < 120]
    assert sum(r["score"] for r in unseen) > 0.7 * sum(r["base_score"] for r in unseen)


def test_slices_do_not_change_the_scores(spark, monkeypatch):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    whole = {r["doc_id"]: r["score"] for r in scored(docs.coalesce(1)).collect()}
    monkeypatch.setattr(word_model, "SLICE_TOKENS", 1000)
    monkeypatch.setattr(word_model, "PIECE_BYTES", 2000)
    cut = {r["doc_id"]: r["score"] for r in scored(docs.repartition(5)).collect()}
    assert all(isclose(whole[i], cut[i], rel_tol=1e-6) for i in whole)


def test_pairs_seen_in_training_are_likelier_than_unknown_words(spark):
    train = [(i, t, "k", 0) for i, t in enumerate(["a b a c", "a b", "c a d", "b b a", "a d c"])]
    ask = [(100 + i, f"a {w}", "k", 0) for i, w in enumerate(["a", "b", "c", "d", "unknown"])]
    rows = {r["doc_id"]: r["score"] for r in word_model.word_model_scores(
        spark.createDataFrame(train + ask, SCHEMA), held_out=F.col("doc_id") >= 100, tuning=F.col("doc_id") % 3 == 0).collect()}
    assert all(np.isfinite(score) and score < 0 for score in rows.values())
    assert min(rows[101], rows[102], rows[103]) > rows[104]


def test_mixture_weights_find_the_mixture_they_were_drawn_from():
    rng = np.random.default_rng(2)
    pair, word, even = np.array([0.9, 0.05, 0.05]), np.array([0.1, 0.8, 0.1]), 1 / 3
    drawn = rng.choice(3, 200_000, p=0.5 * pair + 0.3 * word + 0.2 * even)
    cells = [(4, int((drawn == i).sum()), pair[i], word[i]) for i in range(3)]
    found = word_model.mixture(cells, even)[4]
    likely = found[0] * pair + found[1] * word + found[2] * even
    assert np.allclose(likely, np.bincount(drawn) / len(drawn), atol=0.01)
    assert np.isclose(found.sum(), 1)


def test_an_empty_table_and_missing_ids(spark):
    assert scored(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = scored(spark.createDataFrame([(None, "a b", "k", 0), (None, "c", "k", 0), (1, "a", "k", 0)], SCHEMA)).collect()
    assert {(r["doc_id"], r["n_tokens"]) for r in rows} == {(None, 5), (1, 2)}
