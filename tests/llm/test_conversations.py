"""Conversation repair against a search over all edits, on made-up and deliberately damaged chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from opslens.llm.conversations import fingerprints, precedes, repair, text_of

SCHEMA = "conv_id long, turn long, role string, text string, letters string, fragment int"
BLANKS = " \t\n\x0b\x0c\r"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def searched(rows):
    """Try every way to keep, change or delete each message, with up to two insertions around it."""
    options = []
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        extra = 5 if fault == "truncated" else 0
        own = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", [(role, text)])] + [(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append([(0, "", []), *((5, "I", [(r, "")]) for r in ("user", "assistant")),
                        (10, "II", [("user", ""), ("assistant", "")])])
        options.append(own)
    options.append([(0, "", []), (5, "I", [("assistant", "")]), (10, "II", [("user", ""), ("assistant", "")])])
    best = None
    for choice in product(*options):
        cost = sum(c for c, _, _ in choice)
        if best is None or cost <= best[0]:
            lines = [line for _, _, part in choice for line in part]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                found = cost, "".join(e for _, e, _ in choice), lines
                best = found if best is None or found[:2] < best[:2] else best
    return best


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "More to say.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    talks = {i: [(rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
             for i in range(60)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    return talks


def test_repairs_equal_a_search_over_all_edits(spark, talks):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # so that conversations span fragments
    try:
        result = repair(spark.createDataFrame(
            [(c, *row, "x", 1) for c, rows in talks.items() for row in rows], SCHEMA).repartition(5))
        report = {r["conv_id"]: r for r in result.report.collect()}
        hashes = dict(map(tuple, fingerprints(result.messages).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert report.keys() == talks.keys()
    for conv_id, rows in talks.items():
        rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        cost, audit, lines = searched(rows)
        faults, turns = faults_of(rows), [r[0] for r in rows if r[0] is not None]
        got = report[conv_id]
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert got["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        text = "\n".join(f"{r}:{x}" for r, x in lines)
        assert hashes.get(conv_id) == (hashlib.sha256(text.encode()).hexdigest() if lines else None)


def test_a_long_conversation_and_many_copies_of_a_row(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Message {i}.", "x", 1) for i in range(30_000)]
    rows += [(2, 0, "user", "Again.", "x", 1)] * 5000 + [(2, 1, "assistant", "Enough.", "x", 1)]
    rows += [(3, 0, "user", "word " * 400_000 + ".", "x", 1), (3, 1, "assistant", "Long.", "x", 1)]
    result = repair(spark.createDataFrame(rows, SCHEMA).repartition(6))
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in result.report.collect()}
    assert got == {1: (0, "K" * 30_000), 2: (2 * 4999, "K" + "D" * 4999 + "K"), 3: (0, "KK")}
    messages = result.messages.where("conv_id = 1").orderBy("position").collect()
    assert [(r["role"], r["text"]) for r in messages] == [(r[2], r[3]) for r in rows[:30_000]]


def test_an_empty_table(spark):
    result = repair(spark.createDataFrame([], SCHEMA))
    assert result.report.collect() == [] and result.messages.collect() == []


def test_ropes_sort_like_their_texts():
    rng = random.Random(4)

    def rope(depth):
        if not depth:
            return rng.choice(["D", "K", "DK", "KDK"])
        left, right = rope(depth - 1), rope(rng.randrange(depth))
        return len(text_of(left)) + len(text_of(right)), left, right

    ropes = [rope(rng.randrange(4)) for _ in range(60)]
    assert all(precedes(a, b) == (text_of(a) < text_of(b)) for a in ropes for b in ropes)
