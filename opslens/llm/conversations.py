"""Repair of chat transcripts at the least cost, with an audit of every edit.

A repaired conversation is empty, or an optional system message followed by turns
of user and assistant. Blank and repeated messages have to go. What else happens is
decided by dynamic programming over role and fault of each message, written as one
letter. Spark finds the letter pairs that are most frequent in all conversations and
replaces them by symbols, round after round (Re-Pair). For every symbol a min-plus
matrix holds the cheapest edits between any two states of the role pattern, made from
those of its two parts. Conversations share these matrices, and as products may be
taken in any order, a long conversation costs a few products.

Message texts stay out of all this: rows are sorted, cut and joined by the digest of
their text, and meet their texts once more at the end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import lru_cache, reduce
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import written

RULE_ROUNDS, RULES_PER_ROUND = 12, 32
FIRST_SYMBOL = 0x4E00  # symbols of rules are characters from here on
WHITE_SPACE = " \t\n\x0b\x0c\r"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; a truncated message that stays adds the last
SOUND, BLANK, DUPLICATE, CUT = range(4)  # faults
ROLES = "sua"  # initials of system, user and assistant; any other role comes fourth
# Role initials that may follow each state: nothing yet, system, user, assistant.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
FINAL = (0, 3)
LEGAL = {"su", "ua", "au"}


def letter(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


# Edits as ropes: strings, or (length, left, right). Concatenation copies nothing.

def length(rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def joined(left, right):
    return left + right if length(left) + length(right) < 16 and isinstance(left, str) and isinstance(right, str) else (
        length(left) + length(right), left, right)


def text_of(rope) -> str:
    out, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            open_ += part[:0:-1]
    return "".join(out)


def precedes(a, b) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        p, q = left.pop(), right.pop()
        if p is q:
            continue
        if isinstance(p, str) and isinstance(q, str):
            n = min(len(p), len(q))
            if p[:n] != q[:n]:
                return p < q
            left += [p[n:]] if p[n:] else []
            right += [q[n:]] if q[n:] else []
        elif isinstance(q, str) or not isinstance(p, str) and p[0] >= q[0]:
            left += p[:0:-1]
            right.append(q)
        else:
            right += q[:0:-1]
            left.append(p)
    return bool(right)


# Transfer matrices: {(state before, state after): (cost, edits)}.

def better(matrix: dict, step: tuple[int, int], cost: int, edits) -> None:
    known = matrix.get(step)
    if known is None or cost < known[0] or cost == known[0] and precedes(edits, known[1]):
        matrix[step] = cost, edits


def times(a: dict, b: dict) -> dict:
    out: dict = {}
    for ((start, middle), (cost, edits)), ((again, end), (more, rest)) in product(a.items(), b.items()):
        if middle == again:
            known = out.get((start, end))
            if known is None or cost + more <= known[0]:
                better(out, (start, end), cost + more, joined(edits, rest))
    return out


STAY = {(s, s): (0, "") for s in NEXT}
ONE_MORE = {(s, to): (INSERT, "I") for s, steps in NEXT.items() for role, to in steps.items() if role != "s"}
INSERTS = {}
for _matrix in (STAY, ONE_MORE, times(ONE_MORE, ONE_MORE)):  # a third insertion would only return to an earlier state
    for _step, _edit in _matrix.items():
        better(INSERTS, _step, *_edit)


class Summary(NamedTuple):
    """What a run of messages contributes, whatever stands around it."""

    first: int
    last: int
    illegal: int
    faults: tuple[int, ...]
    edits: dict


def legal(role: int, following: int) -> bool:
    return (ROLES + " ")[role] + (ROLES + " ")[following] in LEGAL


def of_letter(symbol: str) -> Summary:
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    edits = {(s, s): (DELETE, "D") for s in NEXT}
    if fault in (SOUND, CUT):
        extra = TRUNCATED if fault == CUT else 0
        for state, steps in NEXT.items():
            for initial, to in steps.items():
                if ROLES[role:role + 1] == initial:
                    better(edits, (state, to), extra, "K")
                elif initial != "s":
                    better(edits, (state, to), REROLE + extra, "R")
    return Summary(role, role, 0, tuple(int(fault == f) for f in range(4)), times(INSERTS, edits))


def followed(a: Summary, b: Summary) -> Summary:
    return Summary(a.first, b.last, a.illegal + b.illegal + (not legal(a.last, b.first)),
                   tuple(map(sum, zip(a.faults, b.faults))), times(a.edits, b.edits))


def encode(letters: str, rules: list[str]) -> str:
    for i, pair in enumerate(rules):
        letters = letters.replace(pair, chr(FIRST_SYMBOL + i))
    return letters


class Solver:
    """Cheapest repairs of letter sequences, with one summary for each rule of the grammar."""

    def __init__(self, rules: list[str]) -> None:
        self._rules = rules
        self._known = {letter(r, f): of_letter(letter(r, f)) for r in range(4) for f in range(4)}
        for i, (left, right) in enumerate(rules):
            self._known[chr(FIRST_SYMBOL + i)] = followed(self._known[left], self._known[right])
        self._short = lru_cache(1 << 16)(self._solve)

    def solve(self, letters: str) -> tuple[tuple[int, ...], int, int, str]:
        """Numbers of each fault and of illegal neighbours, the least cost, and the edits' initials."""
        return self._short(letters) if len(letters) <= 64 else self._solve(letters)

    def _solve(self, letters: str):
        parts = [self._known[s] for s in encode(letters, self._rules)]
        while len(parts) > 1:  # neighbours first, so that ropes stay shallow
            parts = [followed(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        best: dict = {}
        for (start, end), edit in times(parts[0].edits, INSERTS).items():
            if start == 0 and end in FINAL:
                better(best, (0, 0), *edit)
        cost, edits = best[0, 0]
        return parts[0].faults, parts[0].illegal, cost, text_of(edits)


def frequent_pairs(sequences: DataFrame) -> list[str]:
    """Rules of a grammar for all ``letters``: the pair that each further symbol stands for."""
    distinct, rules = written(sequences.groupBy("letters").count(), "letter-sequences"), []
    for _ in range(RULE_ROUNDS):
        def pairs(batches, rules=tuple(rules)):
            found = Counter()
            for batch in batches:
                for letters, n in zip(*(c.to_pylist() for c in batch.columns)):
                    symbols = encode(letters, rules)
                    for pair in map("".join, zip(symbols, symbols[1:])):
                        found[pair] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["pair", "n"])

        counted = distinct.mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        lefts, rights = set(), set()
        for (left, right), _ in counted.orderBy(F.desc("n"), "pair").limit(RULES_PER_ROUND).collect():
            if left not in rights and right not in lefts:  # pairs of one round never overlap
                lefts.add(left)
                rights.add(right)
                rules.append(left + right)
        if not lefts:
            break
    return rules


def fragments(batches):
    """Sorted rows of a task as runs of one conversation, none longer than a batch."""
    task, made = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        edges = np.cumsum([0, *(sum(1 for _ in run) for _, run in groupby(ids))])
        letters = batch.column("letters").to_pylist()
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), batch.column(c)) for c in ("turn", "role", "digest", "copies")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in edges[:-1]], pa.int64()), pa.array(task + made + np.arange(len(edges) - 1)),
             pa.array(["".join(letters[a:b]) for a, b in zip(edges, edges[1:])], pa.string()), *lists],
            ["conv_id", "fragment", "letters", "turns", "roles", "digests", "copies"])
        made += len(edges) - 1


def audits(rules: list[str]):
    """Solve whole conversations, and tell each of their fragments its part of the edits."""
    def run(batches):
        solver = Solver(rules)
        for batch in batches:
            rows = []
            for conv_id, parts in zip(*(c.to_pylist() for c in batch.columns)):
                letters = "".join(p["letters"] for p in parts)
                (_, blank, duplicate, truncated), illegal, cost, audit = solver.solve(letters)
                timed = [p for p in parts if p["turns"]]
                gaps = timed[-1]["last"] - timed[0]["first"] + 1 - sum(p["turns"] for p in timed) + sum(
                    a["last"] == b["first"] for a, b in zip(timed, timed[1:])) if timed else 0

                code = np.frombuffer(audit.encode(), np.uint8)
                edited = np.flatnonzero(code != ord("I"))  # one edit for each letter, in order
                kept = np.flatnonzero(code != ord("D"))
                system = bool(len(kept)) and audit[kept[0]] == "K" and (
                    letters[np.searchsorted(edited, kept[0])] in (letter(0, SOUND), letter(0, CUT)))
                ends = edited[np.cumsum([len(p["letters"]) for p in parts]) - 1] + 1
                ends[-1] = len(audit)
                starts = np.append(0, ends[:-1])
                shares = [{"fragment": p["fragment"], "edits": audit[a:b], "position": int(np.searchsorted(kept, a)), "system": system}
                          for p, a, b in zip(parts, starts, ends)]
                rows.append({"conv_id": conv_id, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
                             "illegal": illegal, "cost": cost, "audit": audit, "shares": shares})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, AUDITS)
    return run


AUDITS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("shares", pa.list_(pa.struct([("fragment", pa.int64()), ("edits", pa.string()),
                                                                          ("position", pa.int64()), ("system", pa.bool_())])))])
MESSAGES = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                      ("turn", pa.int64()), ("old_role", pa.string()), ("digest", pa.string())])


def edited_messages(batches):
    """The messages that each fragment keeps or gains, without their texts."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            at, position = 0, r["position"]
            places = np.repeat(np.arange(len(r["copies"])), r["copies"])
            for edit in r["edits"]:
                if edit != "I":
                    place, at = places[at], at + 1
                if edit != "D":
                    role = "user" if (position - r["system"]) % 2 == 0 else "assistant"
                    old = (None,) * 3 if edit == "I" else tuple(r[c][place] for c in ("turns", "roles", "digests"))
                    rows.append((r["conv_id"], position, edit, old[1] if edit == "K" else role, *old))
                    position += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), MESSAGES)], schema=MESSAGES)


def matched(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on ``columns``, where a null equals a null."""
    other = right.withColumnsRenamed({c: f"right_{c}" for c in columns})
    on = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in columns])
    return left.join(other, on, how).drop(*[f"right_{c}" for c in columns])


class Repair(NamedTuple):
    report: DataFrame
    messages: DataFrame


def repair(conversations: DataFrame) -> Repair:
    """Repair all conversations (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Messages stand in the order of their turns, those without one first, and ties by
    role and digest of their text. Deleting a message costs 2, another role 1, an empty
    message 5, and keeping a truncated one 5. Of equally cheap repairs the one whose
    audit sorts first is taken.

    ``report`` has a row per conversation: ``gaps`` (turn numbers missing between the
    smallest and the largest), ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` messages (no final ``.``, ``!`` or ``?``), each counted by its first fault,
    ``illegal`` neighbours, ``cost``, and ``audit``: K, R, D or I for every edit.
    ``messages`` has the repaired conversations: ``conv_id``, ``position``, ``role``, ``text``
    and ``edit``.

    A null role or text counts as one space, so its message is no legal one or blank.
    Rows without ``conv_id`` form one conversation. An empty table gives empty results.
    Other columns are ignored.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(ending.isin(".", "!", "?"), SOUND).otherwise(CUT)
    keys = rows.groupBy("conv_id", "turn", "role", "digest", fault.alias("fault")).agg(F.count("*").alias("copies"))
    # Joined by turn too, so a text that fills a conversation is no common key.
    earliest = keys.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn")).withColumn("first", F.lit(True))
    known = matched(keys, earliest, ["conv_id", "role", "digest", "turn"], "left")
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    repeated = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)

    def as_letter(fault):
        return F.char(ord("A") + 4 * role + fault)

    letters = F.concat(as_letter(F.when(F.col("first"), F.col("fault")).otherwise(repeated)),
                       F.repeat(as_letter(repeated), (F.col("copies") - 1).cast("int")))
    order = ["conv_id", "turn", "role", "digest"]
    runs = written(known.select(*order, "copies", letters.alias("letters")).repartitionByRange(*order).sortWithinPartitions(
        *order).mapInArrow(fragments, "conv_id long, fragment long, letters string, turns array<long>, roles array<string>, "
                                      "digests array<string>, copies array<long>"), "conversation-runs")

    part = F.struct("fragment", "letters", F.size(F.array_compact(F.array_distinct("turns"))).alias("turns"),
                    F.array_min("turns").alias("first"), F.array_max("turns").alias("last"))
    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    solved = written(whole.mapInArrow(audits(frequent_pairs(runs)), (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "shares array<struct<fragment:long,edits:string,position:long,system:boolean>>")), "conversation-audits")

    shares = solved.select(F.explode("shares").alias("share")).select("share.*")
    edited = runs.drop("letters").join(shares, "fragment").mapInArrow(
        edited_messages, "conv_id long, position long, edit string, role string, turn long, old_role string, digest string")
    texts = rows.distinct().withColumnRenamed("role", "old_role")
    found = matched(edited.where("edit <> 'I'"), texts, ["conv_id", "turn", "old_role", "digest"]).select(
        "conv_id", "position", "role", "text", "edit")
    added = edited.where("edit = 'I'").select("conv_id", "position", "role", F.lit("").alias("text"), "edit")
    return Repair(solved.drop("shares"), found.unionByName(added))


def fingerprints(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order, joined by newlines, as ``conv_id`` and ``sha256``.

    A hash has to read its text in order: a conversation streams through one task, which holds a batch of it at a time.
    """
    def hashed(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode()
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInArrow(hashed, "conv_id long, sha256 string")
