"""License wording found by matching texts against marked-up templates.

A template is license wording in which ``[...]`` marks an optional region and
``{n}`` a replaceable one of up to n words. Each template compiles to an
automaton over words; a place in a text is accepted when all mandatory words
follow each other exactly, with only optional and replaceable regions differing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.words import words


@dataclass(frozen=True)
class Template:
    label: str
    wording: str


# Short statements whose places a report counts one by one.
STATEMENTS = {
    "mit-statement": Template("mit", "under the mit license"),
    "apache-2-statement": Template("apache-2", "apache license version 2"),
    "cc-by-nc-statement": Template("cc-by-nc", "cc by nc"),
}

# Whole licenses: others open with the same words and then set different conditions.
MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files [the software] to deal in the software without restriction including without limitation the
rights to use copy modify merge publish distribute sublicense and [or] sell copies of the software and to permit
persons to whom the software is furnished to do so subject to the following conditions {1} the above copyright
notice and this permission notice [including the next paragraph] shall be included in all copies or substantial
portions of the software {1} the software is provided as is without warranty of any kind express or implied
including but not limited to the warranties of merchantability fitness for a particular purpose and
[noninfringement] [non infringement] in no event shall {20} be liable for any claim damages or other liability
whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use
or other dealings in the software"""
BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met {1} redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer {1} redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution [{1} all advertising materials mentioning features or use of this software must display the following
acknowledgement this product includes software developed by {20}] [{1} neither the name of {20} nor the names of
[its] [other] contributors may be used to endorse or promote products derived from this software without specific
prior written permission] [{1} the name of {20} may not be used to endorse or promote products derived from this
software without specific prior written permission] this software is provided by {20} as is and any express or
implied warranties including but not limited to the implied warranties of merchantability and fitness for a
particular purpose are disclaimed in no event shall {20} be liable for any direct indirect incidental special
exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of
use data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software even
if advised of the possibility of such damage"""
ISC = """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
granted provided that the above copyright notice and this permission notice appear in all copies the software is
provided as is and {20} [disclaims] [disclaim] all warranties with regard to this software including all implied
warranties of merchantability and fitness in no event shall {20} be liable for any special direct indirect or
consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of
contract negligence or other tortious action arising out of or in connection with the use or performance of this
software"""

# Notices of public licenses, with their optional and replaceable regions.
NOTICES = {
    "mit-notice": Template("mit", "[released] [licensed] under the [terms of the] mit license"),
    "mit-permission": Template("mit", MIT),
    "apache-2-notice": Template("apache-2", "licensed under the apache license version 2 [0] [the license]"),
    "gpl-notice": Template("gpl", "[licensed] under the [terms of the] gnu general public license [version {2}]"),
    "lgpl-notice": Template("lgpl", "under the [terms of the] gnu lesser general public license [version {2}]"),
    "agpl-notice": Template("agpl", "under the [terms of the] gnu affero general public license [version {2}]"),
    "mpl-2-notice": Template("mpl-2", "subject to the terms of the mozilla public license v [2 0]"),
    "bsd-redistribution": Template("bsd", BSD),
    "isc-permission": Template("isc", ISC),
    "cc-by-nc-notice": Template("cc-by-nc", "licensed under [a] [creative commons] [cc] by nc [{2}] [license]"),
    "cc-by-sa-notice": Template("cc-by-sa", "licensed under [a] [creative commons] [cc] by sa [{2}] [license]"),
}

class Automaton:
    """A template as states with word steps, wildcard steps and free steps; the last state accepts."""

    def __init__(self, wording: str) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        opened = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", wording):
            state = len(self.steps) - 1
            if part == "[":
                opened.append(state)
                self._add()
                self.free[state].append(state + 1)
            elif part == "]":
                self._add()
                self.free[state].append(state + 1)
                self.free[opened.pop()].append(state + 1)
            elif part[0] == "{":
                first, n = state, int(part[1:-1])
                for i in range(n):
                    self.any[first + i] = self._add()
                for i in range(n):
                    self.free[first + i].append(first + n)
            else:
                self.steps[state][part.encode()] = self._add()
        self.start = self._reach({0})
        self.first_words = {w for s in self.start for w in self.steps[s]}

    def _add(self) -> int:
        self.steps.append({})
        self.any.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> set[int]:
        reached, waiting = set(states), list(states)
        while waiting:
            new = [s for s in self.free[waiting.pop()] if s not in reached]
            reached.update(new)
            waiting += new
        return reached

    def longest(self, text: list[bytes], start: int) -> int:
        """Words of the longest accepted wording from ``start`` on; 0 if none is."""
        states, length, accepted = self.start, 0, 0
        while states and start + length < len(text):
            word = text[start + length]
            after = {self.steps[s][word] for s in states if word in self.steps[s]}
            states = self._reach(after | {self.any[s] for s in states if self.any[s] is not None})
            length += 1
            if len(self.steps) - 1 in states:
                accepted = length
        return accepted


def match_templates(docs: DataFrame, templates: dict[str, Template]) -> DataFrame:
    """Every place in each ``text`` of ``docs`` where a template's wording stands.

    Gives one row per row of ``docs``: ``doc_id``, ``n_words`` and ``matches``
    (template, label, first word counted from 0, number of words; the longest
    wording from each first word). Null, empty and wordless texts have no words
    and no matches; other columns are ignored.
    """
    def run(batches):
        automata = [(name, t.label, Automaton(t.wording)) for name, t in templates.items()]
        by_word: dict[bytes, list] = {}
        for entry in automata:
            for w in entry[2].first_words:
                by_word.setdefault(w, []).append(entry)
        for part in slices(batches):
            counts, matches = [], []
            for text in map(words, utf8(part)):
                counts.append(len(text))
                starts = () if by_word.keys().isdisjoint(text) else [i for i, w in enumerate(text) if w in by_word]
                matches.append([{"template": name, "label": label, "first_word": i, "length": n}
                                for i in starts for name, label, a in by_word[text[i]] if (n := a.longest(text, i))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(matches, MATCHES)],
                ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, "
             "matches array<struct<template: string, label: string, first_word: long, length: long>>")


MATCHES = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                              ("length", pa.int64())]))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: places of the short statements, labels found, and how much of it is license text.

    ``base_labels`` come from the short statements, ``labels`` from all
    templates. ``score`` is the share of the document's words that matched
    wording covers; a document without words has 0.
    """
    base = F.filter("matches", lambda m: m["template"].isin(*STATEMENTS))
    starts = F.transform(base, lambda m: m["first_word"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    covered = F.array_size(F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["first_word"], m["first_word"] + m["length"] - 1)))))
    return match_templates(docs, STATEMENTS | NOTICES).select(
        "doc_id", "n_words", F.array_size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"))
