"""Personal data and secrets in texts, replaced by made-up values of the same kind.

A surrogate is the original with its letters and digits permuted under a secret
key: vowels become vowels and consonants consonants of the same script and case,
digits stay digits, and everything that gives a value its format stays in
place. Known first names become others of the same gender, in an order that the
key decides. Because each replacement is a permutation of all values of one
format, equal values have equal surrogates everywhere and different values have
different ones, without any exchange between tasks; ``collisions`` checks that
on real results.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.batches import slices, utf8
from opslens.llm.storage import written

TITLES = {"male": "Mr Herr Monsieur Señor Sr Don", "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Doña",
          "any": "Dr Prof"}
FIRST_NAMES = {
    "male": """Adam Ahmed Alejandro Antoine Arjun Carlos Chidi Daniel David Diego Emre Felix Hans Hassan Henri Hiroshi Ibrahim
        Ivan Jack James Jean John Jorge Juan Jürgen Karl Kenji Klaus Kwame Louis Luis Lukas Marc Martin Michael Michel Miguel
        Mohammed Mustafa Omar Pablo Paul Pavel Pedro Peter Philippe Pierre Rahul Raj Robert Sergei Stefan Takeshi Thomas Tomasz
        Vijay Vladimir Walter Wei William Wolfgang Yusuf""",
    "female": """Aisha Alice Amina Ana Angela Anjali Anna Ayşe Barbara Camille Carmen Charlotte Chiara Claire Claudia Elena
        Elizabeth Emily Emma Eva Fatima Giulia Greta Heike Isabel Jane Jeanne Julia Katarzyna Keiko Laila Laura Linda Lucía Luisa
        Maria Marie Marta Mary Mei Monika Nathalie Natasha Ngozi Olga Petra Priya Rosa Sabine Sarah Sofía Sophie Sunita Susan
        Svetlana Ursula Yasmin Yuki Zeynep""",
}
GENDER = {name: gender for gender, names in FIRST_NAMES.items() for name in names.split()}
# Words that make a name before them one of a place or an institution.
PLACES = """Airport Avenue Bay Beach Boulevard Bridge Castle Cathedral Church City College County Creek Falls Foundation Hall
    Harbor Harbour Hill Hospital Hotel Institute Island Lake Library Museum Park Place Prize River Road School Square Stadium
    Station Street Theater Theatre Tower University Valley Allee Brücke Flughafen Gymnasium Kirche Platz Schule Stiftung Straße
    Universität"""
# Letters that may stand for each other, and the digits.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "ñçß", "αεηιουω", "βγδζθκλμνξπρσςτφχψ",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "0123456789"]
CLASS_OF = {c: a for low in ALPHABETS for a in (low, *([low.upper()] if len(low.upper()) == len(low) and low[0] != "0" else []))
            for c in a}
HEX_PARTS = ["0123456789", "abcdef", "ABCDEF"]
HEX = {c: a for a in ("0123456789abcdef", "0123456789ABCDEF") for c in a}

NAME = r"[^\W\d_a-zß-ÿ][^\W\d_]+"
PLACE = "|".join(PLACES.split())
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)+"),
    "secret": re.compile(r"""(?ix)(?:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s*[=:]\s*["']?)
                             (?P<value>[^\s"']{8,}) | \b(?P<hex>(?=\w*\d)(?=\w*[a-f])[0-9a-f]{32,})\b"""),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "ipv6": re.compile(r"(?i)(?<![\w:.])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}"
                       r"|[1-9a-f][0-9a-f]{3}(?::[0-9a-f]{1,4}){0,6}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?)(?![\w:])"),
    "ssn": re.compile(r"(?<![\w-])(?!000|666|9)\d{3}([ -])(?!00)\d\d\1(?!0000)\d{4}(?![\w-])"),
    "card": re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w(+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?|0\d{1,4}[ ./-])"
                        r"\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)"
                        r"|(?<![\w(+.-])(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}(?![\w-])"),
    "name": re.compile(rf"\b(?P<title>{'|'.join(' '.join(TITLES.values()).split())})\b\.?\s(?P<names>{NAME}(?:[ -]{NAME}){{0,2}})"),
    # Without a title, a known first name tells a person, unless the whole names a place.
    "person": re.compile(rf"\b(?=[^\W\d_a-zß-ÿ])(?P<first>{'|'.join(GENDER)})"
                         rf"(?P<rest>(?:-{NAME})? (?:[A-Z]\. ?)?(?!(?:{PLACE})\b){NAME}(?:-{NAME})?)\b(?![ -](?:{PLACE})\b)"),
}


BARE_NAME = re.compile(rf"\b{NAME}\b")
BLANK = "\0"


class Surrogates:
    """Replacements for values, the same ones for the same ``key``."""

    def __init__(self, key: str) -> None:
        self._key = hashlib.blake2b(key.encode()).digest()
        self.of = lru_cache(100_000)(self._of)
        self._next_name = {}
        for gender, names in FIRST_NAMES.items():
            circle = sorted(names.split(), key=lambda name: self._number(gender, name))
            self._next_name |= zip(circle, circle[1:] + circle[:1])

    def digest(self, text: str) -> str:
        """Tells originals apart without giving them away."""
        return f"{self._number('original', text):032x}"

    def _number(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self._key, digest_size=16).digest())

    def _permuted(self, kind: str, text: str, classes: list[str | None]) -> str:
        """Permute all texts of one format: letters of each class in the places where ``text`` has one."""
        places = [i for i, c in enumerate(classes) if c]
        middle = (len(places) + 1) // 2
        halves = [places[:middle], places[middle:]]
        shape = kind, tuple(c or text[i] for i, c in enumerate(classes))
        sizes, values = [1, 1], [0, 0]
        for h, half in enumerate(halves):
            for i in half:
                sizes[h] *= len(classes[i])
                values[h] = values[h] * len(classes[i]) + classes[i].index(text[i])
        for turn in range(8):
            h = turn % 2
            values[h] = (values[h] + self._number(shape, turn, values[1 - h])) % sizes[h]
        out = list(text)
        for h, half in enumerate(halves):
            for i in reversed(half):
                values[h], place = divmod(values[h], len(classes[i]))
                out[i] = classes[i][place]
        return "".join(out)

    def _of(self, kind: str, text: str) -> str:
        if kind == "ip":
            octets = [chr(int(o)) for o in text.split(".")]
            every = "".join(map(chr, range(256)))
            return ".".join(str(ord(o)) for o in self._permuted(kind, "".join(octets), [every] * 4))
        if kind == "last" or kind.startswith("first-"):  # one way for both, as many names are either
            if text in GENDER:
                return self._next_name[text]
            # The last letter often tells the gender, so it stays. Known names are taken, so the walk goes on past them.
            new = self._permuted("name", text, [*map(CLASS_OF.get, text[:-1]), None])
            while new in GENDER:
                new = self._permuted("name", new, [*map(CLASS_OF.get, new[:-1]), None])
            return new
        if kind == "card":
            digits = [int(c) for c in text if c.isdigit()]
            body, last = text[:-1], (digits[-1] - check_digit(digits[:-1])) % 10
            body = self._permuted(kind, body, [CLASS_OF.get(c) for c in body])
            return body + str((check_digit([int(c) for c in body if c.isdigit()]) + last) % 10)
        if kind == "secret" and len({id(HEX.get(c)) for c in text if not c.isdigit()}) == 1 and all(c in HEX for c in text):
            return self._permuted(kind, text, [HEX[next(c for c in text if not c.isdigit())]] * len(text))
        if kind == "ipv6":
            return self._permuted(kind, text, [next((a for a in HEX_PARTS if c in a), None) for c in text])
        classes = [CLASS_OF.get(c) for c in text]
        if kind == "email":  # the top-level domain stays
            classes[text.rindex("."):] = [None] * (len(text) - text.rindex("."))
        if kind == "phone":  # so do the country code and leading zeros, and a first digit that is none
            fixed = re.match(r"\+\d{1,3}(?=\D)|\+\d|0+|[1-9]?", text).end()
            classes[:fixed] = [None] * fixed
        return self._permuted(kind, text, classes)


def check_digit(digits: list[int]) -> int:
    """The digit that completes a card number."""
    doubled = (sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def find(text: str) -> list[tuple[int, int, str]]:
    """Entities of a text as (start, end, kind), in order and disjoint; earlier kinds of ``PATTERNS`` go first."""
    found: list[tuple[int, int, str]] = []
    rest = text  # with what is already found blanked out
    has_digit = re.search(r"\d", text) is not None
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind in ("ip", "ssn", "card", "phone") and not has_digit or (
                kind == "ipv6" and ":" not in text):
            continue
        new = []
        for m in pattern.finditer(rest):
            if kind == "secret":
                new.append((*m.span("value" if m["value"] else "hex"), kind))
            elif kind == "name":
                gender = next(g for g, titles in TITLES.items() if m["title"] in titles.split())
                names = list(re.finditer(NAME, m["names"]))
                for i, n in enumerate(names):
                    first = len(names) > 1 and i == 0
                    known = GENDER.get(n[0], "male")
                    new.append((m.start("names") + n.start(), m.start("names") + n.end(),
                                f"first-{gender if gender != 'any' else known}" if first else "last"))
            elif kind == "person":
                new.append((*m.span("first"), f"first-{GENDER[m['first']]}"))
                new += [(m.start("rest") + n.start(), m.start("rest") + n.end(), "last") for n in re.finditer(NAME, m["rest"])]
            else:
                new.append((*m.span(), kind))
        if new:
            rest = blanked(rest, new)
        found += new
    # A person named once in full or with a title is the same one where the bare name stands.
    names = {text[a:b]: kind for a, b, kind in found if kind == "last" or kind.startswith("first-")}
    if names:
        found += [(*m.span(), names[m[0]]) for m in BARE_NAME.finditer(rest) if m[0] in names]
    return sorted(found)


def blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with ``spans``, which are in order, blanked out."""
    parts, at = [], 0
    for start, end, _ in spans:
        parts += [text[at:start], BLANK * (end - start)]
        at = end
    return "".join([*parts, text[at:]])


def replaced(text: str, surrogates: Surrogates) -> tuple[str, list[dict]]:
    """The text with surrogates, and what was replaced where."""
    parts, entities, at = [], [], 0
    for start, end, kind in find(text):
        new = surrogates.of(kind, text[start:end])
        parts += [text[at:start], new]
        entities.append({"kind": kind, "start": start, "end": end, "surrogate": new,
                         "original": surrogates.digest(text[start:end])})
        at = end
    return "".join([*parts, text[at:]]), entities


ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string()),
                               ("original", pa.string())]))
ENTITIES_COLUMN = "array<struct<kind: string, start: int, end: int, surrogate: string, original: string>>"


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; its other columns stay as they are, whatever their names.

    Null and empty texts stay so. Repeated rows are treated alike.
    """
    def run(batches):
        surrogates = Surrogates(key)
        for part in slices(batches):
            texts = [None if t is None else replaced(t.decode(), surrogates)[0] for t in utf8(part)]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def surrogate_report(docs: DataFrame, key: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the new ``text`` and its ``entities``, originals named by a keyed digest only.

    Null and empty texts stay so and have no entities. Repeated rows are treated alike; other columns are left out.
    """
    def run(batches):
        surrogates = Surrogates(key)
        for part in slices(batches):
            done = [(None, []) if t is None else replaced(t.decode(), surrogates) for t in utf8(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], ENTITIES)],
                ["doc_id", "text", "entities"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, text string, entities {ENTITIES_COLUMN}")


def checked_report(docs: DataFrame, key: str) -> DataFrame:
    """``surrogate_report``, stored, with the number of ``collisions`` in all of it beside every row."""
    report = written(surrogate_report(docs, key), "surrogates")
    return report.withColumn("n_collisions", collisions(report).agg(F.count(F.lit(1))).scalar())


def collisions(report: DataFrame) -> DataFrame:
    """Surrogates of ``surrogate_report`` that stand for more than one original; none should."""
    found = report.select(F.explode("entities").alias("e")).select("e.*").select("surrogate", "original").distinct()
    return found.groupBy("surrogate").count().where("count > 1")
