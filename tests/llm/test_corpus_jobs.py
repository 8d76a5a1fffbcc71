"""Corpus operators against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from opslens.llm import (
    decontamination, html_text, licenses, near_duplicates, neighbours, packing, pii, quality, repeated_passages,
    token_files,
)
from opslens.llm.storage import new_folder
from opslens.llm.tokens import text_encoder
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, text_hash string, row string, set_id int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repetition, and null, empty and very long ones."""
    rng = random.Random(7)
    base, passage = sentence(rng, 150), sentence(rng, 60)
    near = base.split()
    near[70] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", "  \n", "one", "one two", "été <|endoftext|> x",
             f"{sentence(rng, 30)} {passage} {sentence(rng, 20)}", f"{passage} {sentence(rng, 25)}", "la " * 400,
             sentence(rng, 9000), "x" * 5000, *(sentence(rng, rng.randint(5, 80)) for _ in range(25))]
    return [(None if i == 7 else i // 2 * 2 if i in (20, 21) else i, t, ("en", None)[i % 9 == 8], "h", "r", i)
            for i, t in enumerate(texts)] + [(0, base, "en", "h", "r", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(texts, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer())
    return [[*t.encode(x or "", add_special_tokens=False).ids, end] for x in texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ordered(values):
    return sorted(values, key=repr)


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_token_files_give_back_every_document(spark, docs, rows, scheme):
    folder = scheme + new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, tokenizer(), end_id=2, word_by_word=True)
    got = token_files.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    by_id = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    at = 0
    for row, (doc_id, *_), ids in zip(got, by_id, whole_ids([r[1] for r in by_id], 2), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, row.token_ids) == (doc_id, at, len(ids), checksum(ids), ids)
        at += len(ids)


def test_packing_places_every_token_once(docs, rows):
    pieces = packing.pack(docs, tokenizer(), end_id=1, capacity=256, word_by_word=True, with_ids=True).collect()
    windows = {}
    for p in pieces:
        assert p.length == len(p.token_ids) and p.ids_crc32 == checksum(p.token_ids)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    expected = Counter(t for ids in whole_ids([r[1] for r in rows], 1) for t in ids)
    assert Counter(t for p in pieces for t in p.token_ids) == expected
    assert sum(expected.values()) > 0.95 * 256 * (len(windows) - 3)


def test_differencing_gives_near_equal_windows():
    rng = random.Random(1)
    sizes = [rng.randint(1, 300) for _ in range(200)]
    windows = packing.difference(sizes, 12)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(200)) and max(sums) - min(sums) <= 5
    assert packing.fill_windows([], 10) == [] and len(packing.fill_windows([6, 6, 6], 10)) == 3


def test_near_duplicates_equal_all_pairs(docs, rows):
    def groups(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset()

    sets = [groups(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    expected = []
    for (doc_id, *_), s, x in zip(rows, sets, label):
        ids = [r[0] for r, y in zip(rows, label) if x == y and r[0] is not None]
        component = min(ids, default=None) if s else doc_id
        expected.append((doc_id, len(s), component, doc_id == component))
    got = near_duplicates.near_duplicates(docs, words=3, percent=85)
    assert ordered(tuple(r)[:4] for r in got.collect()) == ordered(expected)
    kept = near_duplicates.without_near_duplicates(docs, words=3, percent=85)
    assert kept.columns == docs.columns
    assert kept.where(F.trim("text").isin("", "\n").eqNullSafe(False)).count() == len({x for x, s in zip(label, sets) if s})


def test_large_clusters_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(3)
    base = sentence(rng, 300).split()
    texts = []
    for i in range(40):
        words = base[:rng.randint(230, 300)]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"n{i}x{rng.random()}"
        texts.append(" ".join(words))
    table = [(i, t, "en", "", "", 0) for i, t in enumerate(texts)]
    test_near_duplicates_equal_all_pairs(spark.createDataFrame(table, SCHEMA), table)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_equal_brute_force(docs, rows, keep_first):
    size = 200
    table = sorted(((r[0], (r[1] or "").encode()) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    times = Counter(t[i:i + size] for _, t in table for i in range(len(t) - size + 1))
    seen, expected = set(), {}
    for doc_id, text in table:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            window = text[i:i + size]
            if window in seen if keep_first else times[window] > 1:
                gone[i:i + size] = True
            seen.add(window)
        expected.setdefault(doc_id, []).append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    got = {}
    for r in repeated_passages.repeated_passages(docs, min_bytes=size, keep_first=keep_first).collect():
        got.setdefault(r.doc_id, []).append(bytes(r.kept))
        assert r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed)
    unclear = {20, 0} if keep_first else set()  # rows that share an id have no order among themselves
    assert {k: sorted(v) for k, v in got.items() if k not in unclear} == {
        k: sorted(v) for k, v in expected.items() if k not in unclear}


@pytest.mark.parametrize("keep_first", [False, True])
def test_texts_around_a_frequent_string_never_meet_in_one_task(spark, docs, rows, monkeypatch, keep_first):
    def refuse(contents, min_bytes):
        raise AssertionError(f"{len(contents)} segments in one task")

    monkeypatch.setattr(repeated_passages, "CROWDED_BYTES", 0)
    monkeypatch.setattr(repeated_passages, "WINDOW_BLOCK", 50)
    monkeypatch.setattr(repeated_passages, "previous_factors", refuse)
    test_repeated_passages_equal_brute_force(docs, rows, keep_first)


def test_nearest_vectors_find_true_neighbours(spark):
    rng = np.random.default_rng(5)
    data = [(i, [float(x) for x in rng.normal(size=16)], 1) for i in range(400)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (None, data[3][1], 1),
           (404, data[7][1], 1), (405, data[7][1], 1), (7, data[7][1], 1)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    vectors = dict((i, np.array(v)) for i, v, _ in data) | {404: np.array(data[7][1]), 405: np.array(data[7][1])}
    hits = 0
    for q in range(0, 400, 20):
        true = sorted((-(vectors[q] * v).sum(), i) for i, v in vectors.items() if i != q)[:5]
        found = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in found] == [1, 2, 3, 4, 5]
        assert all((vectors[q] * vectors[i]).sum() == s for _, i, s in found)
        hits += len({i for _, i in true} & {i for _, i, _ in found})
    assert hits >= 0.9 * 100
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_benchmark_items_are_found(spark, docs, rows):
    items = [(1, rows[0][1][40:400]), (2, None), (None, "x y z"), (3, ""), (4, sentence(random.Random(99), 30)), (5, rows[10][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 1), (10, 5)}
    clean = decontamination.without_items(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - sum(r[0] in {d for d, _ in found} for r in rows)


def test_leaks_equal_a_comparison_with_every_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)  # several blocks
    rng, rows = random.Random(21), []
    items = [(i, sentence(rng, rng.choice((3, 12, 40, 90)))) for i in range(20)]
    for n in range(60):
        words = items[n % 20][1].split()
        if n >= 20 and len(words) >= 40:
            words[rng.randrange(len(words))] = "changed"
        rows.append((n, " ".join([sentence(rng, 50), *words, sentence(rng, 30)]) if n % 7 else sentence(rng, 80)))

    def groups(words):
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    true = {}
    for doc, text in rows:
        words = text.lower().split()
        for item, wanted in items:
            size, b = len(wanted.split()), groups(wanted.lower().split())
            scores = []
            for i in range(len(words) - size + 1):
                a = groups(words[i:i + size])
                scores.append((a & b).total() / (a | b).total())
            if max(scores, default=0) >= 0.8:
                best = {i for i, score in enumerate(scores) if score == max(scores)}  # places may be equally good
                true[doc, item] = max(scores), best, size
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(true) and len(found) == len(true) > 40
    for r in found:
        score, best, size = true[r.doc_id, r.item_id]
        assert r.similarity == score and r.first_word in best and r.n_words == size


def test_page_text_without_furniture_and_site_template(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav>menu</nav>{0}<div class='x'><p>A &amp; b<br>c"
            "<p class=ad>buy</p><p>second\n <b>blo</b>ck</div><div>follow us</div><script>if (a<b) x</script><footer>f</footer>")
    rows = [(i, f"http://a.example/{i}", page.format(f"<p>Text number {i} of many</p>")) for i in range(12)]
    rows += [(20, "http://b.example/", page.format("")), (21, None, None), (22, "http://[", ""), (22, "http://[", "")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert text[20] == "A & b c\n\nsecond block\n\nfollow us" and text[21] == text[22] == ""
    assert "follow us" not in text[3] and text[3].startswith("Text number 3 of many")


def test_page_text_deletes_by_recurrence_and_keeps_wrapped_articles(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>Text number {i} of many</p><div class={'ad' if i < 9 else 'x'}><p>buy this</div>")
            for i in range(12)]
    rows += [(20, "http://b.example/", "<div class='content has-sidebar'><article>Long read<div class=ad>buy</div></article></div>"),
             (21, "http://b.example/", "<form id=page><nav>menu</nav><div class=sidebar><article>Story</article><article>More</article></div></form>"),
             (22, "http://b.example/", "<article>Story</article><div class=comments><article>First!</article></div>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in range(12)] == [f"Text number {i} of many" for i in range(12)]
    assert (text[20], text[21], text[22]) == ("Long read", "Story\n\nMore", "Story")


def test_page_text_loses_nothing_to_odd_quotes_and_wrappers(spark):
    pages = ["<p title='it's'>Hello there</p><p>Don't go away</p><p a=\"x>y\" b = 'p>q'>End</p>",
             "<body><div class='page widget'><nav>menu</nav><p>First</p><div class=ad>buy</div><p>Last</p></div>",
             "<head><title>t</title></head><form class=widget><div class=widget><header>Site</header><p>Inside</p></div></form>",
             "<nav>menu</nav><div class=ad>buy</div>", "<p open=\"never closed>Still <b>here</b></p>"]
    rows = [(i, f"http://{i}.example/", p) for i, p in enumerate(pages)] + [(9, "http://9.example/", "<p>word " * 100_000)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert text.pop(9) == "\n\n".join(["word"] * 100_000)
    assert text == {0: "Hello there\n\nDon't go away\n\nEnd", 1: "First\n\nLast", 2: "Inside", 3: "", 4: "Still here"}
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_page_text_deletes_the_template_of_a_small_host(spark):
    rows = [(i, "http://a.example/", f"<p>Text number {i} of many</p><div>follow us</div>") for i in range(4)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == [f"Text number {i} of many" for i in range(4)]


def test_page_text_keeps_what_recurs_on_a_small_share_of_a_host(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>Text number {i} of many</p><div>{'rare table' if i < 12 else 'follow us'}</div>")
            for i in range(200)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert "rare table" in text[3] and "follow us" not in text[50]


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0 (the \"License\")", "cc by nc CC-BY-NC",
             "under the terms of the GNU General Public License, version 3", "under the old mit license", None, "..."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(table).collect()}
    assert [got[i].n_base for i in range(7)] == [1, 1, 2, 0, 0, 0, 0]
    assert [got[i].labels for i in range(7)] == ["mit", "apache-2", "cc-by-nc", "gpl", "", "", ""]
    assert (got[2].first_word, got[2].last_word, got[2].score, got[5].first_word) == (0, 3, 1.0, None)


def test_whole_licenses_are_told_from_those_that_open_alike(spark):
    def filled(wording):
        return re.sub(r"\{1\}|\[non infringement\]|\[disclaim\]", "", wording).replace("{20}", "the authors").replace("[", "").replace("]", "")

    mit, bsd, isc = map(filled, (licenses.MIT, licenses.BSD, licenses.ISC))
    mit = " ".join(mit.split())
    no_conditions = re.sub("subject to the following conditions.*?portions of the software ", "", mit)
    more_conditions = mit.replace("the software is provided", "the software shall be used for good not evil the software is provided")
    texts = [mit.upper(), bsd, isc, no_conditions, more_conditions]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(table).collect()}
    assert [got[i].labels for i in range(5)] == ["mit", "bsd", "isc", "", ""] and got[0].score == 1.0


def test_surrogates_keep_format_and_identity(spark):
    # All persons, numbers and secrets here are made up for the test.
    text = ("Dr. Anna Berg (anna.berg@mail.example.com, +1 (555) 123-4567 10.0.0.7) met Herr Peter Schmidt. Berg paid with "
            "4111 1111 1111 1111; token = \"0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d\"")
    table = spark.createDataFrame([(1, text), (2, f"Again: {text}"), (3, None), (4, ""), (5, "Nothing private here.")], "doc_id long, text string")
    report = pii.surrogate_report(table, "key")
    got = {r.doc_id: r for r in report.collect()}
    assert got[2].text == f"Again: {got[1].text}" and got[3].text is None and got[4].text == "" and got[5].text == "Nothing private here."
    for secret in ("anna.berg", "123-4567", "10.0.0.7", "Schmidt", "Berg", "4111 1111", "0cf1bbc67ab39b2d"):
        assert secret not in got[1].text
    assert Counter(e.kind for e in got[1].entities) == Counter(
        ["first-female", "last", "email", "phone", "ip", "first-male", "last", "last", "card", "secret"])
    assert pii.collisions(report).count() == 0
    card = next(e.surrogate for e in got[1].entities if e.kind == "card").replace(" ", "")
    assert int(card[-1]) == pii.check_digit([int(c) for c in card[:-1]])


def test_private_data_in_common_formats_is_found():
    # All persons, numbers and addresses here are made up for the test.
    cases = {"Contact John Smith today": ["John", "Smith"], "call 212-555-0123.": ["212-555-0123"], "SSN 123-45-6789": ["123-45-6789"],
             "from 2001:db8::8a2e:370:7334 on": ["2001:db8::8a2e:370:7334"], "at FE80:0:0:0:1:2:3:4": ["FE80:0:0:0:1:2:3:4"],
             "std::dec at 12:30:45, version 2.10": []}
    for text, private in cases.items():
        assert [text[a:b] for a, b, _ in pii.find(text)] == private
        assert not any(p in pii.replaced(text, pii.Surrogates("key"))[0] for p in private)


def test_persons_are_told_from_places():
    # All persons here are made up for the test.
    made = pii.Surrogates("key")
    for text in ("Charlotte Airport is busy. The Airport closed", "at Paul Klee Museum", "Karl Platz, Maria Theresa Hospital"):
        assert pii.replaced(text, made) == (text, [])
    for text in ("Priya Sharma wrote", "then Wei Zhang left", "Jean-Pierre Dubois", "Yesterday John Q. Miller-Jones came. Miller too"):
        new = pii.replaced(text, made)[0]
        assert not any(part in new for part in ("Priya", "Sharma", "Wei", "Zhang", "Pierre", "Dubois", "John", "Miller", "Jones"))


def test_names_keep_distinct_and_their_order_depends_on_the_key():
    names = [*pii.GENDER, *(a + b + c for a in "BKLMT" for b in "aeiou" for c in ("n", "na", "ri", "rl", "ul", "ary"))]
    by_key = []
    for key in ("one", "two"):
        made = pii.Surrogates(key)
        new = {n: made.of("last", n) for n in names}
        assert len(set(new.values())) == len(new) and new == {n: made.of("first-male", n) for n in names}
        assert all(pii.GENDER[new[n]] == g and new[n] != n for n, g in pii.GENDER.items())
        by_key.append(new)
    # A shared step through one list would give away all names with the first.
    males = pii.FIRST_NAMES["male"].split()
    steps = {(males.index(by_key[0][n]) - i) % len(males) for i, n in enumerate(males)}
    assert len(steps) > 10 and by_key[0] != by_key[1]


def test_replacing_in_a_long_text_takes_time_in_proportion():
    # All persons and addresses here are made up for the test.
    line = "Dr. Anna Berg (anna.berg@mail.example.com) met John Smith at 10.0.0.7. "
    made, seconds = pii.Surrogates("key"), []
    for n in (4_000, 32_000):
        start = time.process_time()
        new, entities = pii.replaced(line * n, made)
        seconds.append(time.process_time() - start)
        assert len(entities) == 6 * n and new == pii.replaced(line, made)[0] * n
    assert seconds[1] < 24 * seconds[0]


def test_the_report_counts_values_that_share_a_surrogate(spark):
    docs = spark.createDataFrame([(1, "from 10.0.0.7 to 10.0.0.8", "x"), (1, "from 10.0.0.7 to 10.0.0.8", "x"), (2, None, "y")],
                                 "doc_id long, text string, entities string")
    assert [r.n_collisions for r in pii.checked_report(docs, "key").collect()] == [0, 0, 0]
    report = spark.createDataFrame([(1, [("a", "x"), ("a", "y"), ("b", "z"), ("b", "z")])],
                                   "doc_id long, entities array<struct<surrogate: string, original: string>>")
    assert [r.surrogate for r in pii.collisions(report).collect()] == ["a"]


def test_surrogates_are_one_to_one():
    made = pii.Surrogates("key")
    values = [f"{a}{b}.{c}" for a in "aeiou" for b in "bcd" for c in range(10)]
    assert len({made.of("email", f"{v}@x.org") for v in values}) == len(values)
    assert len({made.of("ip", f"10.0.{i}.{j}") for i in range(20) for j in range(20)}) == 400


def test_quality_tells_noise_from_text(spark):
    rng = random.Random(11)
    good = [(i, sentence(rng, 80), "en", "", "", 0) for i in range(300)]
    noise = [(1000 + i, "".join(rng.choice("qxzjw#%$ ") for _ in range(400)), "en", "", "", 0) for i in range(20)]
    odd = [(2000, None, "en", "", "", 0), (2001, "", None, "", "", 0), (None, sentence(rng, 50), None, "", "", 0)]
    docs = spark.createDataFrame(good + noise + odd, SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(250)] + [(1000, 0, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    assert not any(got[1000 + i].accepted for i in range(20)) and not got[2000].accepted and not got[2001].accepted
    assert sum(got[i].accepted for i in range(250, 300)) >= 45
    assert quality.accepted(docs, labels).columns == docs.columns
    assert quality.quality_report(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_rejects_a_word_repeated_over_and_over(spark):
    rng = random.Random(12)
    good = [(i, sentence(rng, 80), "en", "", "", 0) for i in range(300)]
    # Made-up texts that repeat common words of the trusted ones.
    repeated = [(1000 + i, f"{good[i][1].split()[3]} " * 80, "en", "", "", 0) for i in range(40)]
    docs = spark.createDataFrame(good + repeated, SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(250)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.quality_report(docs, labels).collect()}
    assert not any(got[1000 + i] for i in range(40)) and sum(got[i] for i in range(250, 300)) >= 45
    assert quality.accepted(docs, labels).where("doc_id >= 1000").count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = new_folder(spark, "test-tokens")
    token_files.write_token_files(none, folder, tokenizer(), end_id=2)
    results = [token_files.read_token_files(spark, folder), packing.pack(none, tokenizer(), end_id=1), near_duplicates.near_duplicates(none),
               repeated_passages.repeated_passages(none), decontamination.find_items(docs, benchmark),
               licenses.license_report(none), pii.with_surrogates(none, "key")]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_encode_like_whole_texts():
    # Made-up words whose letters, marks and punctuation change under lower case or normal form.
    texts = ["café, ß' naïve'.", "İ. ÉÉ!! x's élan's", "é, ö.", "'ä' ö-ü; 12, a1.", "Ǆ. 中文."]
    encoder = text_encoder(tokenizer(), True)
    whole = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode([t.encode() for t in texts])] == whole
