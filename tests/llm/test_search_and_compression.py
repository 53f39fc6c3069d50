"""Lexical search, decontamination and vector codes against brute-force versions, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from apportion.llm import decontamination, lexical_search, vector_codes

DOCS = "doc_id long, text string, items string, rank int, `key` string"
ITEMS = "item_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(UPPER))


def prose(rng, n, vocabulary=60):
    return "".join(f"{rng.choice(['W', 'w'])}{rng.randrange(vocabulary)}{rng.choice([' ', ', ', chr(10), '. '])}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Items of all lengths, copies and near copies of their passages, repeated rows, nulls, blanks, one long text."""
    rng = random.Random(11)
    items = [(i, prose(rng, n)) for i, n in enumerate((1, 2, 3, 7, 9, 10, 11, 25, 40, 60))]
    items += [(20, items[8][1]), (21, None), (22, " .,"), (23, "É é ß 日本"), (None, prose(rng, 12)), (5, "zz yy xx")]
    texts = [prose(rng, rng.randrange(0, 200), 5000) for _ in range(40)]
    for i, (_, passage) in enumerate(items):
        texts.append(f"{prose(rng, 17, 5000)}{passage or ''} {prose(rng, i, 5000)}")
        cut = terms_of(passage)
        texts.append(" ".join(cut[: len(cut) // 2] + ["other"] + cut[len(cut) // 2 :]))
    texts += [None, None, "", "\x00 . ", "é É ss 日本", "zz  yy\t\nXX", prose(rng, 30000, 300), items[9][1] * 40]
    rows = [(i, t, "x", 1, "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[45:50] + [(None, items[9][1], None, None, None)], DOCS).repartition(4)
    return docs, spark.createDataFrame(items, ITEMS)


def test_search_equals_brute_force(tables):
    docs, items = tables
    texts = [(r.doc_id, Counter(terms_of(r.text))) for r in docs.collect()]
    n_docs, n_all = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    wanted = {}
    for r in items.collect():
        wanted.setdefault(r.item_id, set()).update(terms_of(r.text))
    expected = []
    for item, words in wanted.items():
        scored = []
        for doc, c in texts:
            m = 50 + 50 * c.total() * n_docs // n_all
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        expected += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:7], 1)]
    got = [tuple(r) for r in lexical_search.search(docs, items, 7).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_search_in_blocks_and_pieces_gives_the_same(tables, monkeypatch):
    docs, items = tables
    whole = sorted(map(str, lexical_search.search(docs, items, 5).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
    assert sorted(map(str, lexical_search.search(docs, items, 5).collect())) == whole
    text = " " + " ".join("ab" * (i % 4 + 1) for i in range(500)) + " "
    monkeypatch.setattr(lexical_search, "PIECE", 7)
    pieces = list(lexical_search._pieces(text))
    assert pieces[0] + "".join(p[1:] for p in pieces[1:]) == text and all(p[0] == p[-1] == " " for p in pieces)


def hits_of(text, windows):
    words = terms_of(text)
    hit, items = set(), set()
    for window, names in windows.items():
        for i in range(len(words) - len(window) + 1):
            if tuple(words[i : i + len(window)]) == window:
                hit.update(range(i, i + len(window)))
                items |= names
    return len(words), sorted(hit), sorted(items)


def test_test_passages_equal_brute_force(tables, monkeypatch):
    docs, items = tables
    windows = {}
    for r in items.collect():
        words = terms_of(r.text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).update([] if r.item_id is None else [str(r.item_id)])
    expected = sorted(str((r.doc_id, *hits_of(r.text, windows))) for r in docs.collect())
    for block in (200_000, 50):  # all windows at once, and in several passes
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", block)
        found = decontamination.find_test_passages(docs, items)
        assert set(docs.columns) <= set(found.columns)
        got = [(r.doc_id, r.n_words, sorted(r.hit_words), r["items"]) for r in found.collect()]
        assert sorted(map(str, got)) == expected


def test_passages_or_documents_are_removed(spark):
    docs = spark.createDataFrame([(1, "Keep, this! One two three. And this", "a"), (2, "clean  text.", "b"), (3, None, "c")], "doc_id long, text string, n_words string")
    items = spark.createDataFrame([(1, "one TWO three")], ITEMS)
    cut = decontamination.remove_test_passages(docs, items).collect()
    assert sorted(map(tuple, cut)) == [(1, "Keep, this. And this", "a"), (2, "clean  text.", "b"), (3, None, "c")]
    whole = decontamination.remove_test_passages(docs, items, whole_documents=True).collect()
    assert sorted(r.doc_id for r in whole) == [2, 3]


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing all components with Python's whole numbers."""
    whole = {i: [floor(float(v) * 4096) for v in vec] for i, vec in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            mine = {}
            for v in cut.values():
                mine.setdefault(near(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(mine[k]) for c in zip(*mine[k])] if k in mine else e for k, e in enumerate(books[p])]
    found = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width,scale", [(3, 1.0), (8, 1.0), (1, 1.0), (5, 1e6)])
def test_vector_codes_equal_brute_force(spark, width, scale):
    rng = np.random.default_rng(width)
    rows = [(i, (rng.normal(size=4 * width) * scale).astype(np.float32).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(40)] + [(300, [0.0] * 4 * width)]
    odd = [(400, None), (401, []), (402, [None] * 4 * width), (403, [float("nan")] * 4 * width), (404, [float("inf")] * 4 * width), (405, [1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, code string").repartition(3)
    whole, dims = vector_codes.usable(table)
    books = vector_codes.fit_codebooks(whole, dims, parts=4, entries=6, rounds=4)
    expected, plain_books = plain_codes(rows, 4, 6, 4)
    assert books.tolist() == plain_books
    assert vector_codes.codebooks_digest(books) == hashlib.sha256(",".join(str(v) for b in plain_books for e in b for v in e).encode()).hexdigest()
    coded = vector_codes.encode(whole, dims, books).collect()
    expected = {i: (code, error if error < 1 << 63 else None) for i, (code, error) in expected.items()}
    assert {r.vec_id: (r.code, r.error) for r in coded} == expected and len(coded) == len(rows)


def test_empty_tables(spark, tables):
    docs, items = tables
    none, no_items = docs.where("false"), items.where("false")
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, no_items).count() == 0
    assert decontamination.find_test_passages(none, items).count() == 0
    assert decontamination.find_test_passages(docs, no_items).where("size(hit_words) > 0 or size(items) > 0").count() == 0
    whole, dims = vector_codes.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_codes.encode(whole, dims, vector_codes.fit_codebooks(whole, dims)).count() == 0
