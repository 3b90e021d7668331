"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(documents, items, count=50):
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc_id, found in counts:
            length, score = sum(found.values()), 0
            for term in set(_terms(text)) & found.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                norm = 100 - 50 + (50 * length * n) // total
                score += weight * ((1000000000 * found[term]) // (1000 * found[term] + 20 * norm))
            scores += [(-score, doc_id)] * (score > 0)
        out += [(item, r, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return out


def test_terms_of_every_character():
    text = "".join(map(chr, [*range(1, 400), 0x3000, 0x4E2D, 0x1F600])) + "Ab-cD_e É É"
    got = [t.decode() for terms in lexical_search.term_slices(text.encode()) for t in terms]
    assert got == _terms(text)


def test_equals_scores_of_all_documents(spark, monkeypatch):
    # Small trees and slices, so that results are merged from several.
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 700)
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 64)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    monkeypatch.setattr(lexical_search, "SPLIT", 4)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(150)]
    common = [1 / (i + 1) for i in range(150)]
    texts = [" ".join(rng.choices(words, common, k=rng.choice([1, 5, 40, 200]))) for _ in range(500)]
    texts += [None, "", "  \t", "...", "a" * 5000, texts[3].upper(), *[texts[0]] * 120]
    documents = list(enumerate(texts))
    rng.shuffle(documents)
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(12)] + [(12, texts[0]), (13, None), (14, "nowhere!")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(docs, asked)
    want = _plain(documents, items)
    assert len(want) > 400
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_depth_first_search_finds_the_same(monkeypatch):
    rng = np.random.default_rng(4)
    cells = np.unique(rng.integers(0, 40 * 900, 6000))
    terms, documents, impacts = cells // 900, cells % 900, rng.integers(1, 1000, len(cells))
    tree = lexical_search.Treap(terms, documents, impacts, 40, 900)
    asked = np.array([1, 5, 17, 39])
    scores = np.bincount(documents, np.where(np.isin(terms, asked), impacts, 0), 900).astype(int)
    want = sorted((-s, i) for i, s in enumerate(scores) if s)[:20]
    for waiting in (1, 10**6):
        monkeypatch.setattr(lexical_search, "WAITING_CELLS", waiting)
        best = tree.search(asked, np.arange(900), (np.zeros(0, int), np.zeros(0, int)), 20)
        assert list(zip((-best[0]).tolist(), best[1].tolist())) == want


def test_repeated_items_and_documents(spark):
    docs = spark.createDataFrame([(1, "rice"), (1, "rice"), (None, "rice oil"), (2, "salt"), (3, "oil")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "rice"), (None, "oil"), (5, "salt"), (5, "salt")], "item_id long, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in lexical_search.rank_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, 3), (None, 2, 1), (None, 3, 1), (5, 1, 2)], key=str)
