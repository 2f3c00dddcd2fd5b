"""Lexical search against a brute-force version, over rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tagscope.llm import lexical_search


def _terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _brute_force(docs, items, k):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = {}
    for item in {i for i, _ in items if i is not None}:
        wanted, scored = {t for i, text in items if i == item for t in _terms(text)}, []
        for doc, c in counts:
            m = 10 + 90 * c.total() * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) *
                        (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score and doc is not None:
                scored.append((-score, doc))
        found |= {(item, rank + 1): (doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])}
    return found


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "INDEX_POSTINGS", 40)  # several passes
    monkeypatch.setattr(lexical_search, "SCORES", 50)
    dice = random.Random(3)
    words = ["Tag", "tag", "Ünder", "ünder", "4x4", "app_store", "café", "a", "b", "c", "中文", "x" * 400, "naïve-bayes"]
    docs = [(k, dice.choice([" ", "\n", ", "]).join(dice.choices(words, k=dice.randrange(30)))) for k in range(150)]
    docs += [(k, "tag tag b c") for k in range(150, 190)]  # ties
    docs += [(300, None), (301, ""), (302, "?!"), (303, "tag " * 30_000), (5, "c b a"), (None, "tag tag tag")]
    items = [(k, " ".join(dice.choices(words, k=8))) for k in range(20)]
    items += [(50, None), (51, "nowhere"), (52, "Tag b"), (52, "TAG c"), (None, "tag"), (53, "")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == _brute_force(docs, items, 4)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(items.toDF("doc_id", "text"), items.limit(0)).collect() == []


def test_heaps_keep_the_best_of_many_updates():
    dice = np.random.default_rng(4)
    scores = dice.integers(0, 6, (60, 3))
    heaps = lexical_search.Heaps(3, 5)
    for start in range(0, 60, 7):
        heaps.update(scores[start : start + 7], np.arange(start, min(start + 7, 60)))
    for item in range(3):
        best = sorted((-int(s), k) for k, s in enumerate(scores[:, item]) if s)[:5]
        mine = heaps.item == item
        assert list(zip((-heaps.score[mine]).tolist(), heaps.doc[mine].tolist())) == best
