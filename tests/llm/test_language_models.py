"""Language models against brute-force versions, over texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tagscope.llm import subword_lattice, word_model

PIECES = [b" the", b"the", b"a", b"at", b" c", b"cat", b"t", b"ca", "é".encode(), b"  "]


def _probability(text: bytes, scores: dict[bytes, float]) -> float:
    sums = [1.0] + [0.0] * len(text)
    for end in range(1, len(text) + 1):
        sums[end] = sum(sums[start] * scores.get(text[start:end], 0.0) for start in range(end))
    return sums[-1]


def _scores(lattice):
    pieces = list(dict.fromkeys(PIECES + [bytes([b]) for b in range(256)]))
    return dict(zip(pieces, np.exp(lattice.scores).tolist()))


def test_every_segmentation_counts(spark, monkeypatch):
    monkeypatch.setattr(subword_lattice, "SLICE_BYTES", 10)
    monkeypatch.setattr(subword_lattice, "KNOWN_SPANS", 3)
    lattice = subword_lattice.build_lattice(PIECES)
    texts = ["the cat  at the café", "", None, "\n", " the the中", "catcatcat", "x", "the cat", "the cat"]
    docs = spark.createDataFrame([(k, text, 0.5) for k, text in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.row.doc_id: r.score for r in subword_lattice.score_texts(docs, lattice, ["doc_id", "score"]).collect()}
    for k, text in enumerate(texts):
        want = math.log10(_probability((text or "").encode(), _scores(lattice))) + lattice.end / math.log(10)
        assert got[k] == pytest.approx(want, abs=1e-9)


def test_expected_counts_equal_listing_all_segmentations():
    lattice = subword_lattice.build_lattice(PIECES)
    scores = _scores(lattice)

    def paths(text):
        return [[piece, *rest] for piece in scores if piece and text.startswith(piece) for rest in paths(text[len(piece):])] if text else [[]]

    uses = Counter()
    for text, count in ((b" the", 3), (b"cat", 2)):
        found = [(path, math.prod(scores[p] for p in path)) for path in paths(text)]
        for path, weight in found:
            for piece in path:
                uses[piece] += count * weight / sum(w for _, w in found)
    _, got = subword_lattice.span_scores(np.frombuffer(b" thecat", np.uint8), np.array([0, 4, 7]), lattice, np.array([3, 2]))
    assert dict(zip(scores, got.tolist())) == pytest.approx({piece: uses[piece] for piece in scores})


def test_fitting_raises_the_probability_of_unseen_texts(spark):
    dice = random.Random(1)
    texts = [" ".join(dice.choices(["the", "cat", "at", "tea"], [5, 1, 3, 1], k=dice.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    total = lambda lattice: sum(r.score for r in subword_lattice.score_texts(docs.filter("doc_id >= 200"), lattice, ["doc_id"]).collect())
    fits = [subword_lattice.fit_lattice(docs.filter("doc_id < 200"), PIECES, rounds) for rounds in (0, 1, 2)]
    assert total(fits[0]) < total(fits[1]) < total(fits[2])
    assert all(np.exp(fit.scores).sum() + math.exp(fit.end) == pytest.approx(1) for fit in fits[1:])
    empty = subword_lattice.fit_lattice(docs.limit(0), PIECES)
    assert (empty.scores == fits[0].scores).all()


def test_word_scores_equal_counting(spark, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT", 8)  # most words meet their counts in the join
    dice = random.Random(6)
    words = ["The", "the", "cat", "É", "é", "rare", "x" * 300, "a,b"]
    rows = [(k, dice.choice([" ", "\n", " ", "\t "]).join(dice.choices(words, [9, 9, 5, 2, 2, 1, 1, 1], k=dice.randrange(12)))) for k in range(80)]
    rows += [(80, None), (81, ""), (82, "the new cat"), (82, "the new cat"), (83, "cat " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def tokens(text):
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]

    counts = Counter(token for k, text in rows if k < 60 for token in tokens(text))
    model = word_model.count_words_of(docs.filter("doc_id < 60"))
    assert (model.tokens, model.distinct, model.texts) == (counts.total(), len(counts), 60)
    found = word_model.word_scores(docs.select(F.struct("doc_id").alias("row"), "text"), model).collect()
    total = counts.total() + 0.1 * (len(counts) + 1)
    want = sorted((k, len(tokens(t)), sum(w in counts for w in tokens(t)), sum(math.log10((counts[w] + 0.1) / total) for w in tokens(t)))
                  for k, t in rows)
    got = sorted((r.row.doc_id, r.n_tokens, r.n_known, r.word_score) for r in found)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_a_model_without_texts_knows_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = word_model.word_scores(docs.select(F.struct("doc_id").alias("row"), "text"), word_model.count_words_of(docs.limit(0))).first()
    assert (found.n_tokens, found.n_known) == (3, 0) and found.word_score == pytest.approx(0)
