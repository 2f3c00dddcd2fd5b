"""The corpus pipeline's stages on documents made up for the test, odd rows and clashing column names included."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tagscope.llm import queries

CLASHES = ["kept", "counts", "base_failed", "severity", "grade", "copies", "_leaf", "_whole", "row", "place", "score"]


def _text(seed, words=80):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=dice.randrange(3, 9))) for _ in range(words))


@pytest.fixture()
def stored(spark, scratch):
    """Four copies of one text (two share a doc_id, one has none), two texts with one doc_id, and odd texts."""
    texts = [(1, _text(1)), (1, _text(1)), (2, _text(1)), (None, _text(1)), (3, _text(2)), (3, _text(3)), (4, None), (5, ""), (6, "short")]
    texts += [(k, _text(k)) for k in range(10, 40)]
    rows = [(k, text, "en" if k != 12 else None, "src1", *[7] * len(CLASHES)) for k, text in texts]
    names = ", ".join(f"{c} int" for c in CLASHES)
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {names}").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 9 == 0)) for k in range(10, 40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch


def test_one_copy_of_each_text_stays(spark, stored):
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    kept = queries.drop_near_copies(spark, docs, stored)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == Counter({r.text for r in docs.collect()})


@pytest.mark.parametrize("stage", [queries.keep_good, queries.drop_toxic, queries.take_mixture])
def test_stages_hand_on_whole_rows(spark, stored, stage):
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    kept = stage(spark, docs, stored)
    assert kept.columns == docs.columns
    rows = Counter(map(tuple, kept.collect()))
    assert len(rows) > 20 and not rows - Counter(map(tuple, docs.collect()))


def test_pipeline_runs_from_end_to_end(spark, stored):
    ids = [r.doc_id for r in corpus_pipeline.run(spark, stored).collect()]
    assert len(ids) > 20 and {4, 5, 6}.isdisjoint(ids)
