"""Probability of texts as independent words, with counts over a whole corpus.

A vocabulary grows with its corpus, so it can't go to every task.  Words that make up at least one in
FREQUENT of all tokens can: there are never more than FREQUENT of them, and they are most of any text.  The
others meet their counts in a join, where no word is frequent enough to weigh on one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagscope.llm.text import hash_words, slices, utf8
from tagscope.sources.workspace import cut_lineage

FREQUENT = 1_000_000
SLICE_BYTES = 4 << 20  # texts whose words are counted together before they leave a task
PRIOR = 0.1  # added to every count


@dataclass(frozen=True)
class WordModel:
    """``counts`` (word, total) by 64-bit hash, the number of texts, and all their tokens.

    Every text ends in one more token, the same for all.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int

    @property
    def log_total(self) -> float:
        return math.log10(self.tokens + PRIOR * (self.distinct + 1))


def count_words_of(docs: DataFrame) -> WordModel:
    """Count the words of ``docs`` (text): anything between ASCII white space, with A-Z folded."""

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for first, last in slices(offsets, SLICE_BYTES):
                words, totals = np.unique(hash_words(data, offsets[first : last + 1], lower=True)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(totals)], ["word", "total"])

    counts = cut_lineage(docs.select("text").mapInArrow(run, "word long, total long").groupBy("word").agg(
        F.sum("total").alias("total")))
    distinct, words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("total"), F.lit(0))).first()
    texts = docs.count()
    return WordModel(counts, texts, words + texts, distinct + (texts > 0))


def word_scores(rows: DataFrame, model: WordModel) -> DataFrame:
    """``row``, n_tokens, n_known (tokens that the model has seen) and word_score (log10 probability of the text).

    ``rows`` has a struct ``row``, which is handed on, and text.  The end of a text counts as a token, so a
    NULL or empty text has one.  Repeated rows are scored each on its own.
    """
    frequent = F.col("total") * FREQUENT >= model.tokens
    shared = model.counts.filter(frequent).toArrow()
    names, totals = shared["word"].to_numpy().view(np.uint64), shared["total"].to_numpy()
    order = np.argsort(names)
    names, logs = np.append(names[order], np.uint64(2**64 - 1)), np.append(np.log10(totals[order] + PRIOR), 0.0)
    texts, size = model.texts, model.log_total
    end = math.log10(texts + PRIOR) - size

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets):
                words, bounds = hash_words(data, offsets[first : last + 1], lower=True)
                place = np.searchsorted(names, words)
                known = (names[place] == words) & (place < len(names) - 1)
                text, n = np.repeat(np.arange(last - first), np.diff(bounds)), last - first
                many = np.bincount(text[known], minlength=n)
                scores = np.bincount(text[known], logs[place[known]], n) + end - size * np.diff(bounds)
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.diff(bounds) - many)), pa.int32()),
                                                pa.array(words[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds) + 1), pa.array(many + (texts > 0)),
                    pa.array(scores), rare], ["row", "n_tokens", "n_known", "word_score", "rare"])

    kind = rows.schema["row"].dataType.simpleString()
    scored = cut_lineage(rows.select("row", "text").mapInArrow(
        run, f"row {kind}, n_tokens long, n_known long, word_score double, rare array<long>").withColumn(
        "_text", F.monotonically_increasing_id()))
    found = scored.select("_text", F.explode("rare").alias("word")).join(model.counts.filter(~frequent), "word").groupBy("_text").agg(
        F.count(F.lit(1)).alias("_met"), F.sum(F.log10(F.col("total") + PRIOR)).alias("_logs"))
    met, unseen = F.coalesce("_met", F.lit(0)), math.log10(PRIOR)
    return scored.withColumn("_rare", F.size("rare")).drop("rare").join(found, "_text", "left").select(
        "row", "n_tokens", (F.col("n_known") + met).alias("n_known"),
        (F.col("word_score") + F.coalesce("_logs", F.lit(0.0)) + unseen * (F.col("_rare") - met)).alias("word_score"))
