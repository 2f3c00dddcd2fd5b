"""Ranked lexical search the other way round: the questions are indexed, and the documents stream past them.

An inverted index over the terms of the questions (items) goes to every task.  Each document's term counts
run through it once and add to the scores of the items that hold those terms; each task keeps a heap of the
best documents per item.  The heaps of all tasks are merged at the end, so no document leaves its task
unless it is among the best there.

Scores follow BM25 in whole numbers, so that equal documents tie exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tagscope.llm.text import hash_words, slices, utf8
from tagscope.sources.workspace import cut_lineage

# Bytes that no term holds: ASCII other than letters and digits.
_BREAKS = np.array([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LENGTH_PERCENT = 90  # how far a document's length discounts its terms (b of BM25)
SATURATION = 8  # how slowly repeats of a term stop to count, in tenths (k1 of BM25)
INDEX_POSTINGS = 2_000_000  # (item, term) pairs that go to every task; more items take another pass
SCORES = 4_000_000  # scores of documents by items that a task works out at once


def term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: its first row, the terms in each text, and (row, term, count) of the known ``terms``."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        words, bounds = hash_words(data, offsets[first : last + 1], lower=True, breaks=_BREAKS)
        place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        known = terms[place] == words
        rows = np.repeat(np.arange(last - first), np.diff(bounds))
        pairs, counts = np.unique(rows[known] * len(terms) + place[known], return_counts=True)
        yield first, np.diff(bounds), pairs // len(terms), pairs % len(terms), counts


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct (item, term) pairs of ``items`` (item_id, text)."""

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets):
                words, bounds = hash_words(data, offsets[first : last + 1], lower=True, breaks=_BREAKS)
                owners = batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(last - first), np.diff(bounds))))
                yield pa.RecordBatch.from_arrays([owners, pa.array(words.view(np.int64))], ["item", "term"])

    return items.filter("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item long, term long").distinct()


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``."""

    def run(batches):
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, held, _ in term_counts(batch.column(0), terms):
                totals[:-2] += np.bincount(held, minlength=len(terms))
                totals[-2:] += (lengths > 0).sum(), lengths.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["term", "total"])

    found = docs.select("text").mapInArrow(run, "term long, total long").groupBy("term").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[found["term"].to_numpy()] = found["total"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Heaps:
    """The ``k`` best documents of each of some items: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)  # least[i]: what a document must score to matter for item i
        self.item = self.score = self.doc = np.zeros(0, np.int64)

    def update(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in ``scores``, one row for each of ``docs`` and one column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, score = np.append(self.item, item), np.append(self.score, scores[row, item])
        doc = np.append(self.doc, docs[row])
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[rank < self.k]
        self.item, self.score, self.doc = item[rank < self.k], score[best], doc[best]
        full = rank == self.k - 1
        self.least[item[full]] = score[order[full]]


def _search(docs: DataFrame, index: pa.Table, k: int) -> DataFrame:
    """item_id, doc_id and score of the best documents that each task finds for the items of ``index``."""
    items, item = np.unique(index["item"].to_numpy(), return_inverse=True)
    terms, term = np.unique(index["term"].to_numpy().view(np.uint64), return_inverse=True)
    postings = item[np.argsort(term, kind="stable")]  # items by term
    ends = np.cumsum(np.bincount(term, minlength=len(terms)))
    documents, length, holding = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def run(batches):
        heaps, step = Heaps(len(items), k), max(1, SCORES // len(items))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, lengths, rows, held, counts in term_counts(batch.column(1), terms):
                discount = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // max(length, 1)
                                     for n in lengths.tolist()], np.int64)
                points = weights[held] * (10**9 * counts // (1000 * counts + SATURATION * discount[rows]))
                for start in range(0, len(lengths), step):
                    a, b = np.searchsorted(rows, (start, start + step))
                    many = np.diff(ends, prepend=0)[held[a:b]]
                    place = np.arange(many.sum()) + np.repeat(ends[held[a:b]] - np.cumsum(many), many)
                    scores = np.zeros((min(step, len(lengths) - start), len(items)), np.int64)
                    np.add.at(scores, (np.repeat(rows[a:b] - start, many), postings[place]), np.repeat(points[a:b], many))
                    heaps.update(scores, ids[first + start : first + start + len(scores)])
        yield pa.RecordBatch.from_arrays([pa.array(items[heaps.item]), pa.array(heaps.doc), pa.array(heaps.score)],
                                         ["item_id", "doc_id", "score"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents that match each item best.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.  A term is a run
    of letters and digits (any character beyond ASCII counts as a letter) with A-Z folded.  Only scores above
    0 are listed, equal ones by doc_id, so an item without terms, or whose terms no document holds, has no
    rows.  NULL texts have no terms.  Rows that share an item_id are one item; rows that share a doc_id are
    ranked each on its own.  Rows without item_id are left out, and documents without doc_id only count in
    the statistics.

    Up to INDEX_POSTINGS (item, term) pairs are searched for in one pass over the documents; further items
    take further passes, so what is sent to the tasks stays bounded.  Terms are compared by 64-bit hashes.
    """
    pairs = cut_lineage(item_terms(items))
    passes = max(1, -(-pairs.count() // INDEX_POSTINGS))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        index = pairs.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if len(index):
            found = found.union(_search(docs, index, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
