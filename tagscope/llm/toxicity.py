"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

The model has one weight for each feature, shared by all grades, and ordered thresholds between the
grades: P(grade <= k) = sigmoid(threshold[k] - weights . features).  Features are a text's distinct
words and the first letters of its words, so that inflected forms of a known word count as well.  The
output is the expected severity, the mean grade under the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tagscope.llm.text import letters_only

STEM = 5  # first letters of a word that make a feature of their own


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and thresholds between grades 0, 1, 2 and so on."""

    weights: dict[str, float]
    thresholds: np.ndarray


def features(text: str) -> set[str]:
    """Distinct words of a text of letters and spaces, and their stems marked by a star."""
    words = set(text.split(" "))
    return words | {w[:STEM] + "*" for w in words if len(w) >= STEM}


def _features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and each feature of column ``text``, one row for each feature."""
    schema = StructType([docs.schema[c] for c in keep]).add("feature", "string")

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                found = [features(t) if t else () for t in part.column(part.num_columns - 1).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                kept = part.select(keep).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([x for f in found for x in f], pa.string())],
                                                 [*keep, "feature"])

    return docs.select(*keep, letters_only(F.col("text"))).mapInArrow(run, schema)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, penalty: float = 1e-5,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for binary features, given as (row, column) pairs; grades are 0, 1, 2 and so on.

    Maximises the likelihood, less ``penalty`` times the squared weights, by Adam steps.  Thresholds are
    a first value plus positive gaps, which keeps them in order.
    """
    levels = int(grades.max()) if len(grades) else 1
    below = np.array([(grades <= k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log(below / (1 - below))
    values = np.concatenate([np.zeros(width), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1 :])
        cuts = np.concatenate([[-np.inf], values[width] + np.append(0, np.cumsum(gaps)), [np.inf]])
        score = np.bincount(rows, weights[columns], len(grades))
        upper, lower = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        likely = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_cut = np.bincount(grades + 1, up, levels + 2) - np.bincount(grades, low, levels + 2)
        by_cut = by_cut[1 : levels + 1] / len(grades)
        slope = np.concatenate([
            np.bincount(columns, (low - up)[rows], width) / len(grades) - 2 * penalty * weights,
            [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        values = values + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return values[:width], values[width] + np.append(0, np.cumsum(np.exp(values[width + 1 :])))


def fit_severity(docs: DataFrame, grades: DataFrame, sample_rows: int = 20_000, texts_per_feature: int = 4,
                 least_texts: int = 3) -> SeverityModel:
    """Fit to ``docs`` (doc_id, text) with known ``grades`` (doc_id, grade: 0, 1, 2 and so on).

    At most about ``sample_rows`` graded texts are used, drawn by a hash of doc_id.  Of their features
    those count that occur in ``least_texts`` and tell the grades apart best, one for every
    ``texts_per_feature`` texts, since few texts cannot settle many weights.  The highest grade of a doc_id counts; NULL grades do not.  Without two different grades every severity is 0.
    """
    known = grades.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade"))
    total = known.count()
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < sample_rows) if total else known
    texts = docs.select("doc_id", "text").join(drawn, "doc_id")
    found = _features(texts, ["doc_id", "grade"]).cache()
    try:
        rows = texts.select("doc_id", "grade").distinct().toArrow()
        grade = rows["grade"].to_numpy().astype(np.int64)
        if len(set(grade.tolist())) < 2:
            return SeverityModel({}, np.array([np.inf]))
        # How far the grades of the texts with a feature lie from the mean, in standard errors.
        told = found.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("sum")).filter(
            F.col("n") >= least_texts).withColumn("far", F.abs(F.col("sum") - F.col("n") * float(grade.mean())) / F.sqrt("n"))
        names = [r["feature"] for r in told.orderBy(F.desc("far"), "feature").limit(
            -(-len(grade) // texts_per_feature)).collect()]
        chosen = docs.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")
        pairs = found.join(F.broadcast(chosen), "feature").select("doc_id", "place").toArrow()
    finally:
        found.unpersist()
    ids = rows["doc_id"].to_numpy()
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, pairs["doc_id"].to_numpy(), sorter=order)]
    weights, thresholds = fit_ordinal(at, pairs["place"].to_numpy(), grade, len(names))
    return SeverityModel({name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-3}, thresholds)


def predict_severity(docs: DataFrame, model: SeverityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``severity`` (expected grade) and ``grade`` (the likeliest one).

    One pass without a shuffle.  A NULL or empty text has severity 0 and grade 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = StructType([*(docs.schema[c] for c in keep), StructField("severity", DoubleType()),
                         StructField("grade", IntegerType())])

    def run(batches):
        weights, thresholds = shared.value["weights"], shared.value["thresholds"]
        known = weights.keys()
        for batch in batches:
            score = np.full(batch.num_rows, -np.inf)
            for k, text in enumerate(batch.column(batch.num_columns - 1)):
                if text := text.as_py():
                    score[k] = sum(weights[x] for x in features(text) & known)
            below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -500, 500)))
            each = np.diff(np.column_stack([np.zeros(len(score)), below, np.ones(len(score))]), axis=1)
            severity = np.where(np.isinf(score), 0.0, (1 - below).sum(axis=1))
            grade = np.where(np.isinf(score), 0, each.argmax(axis=1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(severity), pa.array(grade)],
                                             [*keep, "severity", "grade"])

    return docs.select(*[docs[c] for c in keep], letters_only(docs["text"]).alias("_letters")).mapInArrow(run, schema)
