"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected, with stated confidence.

A document fails the base rule when it is too short or repeats itself too much.  Further signals
(symbols, capitals, repeated lines, word length) get their cutoffs from labelled documents: for each
stratum, the cutoff that rejects most bad documents among those for which an exact binomial test shows
that they reject at most a given share of good ones.  Cutoffs are tried from lenient to strict and the
search ends at the first that fails its test, so the steps need no correction among each other; strata
and signals share the error level (Bonferroni).  A stratum with too few labelled documents to prove
anything rejects nothing, and neither does a signal that finds no bad document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagscope.llm.text import hash_words, shingles, slices, utf8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
SYMBOLS = b"#*$%&|<>"
# Cutoffs of each signal, from lenient to strict; a document above the chosen cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "capitals_per_char": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "chars_per_word": [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0],
}


@dataclass(frozen=True)
class QualityRules:
    """Chosen cutoffs by signal and stratum, and the limits of the base rule."""

    cutoffs: dict[str, dict[str, float]]
    min_words: int = 50
    max_repeat_percent: int = 50


def _count(texts: pa.Array) -> np.ndarray:
    """The COUNTS of each text, one row for each."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    kinds = np.zeros((3, 256), bool)
    kinds[0] = (np.arange(256) & 0xC0) != 0x80  # first bytes of code points ...
    kinds[0, [0x20, *range(0x09, 0x0E)]] = False  # ... in words
    kinds[1, list(SYMBOLS)] = True
    kinds[2, 65:91] = True
    for first, last in slices(offsets):
        at = offsets[first : last + 1]
        words, bounds = hash_words(data, at)
        part = data[at[0] : at[-1]]
        sums = [np.diff(np.append(0, np.cumsum(kind[part]))[at - at[0]]) for kind in kinds]
        out[first:last, 0] = np.diff(bounds)
        out[first:last, 1], out[first:last, 2], out[first:last, 6] = sums
        for row in range(first, last):
            lines = [x for x in data[offsets[row] : offsets[row + 1]].tobytes().split(b"\n") if x.strip()]
            out[row, 3], out[row, 5] = len(lines) - len(set(lines)), len(lines)
            out[row, 4] = _repeated(words[bounds[row - first] : bounds[row - first + 1]])
    return out


def _repeated(words: np.ndarray) -> int:
    """Words that lie in a 3-word window which the text holds twice or more."""
    if len(words) < 4:
        return 0
    windows = shingles(words, 3)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hit = np.zeros(len(words), bool)
    for k in range(3):
        hit[k : k + len(windows)] |= twice
    return int(hit.sum())


def count_text(docs: DataFrame, keep: list[str], name: str = "counts") -> DataFrame:
    """Columns ``keep`` of ``docs`` and a struct ``name`` with the COUNTS of column ``text`` (0 for NULL)."""
    counts = StructType([StructField(c, LongType()) for c in COUNTS])
    schema = StructType([*(docs.schema[c] for c in keep), StructField(name, counts)])

    def run(batches):
        for batch in batches:
            found = _count(batch.column(batch.num_columns - 1))
            struct = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(len(COUNTS))], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], [*keep, name])

    return docs.select(*[docs[c] for c in keep], docs["text"].alias("_text")).mapInArrow(run, schema)


def signals(counts: Column) -> dict[str, Column]:
    """The signals that cutoffs apply to; high values are bad, and an empty text has none."""
    share = lambda a, b: F.coalesce(counts[a] / F.nullif(counts[b], F.lit(0)), F.lit(0.0))
    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_char": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def base_failed(counts: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too large a share of them in repeated 3-word windows."""
    return (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` hits in ``n`` draws that hit with probability ``p``."""
    if k >= n * p:
        return 1.0
    i = np.arange(1, k + 1, dtype=float)
    logs = np.append(0.0, np.cumsum(np.log((n - i + 1) / i) + np.log(p / (1 - p)))) + n * np.log1p(-p)
    return float(np.exp(logs).sum())


def fit_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02,
                      confidence: float = 0.95, cutoffs: dict[str, list[float]] = CUTOFFS) -> QualityRules:
    """Choose cutoffs from the documents that ``labels`` (doc_id, quality) calls good (1) or bad (0).

    In each stratum all signals together reject at most ``max_false_rejection`` of the good documents
    that pass the base rule; with probability ``confidence`` this holds for all strata at once.
    Copies of a text prove no more than the text itself, so each counts once in a stratum.  Labels that are
    NULL, contradict each other (also by way of copies) or name no document teach nothing.  Only counts by
    stratum reach the driver, so strata should be few (languages, not authors).
    """
    known = (labels.groupBy("doc_id").agg(F.min("quality").alias("_good"), F.max("quality").alias("_most"))
             .filter("_good = _most").select(F.col("doc_id").alias("_labelled"), "_good"))
    counted = count_text(docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
                                     F.xxhash64("text").alias("_digest"), "text"), ["doc_id", "_stratum", "_digest"])
    labelled = (counted.filter(~base_failed(F.col("counts"))).select("doc_id", "_stratum", "_digest", *[
        v.alias(k) for k, v in signals(F.col("counts")).items()]).join(known, F.col("doc_id") == F.col("_labelled")))
    holdout = labelled.groupBy("_stratum", "_digest").agg(
        F.min("_good").alias("_good"), F.max("_good").alias("_most"), *[F.min(name).alias(name) for name in cutoffs]
    ).filter("_good = _most")
    over = [F.count_if((F.col("_good") == good) & (F.col(name) > cut)).alias(f"{name}_{i}_{good}")
            for name, cuts in cutoffs.items() for i, cut in enumerate(cuts) for good in (0, 1)]
    rows = holdout.groupBy("_stratum").agg(F.count_if(F.col("_good") == 1).alias("n"), *over).collect()

    level, share = (1 - confidence) / max(1, len(rows) * len(cutoffs)), max_false_rejection / len(cutoffs)
    chosen: dict[str, dict[str, float]] = {name: {} for name in cutoffs}
    for row in rows:
        for name, cuts in cutoffs.items():
            most = 0
            for i, cut in enumerate(cuts):
                if binomial_tail(row[f"{name}_{i}_1"], row["n"], share) > level:
                    break
                if row[f"{name}_{i}_0"] > most:
                    most = row[f"{name}_{i}_0"]
                    chosen[name][row["_stratum"]] = cut
    return QualityRules(chosen)


def judge_quality(docs: DataFrame, rules: QualityRules, keep: list[str], stratum: str = "lang") -> DataFrame:
    """Columns ``keep`` of ``docs``, the struct ``counts``, and booleans ``base_failed`` and ``kept``.

    One pass without a shuffle.  A NULL or empty text fails the base rule.
    """
    names = [*keep, *([stratum] if stratum not in keep else [])]
    judged = count_text(docs, names, "_counts")
    group, found = F.coalesce(judged[stratum].cast("string"), F.lit("")), F.col("_counts")
    bad = F.lit(False)
    for name, value in signals(found).items():
        for key, cut in rules.cutoffs.get(name, {}).items():
            bad = bad | ((group == key) & (value > cut))
    failed = base_failed(found, rules.min_words, rules.max_repeat_percent)
    return judged.select(*[judged[c] for c in keep], found.alias("counts"), failed.alias("base_failed"),
                         (~failed & ~bad).alias("kept"))
