"""Language identification by cross-parsing against suffix automata.

For each language a sample of labelled text becomes a suffix automaton, which recognises exactly the
substrings of that sample.  A new text is parsed greedily into the longest phrases that the automaton
knows.  Text in the same language needs few, long phrases; the language with the lowest cost wins,
where a phrase costs the logarithm of the sample's length (the bits that point to it).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagscope.llm.text import letters_only, slices, utf8

UNKNOWN = "und"
WINDOW = 512  # bytes parsed at a stretch; phrases go on across window edges
PASSAGE = 1000  # characters that a labelled text gives to the sample
_PAD = 0


@dataclass(frozen=True)
class LanguageModel:
    """For each language the phrase cost and the automaton; ``symbols`` maps bytes to automaton columns.

    An automaton is a flat table: entry ``state + symbol`` holds the next state times two, plus one when
    a phrase ends there.  States are offsets into the table.
    """

    languages: list[str]
    costs: list[float]
    symbols: np.ndarray
    tables: list[np.ndarray]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new, state = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state != -1 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state != -1:
            target = following[state][symbol]
            if length[target] != length[state] + 1:  # split off the shorter substrings of the target
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = copy
                while state != -1 and following[state].get(symbol) == target:
                    following[state][symbol] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return following


def _table(following: list[dict[int, int]], width: int) -> np.ndarray:
    """The automaton as a flat table in which a phrase that cannot go on ends and the next one starts."""
    start = np.full(width, 1, np.int64)
    for symbol, target in following[0].items():
        start[symbol] = 2 * target * width + 1
    start[_PAD] = 0
    table = np.tile(start, (len(following), 1))
    for state, known in enumerate(following):
        for symbol, target in known.items():
            table[state, symbol] = 2 * target * width
    return table.astype(np.int32).ravel()


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from one sample text per language, as ``letters_only`` leaves it."""
    texts = {lang: text.encode() for lang, text in sorted(samples.items()) if text}
    seen = sorted(set(b"".join(texts.values())))
    symbols = np.full(256, len(seen) + 1, np.uint8 if len(seen) < 254 else np.uint16)  # the last: in no sample
    symbols[seen] = np.arange(1, len(seen) + 1)
    tables = [_table(suffix_automaton(symbols[np.frombuffer(t, np.uint8)].tolist()), len(seen) + 2)
              for t in texts.values()]
    return LanguageModel(list(texts), [float(np.log2(len(t) + 1)) for t in texts.values()], symbols, tables)


def learn_languages(labelled: DataFrame, sample_chars: int = 50_000) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), using at most ``sample_chars`` characters of each language.

    The sample is drawn by a hash of the text: passages of 1000 characters from anywhere in the chosen
    texts.  It is bounded, so a model is as large for a huge corpus as for a small one.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("text", "lang")
    wanted = -(-sample_chars // PASSAGE)
    dice = F.xxhash64("text")
    # All copies of a text are drawn together, so they count once.
    counts = labelled.groupBy("lang").agg(F.count_distinct(dice).alias("texts")).collect()
    # Texts shorter than a passage give less, so twice as many are drawn as would do.
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], F.lit(min(1.0, 2 * wanted / row["texts"]))).otherwise(share)
    drawn = labelled.filter(F.pmod(dice, F.lit(1 << 50)) < share * (1 << 50)).select("lang", letters_only(
        F.col("text")).alias("t"), dice.alias("dice"))
    at = F.pmod(F.xxhash64("dice"), F.greatest(F.length("t") - PASSAGE, F.lit(0)) + 1) + 1
    rows = drawn.select("lang", "dice", F.substr("t", at.cast("int"), F.lit(PASSAGE)).alias("t")).distinct().collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["dice"], r["t"])):
        samples.setdefault(row["lang"], []).append(row["t"])
    return build_model({lang: " ".join(texts)[:sample_chars].strip() for lang, texts in samples.items()})


def phrases(windows: np.ndarray, table: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that end in each column of ``windows``, entered in ``state``, and the states after them.

    All columns are parsed in step.
    """
    ended = np.zeros(windows.shape[1], np.int32)
    for symbols in windows:
        step = table[state + symbols]
        ended += step & 1
        state = step >> 1
    return ended, state


def parse(windows: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that end in each window of texts whose windows follow each other; ``first`` marks where a text begins.

    Every window is parsed as if a phrase began there, and again if the window before it turns out to end
    within one.  Two parses of a text soon agree on where phrases end, so few windows need a third.
    """
    entered = np.zeros(windows.shape[1], np.int32)
    ended, left = phrases(windows, table, entered)
    while True:
        carried = np.where(first, 0, np.roll(left, 1)).astype(np.int32)
        wrong = np.flatnonzero(carried != entered)
        if not len(wrong):
            return ended
        entered[wrong] = carried[wrong]
        ended[wrong], left[wrong] = phrases(np.ascontiguousarray(windows[:, wrong]), table, entered[wrong])


def costs(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The bits that each language's phrases cost, one row for each text."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(model.languages)))
    for first, last in slices(offsets, 8 << 20):
        lengths = np.diff(offsets[first : last + 1])
        rows = -(-lengths // WINDOW)
        begin = np.cumsum(rows) - rows
        windows = np.full(int(rows.sum()) * WINDOW, _PAD, model.symbols.dtype)
        for k, length in enumerate(lengths):
            at = offsets[first + k]
            windows[begin[k] * WINDOW : begin[k] * WINDOW + length] = model.symbols[data[at : at + length]]
        windows = np.ascontiguousarray(windows.reshape(-1, WINDOW).T)
        owner = np.repeat(np.arange(last - first), rows)
        head = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
        for k, (table, cost) in enumerate(zip(model.tables, model.costs)):
            ended = np.bincount(owner, parse(windows, head, table), last - first)
            out[first:last, k] = (ended + (rows > 0)) * cost
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs``.

    ``score`` is the share of its cost that the best language saves against the second best: near 0 for
    a tie, which the first language in order wins, and 1 if only one was learnt.  A text that is NULL or
    has no letter is ``und`` with score 0, and so is every text if no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches):
        model = LanguageModel(**shared.value)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            found, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if len(names) > 1:
                cost = costs(batch.column(1), model)
                ranked = np.sort(cost, axis=1)
                some = ranked[:, 0] > 0
                found[some] = cost[some].argmin(axis=1)
                score[some] = 1 - ranked[some, 0] / ranked[some, 1] if len(names) > 2 else 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[found], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    text = F.col(text) if isinstance(text, str) else text
    return docs.select("doc_id", F.when(text.rlike(r"\p{L}"), letters_only(text))).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
