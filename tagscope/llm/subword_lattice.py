"""Probability of a text under a subword vocabulary, summed over all ways to cut it into pieces.

A tokenizer names one segmentation; here every one counts.  The probability that a text ends in pieces up to
some byte follows from those up to earlier bytes, so one pass from left to right adds up all paths (in
logarithms).  A text falls apart wherever no piece spans two neighbouring bytes.  These spans, mostly words,
repeat, and each is worked out once for a batch of texts.

The vocabulary is given.  Its ranks are the first scores; they are then fitted to the training texts by
expected counts over the same lattice, taken from a table of all distinct spans with their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from tagscope.llm.text import hash_spans, slices, utf8
from tagscope.sources.workspace import cut_lineage

_RANKS = 100  # added to a piece's rank: frequent pieces differ less than by their rank alone
SLICE_BYTES = 2 << 20  # texts whose spans are told apart at once
KNOWN_SPANS = 1_000_000  # scores that a task keeps for spans that come again
_UNSEEN = 0.1  # added to the expected count of every piece, so that no text is impossible


@dataclass(frozen=True)
class Lattice:
    """Pieces as a trie, their natural log scores, and that of the end of a text.

    Node 0 is the root and ``steps`` holds node * 256 + byte in ascending order; following step i leads to node
    i + 1, which is the end of piece ``pieces[i]`` (-1: none).  ``spans[a, b]`` tells if any piece has the bytes
    a and b side by side.
    """

    steps: np.ndarray
    pieces: np.ndarray
    spans: np.ndarray
    scores: np.ndarray
    end: float


def build_lattice(pieces: Iterable[bytes]) -> Lattice:
    """A lattice over distinct ``pieces``, most frequent first; bytes that are no piece are added at the end."""
    ranked = list(dict.fromkeys([piece for piece in pieces if piece] + [bytes([b]) for b in range(256)]))
    spans = np.zeros((256, 256), bool)
    for piece in ranked:
        spans[list(piece[:-1]), list(piece[1:])] = True
    level, steps, owners = {b"": 0}, [], []  # level by level, so that steps come in ascending order
    names = {piece: k for k, piece in enumerate(ranked)}
    for length in range(1, max(map(len, ranked)) + 1):
        prefixes = {piece[:length] for piece in ranked if len(piece) >= length}
        found = sorted((level[prefix[:-1]] * 256 + prefix[-1], prefix) for prefix in prefixes)
        level = {prefix: len(steps) + k + 1 for k, (_, prefix) in enumerate(found)}
        steps += [step for step, _ in found]
        owners += [names.get(prefix, -1) for _, prefix in found]
    scores = -np.log(np.arange(len(ranked) + 1) + _RANKS)
    scores -= np.log(np.exp(scores).sum())
    return Lattice(np.array(steps), np.array(owners), spans, scores[:-1], scores[-1])


def sentencepiece_vocabulary(path: str) -> list[bytes]:
    """The pieces of a SentencePiece model as UTF-8 with plain spaces, in order of its scores."""
    model = SentencePieceProcessor(model_file=path)
    usual = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return [model.id_to_piece(k).replace("▁", " ").encode() for k in sorted(usual, key=lambda k: -model.get_score(k))]


def _edges(data: np.ndarray, ends: np.ndarray, lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, piece) wherever a piece lies within a span; ``ends``: each byte's span's end."""
    start = np.arange(len(data))
    node, length, found = np.zeros(len(data), np.int64), 0, []
    while len(start):
        step = node * 256 + data[start + length]
        place = np.minimum(np.searchsorted(lattice.steps, step), len(lattice.steps) - 1)
        on = lattice.steps[place] == step
        start, place, length = start[on], place[on], length + 1
        whole = lattice.pieces[place] >= 0
        found.append((start[whole], start[whole] + length, lattice.pieces[place[whole]]))
        further = start + length < ends[start]
        start, node = start[further], place[further] + 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (start, start, start)


def _sum_paths(origin: np.ndarray, target: np.ndarray, order: np.ndarray, scores: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total`` (log, by place) all paths that reach ``target`` by edges from ``origin``, in steps of ``order``."""
    by = np.lexsort((target, order))
    origin, target, scores = origin[by], target[by], scores[by]
    for first, last in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(np.append(np.flatnonzero(np.diff(order[by], prepend=-1)), len(by)))):
        paths, places = total[origin[first:last]] + scores[first:last], target[first:last]
        heads = np.flatnonzero(np.diff(places, prepend=-1))
        most = np.maximum.reduceat(paths, heads)
        many = np.diff(np.append(heads, len(paths)))
        total[places[heads]] = most + np.log(np.add.reduceat(np.exp(paths - np.repeat(most, many)), heads))


def span_scores(data: np.ndarray, offsets: np.ndarray, lattice: Lattice, counts: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each span of ``data``, and the expected number of times that ``counts`` spans use each piece."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first, after, piece = _edges(data, offsets[1:][owner], lattice)
    span = owner[first]
    origin, target = first + span, after + span  # a span of n bytes has n + 1 places
    begins, finish = offsets[:-1] + np.arange(len(sizes)), offsets[1:] + np.arange(len(sizes))
    forward = np.full(len(data) + len(sizes), -np.inf)
    forward[begins] = 0.0
    _sum_paths(origin, target, after - offsets[span], lattice.scores[piece], forward)
    whole = forward[finish]
    if counts is None:
        return whole, None
    backward = np.full(len(forward), -np.inf)
    backward[finish] = 0.0
    _sum_paths(target, origin, offsets[span + 1] - first, lattice.scores[piece], backward)
    uses = np.exp(forward[origin] + lattice.scores[piece] + backward[target] - whole[span]) * counts[span]
    return whole, np.bincount(piece, uses, len(lattice.scores))


@dataclass(frozen=True)
class Spans:
    """The distinct spans of neighbouring texts: hashes, where one copy of each lies in ``data``, and how many there are.

    ``which`` has the distinct span of every span in the texts, and ``text`` the number of its text.
    """

    data: np.ndarray
    names: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    which: np.ndarray
    text: np.ndarray

    def take(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the chosen distinct spans, one after the other, and their offsets."""
        begins, sizes = self.begins[chosen], self.sizes[chosen]
        ends = np.cumsum(sizes)
        return self.data[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)], np.append(0, ends)


def _distinct_spans(texts: pa.Array, lattice: Lattice) -> Iterator[tuple[int, int, Spans]]:
    """The first and the last row of slices of ``texts``, and their spans."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        cut = np.ones(len(part), bool)
        cut[1:] = ~lattice.spans[part[:-1], part[1:]]
        cut[bounds[:-1][bounds[:-1] < len(part)]] = True
        begins = np.flatnonzero(cut)
        names, chosen, which, counts = np.unique(hash_spans(part + np.uint64(1), begins), return_index=True,
                                                 return_inverse=True, return_counts=True)
        text = np.repeat(np.arange(last - first), np.diff(np.searchsorted(begins, bounds)))
        yield first, last, Spans(part, names, begins[chosen], np.diff(np.append(begins, len(part)))[chosen], counts, which, text)


def fit_lattice(docs: DataFrame, vocabulary: Iterable[bytes], rounds: int = 2) -> Lattice:
    """Scores for ``vocabulary`` from all ``docs`` (text), by ``rounds`` of expected counts.

    Without texts the scores follow from the vocabulary's ranks alone.  The number of texts sets the
    probability that a text ends after a piece.
    """
    lattice = build_lattice(vocabulary)

    def spans(batches):
        for batch in batches:
            for _, _, found in _distinct_spans(batch.column(0), lattice):
                data, offsets = found.take()
                names = pa.Array.from_buffers(pa.large_binary(), len(found.names), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([names.cast(pa.binary()), pa.array(found.counts)], ["span", "total"])

    table = cut_lineage(docs.select("text").mapInArrow(spans, "span binary, total long").groupBy("span").agg(
        F.sum("total").alias("total")))
    texts = docs.count()
    for _ in range(rounds if texts else 0):
        now = lattice

        def expected(batches):
            totals = np.zeros(len(now.scores))
            for batch in batches:
                names = batch.column(0).cast(pa.large_binary())
                offsets = np.frombuffer(names.buffers()[1], np.int64)[names.offset : names.offset + len(names) + 1]
                if len(names):
                    data = np.frombuffer(names.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
                    totals += span_scores(data, offsets - offsets[0], now, batch.column(1).to_numpy())[1]
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "uses"])

        found = table.mapInArrow(expected, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full(len(lattice.scores), _UNSEEN)
        uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
        whole = np.log(uses.sum() + texts)
        lattice = Lattice(lattice.steps, lattice.pieces, lattice.spans, np.log(uses) - whole, np.log(texts) - whole)
    return lattice


def score_texts(docs: DataFrame, lattice: Lattice, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep`` in one struct), text and ``score``: log10 of the probability of the whole text.

    All segmentations into pieces count, and the end of the text is one more piece.  A NULL text reads as
    empty.  Any bytes can be scored, since every single byte is a piece.
    """

    def run(batches):
        names, known = np.zeros(0, np.uint64), np.zeros(0)  # spans that this task has met, in order of their hashes
        for batch in batches:
            scores = np.full(batch.num_rows, lattice.end)
            for first, last, spans in _distinct_spans(batch.column(1), lattice):
                new = np.flatnonzero(~np.isin(spans.names, names, assume_unique=True))
                found = span_scores(*spans.take(new), lattice)[0]
                if len(names) > KNOWN_SPANS:
                    old = np.isin(names, spans.names, assume_unique=True)
                    names, known = names[old], known[old]
                place = np.searchsorted(names, spans.names[new])
                names, known = np.insert(names, place, spans.names[new]), np.insert(known, place, found)
                mine = known[np.searchsorted(names, spans.names)]
                scores[first:last] += np.bincount(spans.text, mine[spans.which], last - first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores / np.log(10))], ["row", "text", "score"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, score double")
