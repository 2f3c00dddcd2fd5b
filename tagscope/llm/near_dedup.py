"""Near-duplicate documents by a chosen-path similarity join over word shingles.

1. Every text becomes its set of distinct shingles (hashes) and a sketch of minwise tokens.  Texts with
   equal sets collapse into one representative.
2. Several independent trees branch the representatives: each node picks one or two sketch places, and a
   document follows the tokens it has there, so that similar documents tend to stay together.  A node
   compares its sketches exhaustively if that takes few comparisons for each document: it is small, or
   most of it turns out to be alike.  In other nodes, the documents that have not been compared with all
   others by then branch again.
3. Documents that any tree ties together form a candidate group.  Its members are compared on their full
   shingle sets, so a link is always a true one.

Comparing walks from document to document and looks only at those not yet reached.  This finds the
connected components without listing all pairs, and a large group of copies costs little more than a
pass.  Groups too large for one task are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagscope.llm.components import connected_components
from tagscope.llm.text import hash_words, mix, shingles, slices, utf8
from tagscope.sources.workspace import cut_lineage

PLACES = 64  # minwise tokens in a sketch
EFFORT = 64  # comparisons for each document of a node after which it branches again
REWARD = 64  # times as many for each document that turns out to be linked
MAX_DEPTH = 4
BLOCK_SKETCHES = 50_000  # sketches compared in one task
BLOCK_SHINGLES = 4_000_000  # shingles compared in one task
_FACTORS = mix(np.arange(1, 2 * PLACES + 1)).reshape(2, PLACES) | np.uint64(1)


def minwise(found: np.ndarray) -> np.ndarray:
    """The least shingle under each of PLACES orders, as 16-bit tokens."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for k in range(0, len(found), 4096):
        np.minimum(least, (found[k : k + 4096, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the set, and its sketch, for column ``text``."""

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            count, names, sketches = np.zeros(len(offsets) - 1, np.int64), np.zeros((2, len(offsets) - 1), np.int64), []
            for first, last in slices(offsets):
                words, bounds = hash_words(data, offsets[first : last + 1], lower=True)
                for row in range(first, last):
                    found = np.unique(shingles(words[bounds[row - first] : bounds[row - first + 1]], size))
                    count[row] = len(found)
                    names[:, row] = found.sum().view(np.int64), mix(found).sum().view(np.int64)
                    sketches.append(minwise(found).tobytes() if len(found) else b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(names[0]), pa.array(names[1]),
                                              pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "s1", "s2", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, s1 long, s2 long, sketch binary")


def _branch(nodes: np.ndarray, sketches: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes that documents go to: one for each place that their node picks, 1 / ``overlap`` on average."""
    dice = mix(nodes)
    rows, children = [], []
    for k in range(math.ceil(1 / overlap)):
        goes = np.flatnonzero((dice >> np.uint64(40)).astype(float) / 2**24 < 1 / overlap - k)
        place = ((dice[goes] >> np.uint64(8 * k)) % np.uint64(PLACES)).astype(np.int64)
        token = sketches[goes, place].astype(np.uint64)
        rows.append(goes)
        children.append(mix(nodes[goes] * np.uint64(31) + place.astype(np.uint64) * np.uint64(65537 * 3) + token + np.uint64(k + 1)))
    return np.concatenate(rows), np.concatenate(children)


def _nodes(table: DataFrame, trees: int, overlap: float) -> DataFrame:
    """Rows of ``table`` (doc, sketch and, below the roots, node) in their child nodes, for each of ``trees`` roots."""
    deeper = "node" in table.columns

    def run(batches):
        for batch in batches:
            sketches = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, PLACES)
            starts = [batch.column(2).to_numpy().view(np.uint64)] if deeper else \
                [np.full(len(sketches), mix(np.array([t + 1]))[0]) for t in range(trees)]
            for start in starts if len(sketches) else []:
                rows, children = _branch(start, sketches, overlap)
                chosen = batch.select([0, 1]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(children.view(np.int64))],
                                                 ["doc", "sketch", "node"])

    return table.select("doc", "sketch", *["node"] * deeper).mapInArrow(run, "doc long, sketch binary, node long")


def in_blocks(members: DataFrame, group: str, blocks: str, row: str) -> DataFrame:
    """Members of groups dealt into ``blocks`` blocks, each row once for every pair of blocks that has its own.

    Column ``part`` names the group and the pair; every two members of a group share some part.
    """
    own, many = F.pmod(F.xxhash64(F.lit(7), row), F.col(blocks)), F.col(blocks)
    other = F.explode(F.when(many == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), many - 1)))
    dealt = members.withColumn("_own", own).withColumn("_other", other)
    return dealt.withColumn("part", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop(
        "_own", "_other")


def _densest_first(ids: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Rows of a node, those first whose tokens many others share: members of a large group, if there is one."""
    shared = np.zeros(len(ids), np.int64)
    if len(ids) > EFFORT:  # a smaller node is compared whole in any order
        for tokens in sketches.T[::8]:
            shared += np.bincount(tokens)[tokens]
    return np.lexsort((ids, -shared))


def _walk(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray], order: np.ndarray, effort: float = math.inf
          ) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that join the connected documents of a group; ``near`` tells which of some rows are linked with a row.

    Gives up after ``effort`` comparisons for each document, and REWARD times as many for each that was linked,
    so a group of copies is walked to its end and one of unlike documents is not.  The second result are the
    rows that may have links still unknown: only to each other, since every other row has been compared with them.
    """
    left, links, spent = order, [], 0
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            spent += len(left)
            if spent > effort * (len(ids) + REWARD * len(links)):
                return links, [*queue, *left]
            row = queue.pop()
            linked = near(row, left)
            links += [(int(ids[row]), int(ids[other])) for other in left[linked]]
            queue += list(left[linked])
            left = left[~linked]
    return links, []


def _by_part(batches, part: int) -> Iterator[pa.Table]:
    """Whole groups of rows with an equal value in column ``part``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(part).to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for first, last in zip(edges[:-1], edges[1:]):
            if held and held[0].column(part)[0].as_py() != values[first]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def _grouped(rows: DataFrame, part: str) -> DataFrame:
    return rows.repartition(F.col(part)).sortWithinPartitions(part)


def _sketch_links(nodes: DataFrame, places: int, effort: float = math.inf) -> DataFrame:
    """Links (a, b) between the documents of each part whose sketches agree in at least ``places`` places.

    Of a part that takes more than ``effort``, each document left open has a row of its own: ``a`` with its
    ``sketch`` and the part in column ``open``.
    """

    def run(batches):
        for group in _by_part(batches, 0):
            if group.num_rows > 1:
                ids = group.column(1).to_numpy()
                sketches = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint16).reshape(-1, PLACES)
                near = lambda row, others: (sketches[others] == sketches[row]).sum(axis=1) >= places
                links, open_ = _walk(ids, near, _densest_first(ids, sketches), effort)
                part = group.column(0)[0].as_py()
                rows = [(*link, None, None) for link in links] + [(int(ids[k]), None, part, sketches[k].tobytes()) for k in open_]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    names, kinds = ["a", "b", "open", "sketch"], [pa.int64()] * 3 + [pa.binary()]
    return _grouped(nodes, "part").select("part", "doc", "sketch").mapInArrow(run, "a long, b long, open long, sketch binary")


def _set_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the documents of each part whose shingle sets overlap in ``percent`` of their union."""

    def run(batches):
        for group in _by_part(batches, 0):
            ids = group.column(1).to_numpy()
            sets = []
            for texts in group.column(2).chunks:
                data, offsets = utf8(texts)
                for first, last in slices(offsets):
                    words, bounds = hash_words(data, offsets[first : last + 1], lower=True)
                    sets += [np.unique(shingles(words[a:b], size)) for a, b in zip(bounds[:-1], bounds[1:])]
            lengths = np.array([len(x) for x in sets])
            ends = np.cumsum(lengths)
            names, every = np.unique(np.concatenate(sets), return_inverse=True)
            mine = np.zeros(len(names), bool)

            def near(row, others):
                linked = np.zeros(len(others), bool)
                fits = np.flatnonzero((100 * np.minimum(lengths[others], lengths[row]) >=
                                       percent * np.maximum(lengths[others], lengths[row])) & (lengths[others] > 0))
                if len(fits):
                    chosen = others[fits]
                    before = np.cumsum(lengths[chosen]) - lengths[chosen]
                    places = np.repeat(ends[chosen] - lengths[chosen] - before, lengths[chosen]) + np.arange(
                        lengths[chosen].sum())
                    own = every[ends[row] - lengths[row] : ends[row]]
                    mine[own] = True
                    both = np.add.reduceat(mine[every[places]].astype(np.int64), before)
                    mine[own] = False
                    linked[fits] = 100 * both >= percent * (lengths[chosen] + lengths[row] - both)
                return linked

            if links := _walk(ids, near, np.argsort(ids))[0]:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _grouped(texts, "part").select("part", "doc", "text").mapInArrow(run, "a long, b long")


def sketch_plan(recall: float, similarity: float, depth: int = MAX_DEPTH) -> tuple[int, int]:
    """(places, trees) that find a pair of the given similarity with probability ``recall``.

    A pair is found if its sketches agree in that many places and it meets in a node of some tree.  All trees
    branch by the same sketch, so the chance to meet is worked out for each number of places that may agree.
    """
    agree, missed = np.arange(PLACES + 1), 1 - recall
    odds = np.array([math.comb(PLACES, k) * similarity**k * (1 - similarity) ** (PLACES - k) for k in range(PLACES + 1)])
    if missed <= odds[0]:
        raise ValueError(f"sketches of {PLACES} places can't reach recall {recall} at similarity {similarity}")
    places = int(np.searchsorted(np.cumsum(odds), missed / 10, "right"))  # a tenth of the misses is left to the sketch
    meets, (whole, part) = np.ones(PLACES + 1), divmod(1 / similarity, 1)
    for _ in range(depth):
        once = agree / PLACES * meets
        meets = 1 - (1 - once) ** whole * (1 - part * once)
    trees = 1
    while odds[:places].sum() + (odds * (1 - meets) ** trees)[places:].sum() > missed:
        trees += 1
    return places, trees


def _candidate_groups(reps: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(node, component) of documents that trees tie together by their sketches; reps: doc, sketch."""
    (places, trees), found = sketch_plan(recall, similarity), []
    nodes = _nodes(reps, trees, similarity)
    for depth in range(1, MAX_DEPTH + 1):
        sizes = cut_lineage(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
        fits = F.col("size") <= BLOCK_SKETCHES
        tried = cut_lineage(_sketch_links(nodes.join(sizes.filter(fits), "node").withColumn("part", F.col("node")), places, EFFORT))
        found.append(tried.filter("open is null").select("a", "b").distinct())
        open_ = cut_lineage(tried.filter("open is not null").select(F.col("a").alias("doc"), "sketch", F.col("open").alias("node")).union(
            nodes.join(sizes.filter(~fits), "node").select("doc", "sketch", "node")))
        if open_.isEmpty():
            break
        if depth < MAX_DEPTH:
            nodes = cut_lineage(_nodes(open_, 1, similarity))
        else:
            blocks = open_.join(sizes, "node").withColumn("blocks", F.ceil(F.col("size") / BLOCK_SKETCHES))
            found.append(_sketch_links(in_blocks(blocks, "node", "blocks", "doc"), places).select("a", "b").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, recall: float = 0.999) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of distinct ``shingle_words``-word shingles (A-Z folded, words
    split at ASCII white space) share ``percent`` of their union.  ``component_id`` is the smallest
    doc_id that links reach and ``kept`` marks that document.  A shorter text is one shingle; a NULL text
    or one without words links with nothing.  ``recall`` is the chance to find a link that just meets
    ``percent``; closer texts are found more surely.  Rows that share a doc_id count as one document; a
    row without doc_id takes the component of its exact copies and is kept if it has none.
    """
    sets = cut_lineage(shingle_sets(docs, shingle_words))
    name = ["n_shingles", "s1", "s2"]
    first = (sets.filter("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("rep")).filter("rep is not null"))
    reps = cut_lineage(sets.join(first, name).filter("doc_id = rep").select(F.col("rep").alias("doc"), "sketch", *name)
                       .dropDuplicates(["doc", *name]))
    groups = cut_lineage(_candidate_groups(reps.select("doc", "sketch"), percent / 100, recall)
                         .join(reps.select(F.col("doc").alias("node"), "n_shingles"), "node"))
    total = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = in_blocks(groups.select("node", "component").distinct().join(total, "component"), "component", "blocks", "node")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(
        members.select(F.col("node").alias("doc"), "part"), "doc")
    linked = connected_components(_set_links(texts, shingle_words, percent))
    placed = reps.join(linked, F.col("doc") == F.col("node"), "left").select(
        *name, F.coalesce("component", "doc").alias("component_id")).groupBy(*name).agg(F.min("component_id").alias("found"))
    found = sets.select("doc_id", *name).join(placed, name, "left")
    component = F.coalesce("found", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
