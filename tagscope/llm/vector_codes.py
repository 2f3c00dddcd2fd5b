"""Compact vector codes: each part of a vector is named by the nearest entry of a learnt codebook.

Codebooks are learnt in rounds: every part goes to its nearest entry, then entries move to the mean of their
parts.  Most entries need not be looked at again in later rounds.  Each part remembers how near any entry of
a group was when the group was last scanned, and in which round that was.  All codebooks so far are kept, so
the distance that an entry has really moved since that round is known.  It is never more than the sum of its
steps, and a group is scanned again only if that distance could have brought an entry near enough.

Vectors stay where they are; each task sends one sum per entry, and only codebooks reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagscope.sources.workspace import cut_lineage

GROUP = 32  # entries that share a bound
LARGEST = 1 << 27  # of a component: squared distances of 64-component parts stay within 64 bits
_SLACK = 1e-6  # of a distance: bounds are rounded, distances that decide are not
_STATE = {"vector": np.int64, "codes": np.int32, "near": np.float32, "seen": np.uint8, "errors": np.int64}


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors."""
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * parts.shape[1] * int(most) ** 2 < 2**53:  # then all sums are whole numbers in doubles too
        a, b = parts.astype(float), entries.astype(float)
        return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(parts: np.ndarray, books: list[np.ndarray], codes: np.ndarray, near: np.ndarray, seen: np.ndarray
           ) -> tuple[np.ndarray, int]:
    """Assign ``parts`` to the nearest entry of the last of ``books``, the lower one of equals.

    ``codes`` has each part's entry of the round before, ``near`` how near each group of entries was in round
    ``seen`` (minus infinity: never scanned); all three are brought up to date.  Returns the squared distances
    and how many parts were compared with a group.
    """
    book, now, scans = books[-1], len(books) - 1, 0
    best = np.full(len(parts), np.iinfo(np.int64).max)
    groups = range(0, len(book), GROUP)
    moved = np.array([[np.sqrt(squared_steps(book[g : g + GROUP], old[g : g + GROUP])) for g in groups] for old in books])
    before = codes // GROUP
    for own in (True, False):  # the group of the last entry comes first and sets the distance to beat
        root = np.sqrt(best)
        for number, g in enumerate(groups):
            if own:
                rows = np.flatnonzero(before == number)
            else:
                least = near[:, number] - moved[seen[:, number], number]
                rows = np.flatnonzero((before != number) & (least <= root + _SLACK * (1 + root + np.abs(near[:, number]))))
            if not len(rows):
                continue
            away = squared(parts[rows], book[g : g + GROUP])
            place = away.argmin(axis=1)
            found = away[np.arange(len(rows)), place]
            near[rows, number], seen[rows, number], scans = np.sqrt(found), now, scans + len(rows)
            better = (found < best[rows]) | ((found == best[rows]) & (g + place < codes[rows]))
            best[rows[better]], codes[rows[better]] = found[better], g + place[better]
    return best, scans


def squared_steps(new: np.ndarray, old: np.ndarray) -> int:
    """The longest way, squared, between an entry and what it was."""
    return int(((new - old) ** 2).sum(axis=1).max(initial=0))


def _read(batch: pa.RecordBatch, width: int, parts: int, groups: int) -> dict[str, np.ndarray]:
    """The state of a batch of vectors, as arrays that can be changed."""
    shapes = {"vector": (width,), "codes": (parts,), "near": (parts, groups), "seen": (parts, groups), "errors": (parts,)}
    return {c: np.frombuffer(b"".join(batch.column(c).to_pylist()), _STATE[c]).reshape(-1, *shapes[c]).copy()
            for c in batch.schema.names if c in shapes}


def _assigned(vectors: DataFrame, books: list[list[np.ndarray]], edges: list[int]) -> DataFrame:
    """``vectors`` (row and state) after one more assignment; ``books`` has the codebooks of all rounds, by part."""
    parts, groups = len(books), max(1, -(-len(books[0][0]) // GROUP))

    def run(batches):
        for batch in batches:
            state, n = _read(batch, edges[-1], parts, groups), batch.num_rows
            if "codes" not in state:
                state |= {"codes": np.zeros((n, parts), np.int32), "near": np.full((n, parts, groups), -np.inf, np.float32),
                          "seen": np.zeros((n, parts, groups), np.uint8)}
            state["errors"] = np.zeros((n, parts), np.int64)
            for k, history in enumerate(books):
                codes, near, seen = (state[c][:, k] for c in ("codes", "near", "seen"))
                state["errors"][:, k], _ = assign(state["vector"][:, edges[k] : edges[k + 1]], history, codes, near, seen)
            columns = [pa.array([row.tobytes() for row in state[c]], pa.binary()) for c in _STATE]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *_STATE])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.mapInArrow(run, f"row {row}, " + ", ".join(f"{c} binary" for c in _STATE))


def _means(vectors: DataFrame, last: list[np.ndarray], edges: list[int]) -> list[np.ndarray]:
    """The mean of the parts at each entry, rounded down; entries without parts stay as they are."""
    entries, width = len(last[0]), edges[-1]

    def run(batches):
        counts, sums = np.zeros((len(last), entries), np.int64), np.zeros((entries, width), np.int64)
        for batch in batches:
            state = _read(batch, width, len(last), 1)
            for k in range(len(last)):
                codes = state["codes"][:, k]
                counts[k] += np.bincount(codes, minlength=entries)
                for c in range(edges[k], edges[k + 1]):
                    sums[:, c] += np.bincount(codes, state["vector"][:, c], entries).astype(np.int64)
        totals = np.append(counts, sums)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[cells])], ["cell", "total"])

    found = vectors.select("vector", "codes").mapInArrow(run, "cell long, total long").groupBy("cell").agg(
        F.sum("total").alias("total")).toArrow()
    totals = np.zeros(entries * (len(last) + width), np.int64)
    totals[found["cell"].to_numpy()] = found["total"].to_numpy()
    counts, sums = totals[: entries * len(last)].reshape(-1, entries), totals[entries * len(last) :].reshape(entries, width)
    return [np.where(counts[k][:, None] > 0, sums[:, edges[k] : edges[k + 1]] // np.maximum(counts[k], 1)[:, None], last[k])
            for k in range(len(last))]


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for ``vectors`` (vec_id, an integer array ``vector`` and any other columns), and the codebooks by part.

    Returns ``row`` (the other columns, vec_id included, in one struct), ``code`` (the entry of each part, two
    hex digits each, or more for larger codebooks) and ``error`` (squared distance to the named entries).
    Codebooks start with the vectors of the smallest vec_ids, equal ones by vector; repeated rows count each
    time, and rows without vec_id come last.  NULL vectors are left out, and so are those whose length isn't
    that of the very first one.  Parts differ by one component if the length can't be divided.  A component
    of 2^27 or more in size is an error, since exact distances would no longer fit.
    """
    spark = vectors.sparkSession
    sound = vectors.filter("vector is not null")
    start = sound.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries)
    first = [r.vector for r in start.limit(1).collect()]
    width = len(first[0]) if first else 0
    row = F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row")
    names = sound.select(row).schema["row"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"row {names}, code string, error long"), [np.zeros((0, 0), np.int64)] * parts
    sound = sound.filter(F.size("vector") == width)
    start = sound.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries)
    edges = [width * k // parts for k in range(parts + 1)]
    book = np.array([r.vector for r in start.collect()], np.int64).reshape(-1, width)
    books = [[book[:, a:b]] for a, b in zip(edges, edges[1:])]

    def packed(batches):
        for batch in batches:
            whole = batch.column(1).flatten().to_numpy().reshape(-1, width)
            if np.abs(whole).max(initial=0) >= LARGEST:
                raise ValueError(f"vectors hold a component of {LARGEST} or more in size")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in whole], pa.binary())], ["row", "vector"])

    state = sound.select(row, "vector").mapInArrow(packed, f"row {names}, vector binary")
    for _ in range(rounds):
        state = cut_lineage(_assigned(state, books, edges))
        for history, entry in zip(books, _means(state, [history[-1] for history in books], edges)):
            history.append(entry)
    digits = max(2, len(f"{entries - 1:x}"))

    def coded(batches):
        for batch in batches:
            found = _read(batch, width, parts, 1)
            codes = ["".join(f"{code:0{digits}x}" for code in row) for row in found["codes"].tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(codes, pa.string()),
                                              pa.array(found["errors"].sum(axis=1))], ["row", "code", "error"])

    last = _assigned(state, books, edges).select("row", "codes", "errors")
    return last.mapInArrow(coded, f"row {names}, code string, error long"), [history[-1] for history in books]
