"""Exact top-k search by inner product with M-trees.

Vectors are dealt over many trees of bounded size.  A tree is a set of pages; each entry holds a vector, its
distance to the page's parent vector and, above the leaves, the radius that covers everything below it.  A
query visits pages from the nearest on and stops when none can hold a better result.  The stored distances
rule out most entries by the triangle inequality before their own distance is computed.

Inner products become distances by one more component, which gives all vectors of a tree the length of its
longest: the nearest vector is then the one with the highest product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tagscope.sources.workspace import cut_lineage

PAGE = 64  # entries in a page
TREE_ROWS = 8192
QUERY_ROWS = 512  # queries that search a tree in one task
_SLACK = 1e-6  # of a distance: bounds are rounded, scores are not
_PAGES = "dim int, tree int, page int, leaf boolean, longest double, ids binary, vectors binary, rests binary, radii binary, to_parent binary"


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; NULL for a vector that is NULL or holds NULL, NaN or infinity."""
    double = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(double, lambda x: F.floor(x * factor)))


def build_pages(ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> tuple[float, list[dict]]:
    """An M-tree over integer vectors: the greatest length, squared, and the pages, the root first.

    In pages above the leaves ``ids`` are the numbers of the pages below.  Vectors so long that a product
    might leave the range of 64-bit integers are an error.
    """
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    longest = float(squares.max(initial=0.0))
    if longest >= 2.0**62:
        raise OverflowError("inner products of these vectors may exceed 64 bits; scale them down")
    rests = np.sqrt(longest - squares)
    dice, pages = np.random.default_rng(seed), []

    def away(rows, pivot):
        gap = (vectors[rows] - vectors[pivot]).astype(float)
        return np.sqrt((gap**2).sum(axis=1) + (rests[rows] - rests[pivot]) ** 2)

    def grow(rows: np.ndarray, from_parent: np.ndarray) -> int:
        number = len(pages)
        pages.append({})
        if len(rows) <= PAGE:
            pages[number] = {"leaf": True, "ids": ids[rows], "vectors": vectors[rows], "rests": rests[rows],
                             "radii": np.zeros(len(rows)), "to_parent": from_parent}
            return number
        fan = min(PAGE, -(-len(rows) // PAGE))
        picks = dice.choice(len(rows), max(2, fan), replace=False)
        gaps = np.stack([away(rows, rows[p]) for p in picks])
        nearest = gaps.argmin(axis=0)
        if (nearest == nearest[0]).all():  # copies of one vector: any split will do
            nearest = np.arange(len(rows)) % len(picks)
        below, radii, kept = [], [], []
        for k, pick in enumerate(picks):
            mine = nearest == k
            if mine.any():
                kept.append(pick)
                radii.append(gaps[k][mine].max())
                below.append(grow(rows[mine], gaps[k][mine]))
        at = rows[kept]
        pages[number] = {"leaf": False, "ids": np.array(below), "vectors": vectors[at], "rests": rests[at],
                         "radii": np.array(radii), "to_parent": from_parent[kept]}
        return number

    if len(ids):
        grow(np.arange(len(ids)), np.zeros(len(ids)))
    return longest, pages


def search(query: np.ndarray, own: int, k: int, longest: float, pages: list[dict]) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a tree, without id ``own``; of equal scores the smallest ids."""
    base = float((query.astype(float) ** 2).sum()) + longest
    slack = _SLACK * (1 + base**0.5)
    best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
    limit = np.inf  # distance of the worst result, once there are k
    open_ = [(0.0, 0, 0.0)] if pages else []  # (least distance below the page, page, distance of its parent)
    while open_:
        least, number, parent = heapq.heappop(open_)
        if least > limit + slack:
            break
        page = pages[number]
        vectors, ids, radii = page["vectors"], page["ids"], page["radii"]
        if number and limit < np.inf:  # the root has no parent
            near = np.flatnonzero(np.abs(parent - page["to_parent"]) - radii <= limit + slack)
            vectors, ids, radii = vectors[near], ids[near], radii[near]
        scores = vectors @ query
        if page["leaf"]:
            if len(best) == k:
                chosen = np.flatnonzero(scores >= best[0][0])
                scores, ids = scores[chosen], ids[chosen]
            for found in zip(scores.tolist(), (-ids).tolist()):
                if -found[1] != own:
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                limit = max(0.0, base - 2.0 * best[0][0]) ** 0.5
        else:
            away = np.sqrt(np.maximum(0.0, base - 2.0 * scores))
            for gap, child, radius in zip(away.tolist(), ids.tolist(), radii.tolist()):
                if gap - radius <= limit + slack:
                    heapq.heappush(open_, (max(0.0, gap - radius), child, gap))
    return [(score, -name) for score, name in sorted(best, reverse=True)]


def _page_rows(group: pa.Table) -> pa.Table:
    """The pages of the tree over a group of vectors."""
    dim, tree = group["dim"][0].as_py(), group["tree"][0].as_py()
    longest, pages = build_pages(group["id"].to_numpy(), _matrix(group["vector"], dim))
    rows = [{"dim": dim, "tree": tree, "page": k, "leaf": page["leaf"], "longest": longest} | {
        c: np.ascontiguousarray(page[c]).tobytes() for c in ("ids", "vectors", "rests", "radii", "to_parent")}
        for k, page in enumerate(pages)]
    kinds = {"dim": pa.int32(), "tree": pa.int32(), "page": pa.int32(), "leaf": pa.bool_(), "longest": pa.float64()}
    return pa.Table.from_pylist(rows, pa.schema([(c, kinds.get(c, pa.binary())) for c in rows[0]]))


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    flat = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(flat).astype(np.int64).reshape(len(column), dim)


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` vectors with the highest inner product for each query.

    ``vectors`` has vec_id and an integer array ``vector``; rows where the condition ``queries`` holds are
    searched for among all others.  Equal scores rank by vec_id, and a query with fewer than ``k`` others
    gets them all.  Rows without vec_id or vector take no part; of several vectors with one vec_id the
    least counts, and vectors are compared with those of the same length only; two empty ones score 0.
    """
    sound = vectors.filter("vec_id is not null and vector is not null").groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("vector").alias("vector"), F.max(queries).alias("asks")).withColumn("dim", F.size("vector"))
    sound = cut_lineage(sound)
    count = sound.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    trees, blocks = -(-count[0] // TREE_ROWS) or 1, -(-count[1] // QUERY_ROWS) or 1
    dealt = sound.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int"))
    index = cut_lineage(dealt.select("dim", "tree", "id", "vector").groupBy("dim", "tree").applyInArrow(_page_rows, _PAGES))

    def run(pages: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if pages.num_rows and asking.num_rows:
            dim, rows = pages["dim"][0].as_py(), pages.sort_by("page").to_pylist()
            whole = [{"leaf": r["leaf"], "ids": np.frombuffer(r["ids"], np.int64),
                      "vectors": np.frombuffer(r["vectors"], np.int64).reshape(len(r["ids"]) // 8, dim),
                      "radii": np.frombuffer(r["radii"]), "to_parent": np.frombuffer(r["to_parent"])} for r in rows]
            for own, query in zip(asking["id"].to_pylist(), _matrix(asking["vector"], dim)):
                found += [(own, name, score) for score, name in search(query, own, k, rows[0]["longest"], whole)]
        return pa.table({c: pa.array([x[i] for x in found], pa.int64()) for i, c in enumerate(("query_id", "vec_id", "score"))})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = sound.filter("asks").select("dim", "id", "vector", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast(
        "int").alias("block"), every(trees).alias("tree"))
    found = index.withColumn("block", every(blocks)).groupBy("dim", "tree", "block").cogroup(
        asking.groupBy("dim", "tree", "block")).applyInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
