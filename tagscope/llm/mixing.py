"""Mixing sources to target weights with budgets handed down a tree.

Documents are the leaves of a tree such as domain, language, source.  A token budget flows from the root:
each node divides its budget among its children by weight.  A child that cannot use its share, because its
documents run out, leaves the rest to its siblings; only what all of them cannot use goes back to the level
above.  A leaf may repeat its documents for some epochs; each epoch has its own seeded order, and the last
one is cut where the budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

CELLS = 4096  # parts of a leaf's order whose tokens are summed before single documents are looked at


def divide(budget: float, limits: Mapping[str, float], weights: Mapping[str, float]) -> dict[str, float]:
    """Shares of ``budget`` in proportion to ``weights``, none above its limit; what one leaves goes to the others."""
    shares, open_ = dict.fromkeys(limits, 0.0), {k for k in limits if weights.get(k, 1.0) > 0}
    while open_ and budget > 0:
        total = sum(weights.get(k, 1.0) for k in open_)
        full = {k for k in open_ if budget * weights.get(k, 1.0) / total >= limits[k]}
        for k in full or open_:
            shares[k] = limits[k] if full else budget * weights.get(k, 1.0) / total
        if not full:
            break
        open_ -= full
        budget -= sum(limits[k] for k in full)
    return shares


def budgets(leaves: Mapping[tuple[str, ...], float], budget: float,
            weights: Mapping[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """The budget of each leaf; ``leaves`` maps paths to what they can use, ``weights`` paths of any length to weights."""
    depth = len(next(iter(leaves), ()))
    limits: dict[tuple[str, ...], float] = {}
    for path, limit in leaves.items():
        for k in range(depth + 1):
            limits[path[:k]] = limits.get(path[:k], 0.0) + limit
    given = {(): min(budget, limits.get((), 0.0))}
    for k in range(depth):
        children: dict[tuple[str, ...], dict[str, float]] = {}
        for path in (p for p in limits if len(p) == k + 1):
            children.setdefault(path[:-1], {})[path[-1]] = limits[path]
        for node, below in children.items():
            shares = divide(given[node], below, {c: weights.get((*node, c), 1.0) for c in below})
            given |= {(*node, c): share for c, share in shares.items()}
    return {path: given[path] for path in leaves}


def mix(docs: DataFrame, levels: list[Column], tokens: Column, weights: Mapping[tuple[str, ...], float], budget: float,
        epochs: int = 1, seed: int = 0, name: str = "copies") -> DataFrame:
    """``docs`` with column ``name``: how often to take each row so that the mixture meets its weights.

    ``levels`` are the tree's columns from the top (NULL is a node named ''), ``tokens`` a row's size.
    ``weights`` gives the share of a node among its siblings, by path; those not named have weight 1.
    ``budget`` is a share of all tokens there are, so 0.5 selects half as many.  No leaf is taken more than
    ``epochs`` times.  Rows equal in doc_id and text stand and fall together.  The rows themselves are never
    shuffled: only sums by leaf, and the cut of each leaf's last epoch, travel.  They are one small row
    for each leaf, and so must fit the driver.
    """
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels])
    size = F.coalesce(tokens.cast("long"), F.lit(0).cast("long"))
    spark = docs.sparkSession
    rows = docs.select(path.alias("_leaf"), size.alias("_size")).groupBy("_leaf").agg(F.sum("_size").alias("n")).collect()
    there = {tuple(r["_leaf"]): r["n"] for r in rows}
    given = budgets({p: float(n * epochs) for p, n in there.items()}, budget * sum(there.values()), weights)
    plan = [(list(p), min(epochs, int(given[p] // n)) if n else epochs, given[p] % n if n else 0.0)
            for p, n in there.items()]
    leaves = spark.createDataFrame([(*x, seed + x[1]) for x in plan],
                                   "_leaf array<string>, _whole int, _rest double, _epoch long")

    # In the last epoch rows follow their dice; tokens summed by cell tell in which cell the budget ends.
    dice = F.shiftrightunsigned(F.xxhash64("_epoch", F.xxhash64("doc_id", "text")), 1)
    cell = F.shiftright("_dice", 63 - (CELLS - 1).bit_length())
    placed = docs.select("doc_id", "text", path.alias("_leaf"), size.alias("_size")).join(
        F.broadcast(leaves), "_leaf").select("_leaf", "_rest", "_size", dice.alias("_dice")).withColumn("_cell", cell)
    by_cell = Window.partitionBy("_leaf").orderBy("_cell")
    cells = placed.groupBy("_leaf", "_cell").agg(F.sum("_size").alias("n")).withColumn(
        "_before", F.sum("n").over(by_cell) - F.col("n"))
    last = cells.join(F.broadcast(leaves), "_leaf").filter("_before <= _rest and _before + n > _rest").select(
        "_leaf", "_cell", "_before")
    ending = placed.join(F.broadcast(last), ["_leaf", "_cell"]).groupBy("_leaf", "_before", "_rest", "_dice").agg(
        F.sum("_size").alias("n"))
    within = F.col("_before") + F.sum("n").over(Window.partitionBy("_leaf").orderBy("_dice"))
    first_out = ending.withColumn("_end", within).filter("_end > _rest").groupBy("_leaf").agg(F.min("_dice").alias("cut"))
    cuts = {tuple(r["_leaf"]): r["cut"] for r in first_out.collect()}

    marked = spark.createDataFrame([(p, whole, cuts.get(tuple(p), 0), epoch) for (p, whole, _), epoch in zip(
        plan, (seed + x[1] for x in plan))], "_leaf array<string>, _whole int, _cut long, _epoch long")
    taken = F.col("_whole") + (dice < F.col("_cut")).cast("int")
    return docs.withColumn("_leaf", path).join(F.broadcast(marked), "_leaf").select(
        *[docs[c] for c in docs.columns if c != name], taken.alias(name))
