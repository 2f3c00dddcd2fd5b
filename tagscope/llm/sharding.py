"""A uniform shuffle into shards of exactly equal size, planned by a communication matrix.

The rows of a stored table fall into cells of neighbouring rows.  For every cell, the numbers of rows that it
sends to each shard are drawn beforehand: a hypergeometric draw from the places still free, so the shards
fill exactly.  Each cell then permutes its rows to decide which ones go where, all rows move once, and a
second permutation inside each shard removes the order in which cells arrive.

A row's cell follows from its place in its file, not from the task that reads it, so a lost executor or a
different split of the files changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.llm.text import mix

CELL_ROWS = 1 << 17
BLOCK_ROWS = 1 << 13  # rows of a shard that one task puts in order
# numpy draws from fewer than 10^9 rows only.
LIBRARY_ROWS = 900_000_000


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Rows of each shard when ``rows`` are dealt in turn: at most one apart."""
    return (rows + shards - 1 - np.arange(shards)) // shards


def hypergeometric(dice: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` out of ``good`` and ``bad`` rows are good, for any number of rows.

    Each result's weight follows from its neighbour's.  Weights are summed up around the likeliest result, as
    far as twenty standard deviations, beyond which nothing is left in doubles.
    """
    total = good + bad
    if not good or not bad or not draws or draws == total:
        return min(good, draws) if not bad or draws == total else 0
    likely = (draws + 1) * (good + 1) // (total + 2)
    spread = int(20 * (draws * (good / total) * (bad / total)) ** 0.5) + 50
    k = np.arange(max(0, draws - bad, likely - spread), min(good, draws, likely + spread) + 1)
    steps = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    logs = np.append(0.0, np.cumsum(steps))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(sums, dice.random() * sums[-1], "right")])


def deal(dice: np.random.Generator, free: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows go to each shard, when all its ``free`` places are equally likely."""
    if free.sum() <= LIBRARY_ROWS:
        return dice.multivariate_hypergeometric(free, rows)
    dealt, others = np.zeros_like(free), int(free.sum())
    for k, places in enumerate(free.tolist()):
        others -= places
        dealt[k] = hypergeometric(dice, places, others, rows)
        rows -= int(dealt[k])
    return dealt


def communication_matrix(cells: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each cell sends to each shard; columns add up to ``shard_sizes`` of all rows."""
    dice, matrix = np.random.default_rng(seed), np.zeros((len(cells), shards), np.int64)
    free = shard_sizes(sum(cells), shards)
    for k, rows in enumerate(cells):
        matrix[k] = deal(dice, free, rows)
        free -= matrix[k]
    return matrix


def permute(places: np.ndarray, size: np.ndarray, key: int) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, different for each ``key``, applied to ``places`` one by one.

    Four rounds of a keyed exchange between the high and low bits permute the next power of four; a
    place that lands outside ``size`` moves on until it is inside.
    """
    half = np.uint64(max(1, (int(np.max(size, initial=1) - 1).bit_length() + 1) // 2))
    mask, value = (np.uint64(1) << half) - np.uint64(1), places.astype(np.uint64)
    outside = np.ones(len(value), bool)
    while outside.any():
        high, low = value[outside] >> half, value[outside] & mask
        for turn in range(4):
            high, low = low, high ^ (mix(low + np.uint64((key * 4 + turn + 1) << 32)) & mask)
        value[outside] = (high << half) | low
        outside[outside] = value[outside] >= np.broadcast_to(size, outside.shape)[outside].astype(np.uint64)
    return value.astype(np.int64)


def shuffle_into_shards(spark: SparkSession, path: str, shards: int, seed: int = 0) -> DataFrame:
    """The rows of the Parquet table at ``path`` with ``shard`` and ``slot``, each shard's rows in slot order.

    Shards hold equally many rows, at most one more or less, and slots number each shard's rows from 0
    without a gap.  Any columns and values are allowed, repeated rows and NULLs too; columns named shard
    or slot are replaced.  Write the result partitioned by shard to keep the order in files.
    Only the number of rows in each cell reaches the driver.
    """
    table = spark.read.parquet(path)
    place = F.col("_metadata.row_index")
    cell = F.struct(F.col("_metadata.file_path").alias("file"), F.floor(place / CELL_ROWS).alias("part"))
    counts = sorted((r["cell"]["file"], r["cell"]["part"], r["count"])
                    for r in table.groupBy(cell.alias("cell")).count().collect())
    matrix = communication_matrix([n for *_, n in counts], shards, seed)
    begins = np.cumsum(matrix, axis=0) - matrix
    plan = {(file, part): (k, matrix[k], begins[k]) for k, (file, part, _) in enumerate(counts)}
    shared = spark.sparkContext.broadcast((plan, matrix.sum(axis=0)))

    def place_rows(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        plan, sizes = shared.value
        dealt = {}
        for files, rows in batches:
            shard, slot = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int64)
            rows = rows.to_numpy(np.int64)
            for (file, part), at in pd.Series(range(len(rows))).groupby([files.to_numpy(), rows // CELL_ROWS]):
                if (file, part) not in dealt:
                    number, sends, begin = plan[file, part]
                    to = np.repeat(np.arange(len(sends)), sends)
                    turn = np.arange(len(to)) - np.repeat(np.cumsum(sends) - sends, sends) + begin[to]
                    order = np.random.default_rng([seed, number]).permutation(len(to))
                    dealt = {(file, part): (to[order], turn[order])}
                to, turn = dealt[file, part]
                shard[at], slot[at] = to[rows[at] % CELL_ROWS], turn[rows[at] % CELL_ROWS]
            for k in np.unique(shard):
                mine = shard == k
                slot[mine] = permute(slot[mine], sizes[k], seed * len(sizes) + int(k))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    placed = F.pandas_udf(place_rows, "shard int, slot long")
    columns = [c for c in table.columns if c not in ("shard", "slot")]
    rows = table.select(*columns, placed(F.col("_metadata.file_path"), place).alias("_to"))
    return rows.select(*columns, "_to.shard", "_to.slot").repartition(
        "shard", F.floor(F.col("slot") / BLOCK_ROWS)).sortWithinPartitions("shard", "slot")
