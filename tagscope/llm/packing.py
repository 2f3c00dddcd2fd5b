"""Packing into training batches: length buckets with the least possible padding.

All texts in a bucket are padded to the bucket's longest.  Dynamic programming over the histogram of all
lengths finds the bucket boundaries with the least padding; inside each bucket, batches take as many texts
as fit a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

GROUP_ROWS = 200_000  # rows numbered in one task


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` upper boundaries, out of rising ``lengths``, that pad ``counts`` texts the least.

    The padded size of a bucket is its boundary times its texts.  For each further bucket the best start
    is the lowest of a set of straight lines, kept as their lower hull, so the time is in proportion to
    the number of different lengths.
    """
    lengths, before = [int(x) for x in lengths], [0, *(int(x) for x in np.cumsum(counts))]
    n = len(lengths)
    cost = [0] + [lengths[j] * before[j + 1] for j in range(n)]
    starts: list[list[int]] = []
    for _ in range(min(buckets, n) - 1):
        hull: list[int] = [0]
        at, following, start = 0, [0], [0]
        for j in range(n):
            # Bucket (i, j] costs cost[i] + lengths[j] * (before[j + 1] - before[i]).
            if j:
                while len(hull) - at > 1 and _hides(hull[-2], hull[-1], j, cost, before):
                    hull.pop()
                hull.append(j)
            value = lambda i: cost[i] - lengths[j] * before[i]
            while at + 1 < len(hull) and value(hull[at + 1]) <= value(hull[at]):
                at += 1
            following.append(value(hull[at]) + lengths[j] * before[j + 1])
            start.append(hull[at])
        starts.append(start)
        cost = following
    found, end = [], n
    for start in reversed(starts):
        if end:
            found.append(lengths[end - 1])
            end = start[end]
    return sorted([*found, lengths[end - 1]] if end else found)


def _hides(a: int, b: int, c: int, cost: list[int], before: list[int]) -> bool:
    """Whether line ``b`` is nowhere the lowest of three lines with ever steeper fall."""
    return (cost[c] - cost[a]) * (before[b] - before[a]) <= (cost[b] - cost[a]) * (before[c] - before[a])


def pack(docs: DataFrame, tokens: Column, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 0) -> DataFrame:
    """doc_id, n_tokens, bucket, padded_to, batch, place and padding for every row of ``docs``.

    ``tokens`` is the length of a row; NULL counts as 0.  A batch belongs to one bucket and holds
    ``batch_tokens`` padded tokens at most, or a single text where that is longer: no text is cut.
    Batches are numbered from 0 in each bucket, and so is ``place`` in each batch; all but the last batch
    of a bucket are full.  Texts of a bucket follow each other in an order drawn by ``seed``.  Only the
    histogram reaches the driver: one row for each different length.
    """
    sized = docs.select("doc_id", F.coalesce(tokens.cast("long"), F.lit(0).cast("long")).alias("n_tokens"))
    histogram = sized.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = best_boundaries(lengths, counts, buckets) if len(lengths) else []

    bucket, padded = F.lit(0), F.lit(0).cast("long")
    for k, bound in reversed(list(enumerate(bounds))):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(k)).otherwise(bucket)
        padded = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(padded)
    # Rows are numbered in groups drawn by a hash; each group starts where those before it end.
    groups = max(1, -(-int(counts.sum()) // GROUP_ROWS))
    dice = F.xxhash64(F.lit(seed), "doc_id", "n_tokens")
    dealt = sized.select("*", bucket.alias("bucket"), padded.alias("padded_to"), dice.alias("_dice")).withColumn(
        "_group", F.pmod("_dice", F.lit(groups)))
    begins = dealt.groupBy("bucket", "_group").count().select("bucket", "_group", (F.sum("count").over(
        Window.partitionBy("bucket").orderBy("_group")) - F.col("count")).alias("_begin"))
    order = Window.partitionBy("bucket", "_group").orderBy("_dice", "doc_id", "n_tokens")
    numbered = dealt.withColumn("_row", F.row_number().over(order) - 1).join(begins, ["bucket", "_group"])
    fit = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    row = F.col("_row") + F.col("_begin")
    return numbered.select("doc_id", "n_tokens", "bucket", "padded_to", F.floor(row / fit).alias("batch"),
                           F.pmod(row, fit).alias("place"), (F.col("padded_to") - F.col("n_tokens")).alias("padding"))
