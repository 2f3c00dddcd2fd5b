"""Merging micro-batches into stored tables, each exactly once.

Streams keep no state in Spark: what a batch adds is merged into the days it touches, and those days are
written anew.  Memory therefore follows the size of a batch, not the length of the history.  The number of
the batch is committed together with its results, so a batch that is replayed after a failure is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from tagscope.schemas import struct
from tagscope.sources.store import TableStore

PROGRESS = struct("checkpoint STRING, batch BIGINT")


def run_until_caught_up(stream: DataFrame, store: TableStore, checkpoint: str, name: str,
                        apply: Callable[[DataFrame], None]) -> None:
    """Stage each micro-batch with ``apply`` and commit it, until every arrived file is processed."""

    def on_batch(batch: DataFrame, number: int) -> None:
        progress, own = store.read("progress", PROGRESS), F.col("checkpoint") == checkpoint
        if not progress.filter(own & (F.col("batch") >= number)).isEmpty():
            return
        with store.transaction():
            apply(batch)
            done = batch.sparkSession.range(1).select(F.lit(checkpoint).alias("checkpoint"), F.lit(number).cast("long").alias("batch"))
            store.stage("progress", progress.filter(~own).unionByName(done).coalesce(1))

    query = (stream.writeStream.option("checkpointLocation", checkpoint).queryName(name)
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_days(store: TableStore, name: str, new: DataFrame, schema: StructType, day: str, keys: list[str],
               merged: Callable[[str], Column]) -> list[int]:
    """Stage the days of table ``name`` that ``new`` touches, with its rows merged in; returns those days.

    Rows with equal ``keys`` become one, whose other columns are aggregated by ``merged``.  Only day numbers
    reach the driver.
    """
    days = [row[0] for row in new.select(day).distinct().collect()]
    if days:
        rows = store.read_days(name, schema, days).unionByName(new.select(*schema.fieldNames()))
        others = [c for c in schema.fieldNames() if c not in keys]
        store.stage_days(name, rows.groupBy(*keys).agg(*[merged(c).alias(c) for c in others]).select(*schema.fieldNames()), day)
    return days
