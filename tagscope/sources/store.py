"""Durable store of the maintained tables with all-or-nothing refreshes.

Parquet files cannot be updated in place, and overwriting a path from a plan
that reads it destroys the data.  Every write therefore goes to a new version
folder, ``<root>/<table>/<version>``; a refresh becomes visible only when one
row per table is appended to the commit log ``<root>/_commits`` (partitioned
by a sequence number).  Readers take the highest sequence.  A run that fails
before its commit leaves the previous tables in force.  Versions that are no
longer current stay in place until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

_LOG_SCHEMA = "table STRING, path STRING, seq BIGINT"
_LOG_FIELDS = "table: STRING, path: STRING, seq: BIGINT"


class TableStore:
    """The maintained tables of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: dict[str, str | None] = {}  # None: the table goes
        self._current: tuple[int, dict[str, str]] | None = None

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _latest(self) -> tuple[int, dict[str, str]]:
        if self._current is None:
            self._current = self._read_log()
        return self._current[0], dict(self._current[1])

    def _read_log(self) -> tuple[int, dict[str, str]]:
        """The table versions of the latest commit: a few rows, one per table."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
            latest = log.filter(F.col("seq") == log.agg(F.max("seq")).scalar()).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        if not latest:
            return 0, {}
        return latest[0]["seq"], {row["table"]: row["path"] for row in latest}

    def versions(self) -> dict[str, str]:
        """Committed version folder of each table (the log is read once per store object;
        a store is meant to have one writer, the scheduled job)."""
        return self._latest()[1]

    def has(self, name: str) -> bool:
        return name in self.versions()

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The committed table, or an empty one with ``schema`` when never written."""
        path = self.versions().get(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of table ``name``."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._staged[name] = path
        return path

    def staged(self, name: str, schema: StructType) -> DataFrame:
        """Read back a staged version before it is committed."""
        return self.spark.read.schema(schema).parquet(self._staged[name]).select(*schema.fieldNames())

    def stage_days(self, name: str, df: DataFrame, day: str = "server_day", cleared: Iterable[int] = ()) -> None:
        """Stage rows that replace whole days of table ``name``; its other days stay as they are.

        Of the days ``cleared``, those without rows in ``df`` lose the rows they had.  Only the day numbers
        in ``df`` reach the driver.
        """
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        df.withColumn("part_day", F.col(day)).hint("rebalance", "part_day").write.partitionBy("part_day").parquet(path)
        try:
            days = self.spark.read.parquet(path).select("part_day").distinct().collect()
        except AnalysisException as error:  # no rows, so no files
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            days = []
        self._staged |= {f"{name}/{day}": None for day in cleared}
        self._staged |= {f"{name}/{row[0]}": f"{path}/part_day={row[0]}" for row in days}

    def read_days(self, name: str, schema: StructType, days: Iterable[int] | None = None, staged: bool = False) -> DataFrame:
        """The committed rows of a table staged by day: of ``days``, or of all there are.

        With ``staged``, days that are staged but not committed yet are read in their new version.
        """
        wanted = None if days is None else {f"{name}/{day}" for day in days}
        paths = [path for table, path in (self.versions() | (self._staged if staged else {})).items()
                 if table.startswith(f"{name}/") and path and (wanted is None or table in wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit what the block stages; after any failure in it, forget all of it."""
        self.discard()
        try:
            yield
            self.commit()
        finally:
            self.discard()

    def commit(self) -> int:
        """Make every staged version current at once; returns the new sequence number.

        The whole commit is one file, so readers see all of it or nothing.
        """
        seq, current = self._latest()
        current = {name: path for name, path in (current | self._staged).items() if path is not None}
        rows = json.dumps([{"table": name, "path": path, "seq": seq + 1} for name, path in sorted(current.items())])
        log = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), f"ARRAY<STRUCT<{_LOG_FIELDS}>>")))
        log.write.mode("append").partitionBy("seq").parquet(self._log)
        self._staged = {}
        self._current = (seq + 1, current)
        return seq + 1

    def discard(self) -> None:
        """Forget staged versions (their folders stay, unreferenced)."""
        self._staged = {}
