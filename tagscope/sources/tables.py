"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.schemas import INPUTS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table: ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Day partition column an ingested table may carry beyond its schema.
DAY_PARTITION = {"tlink": "server_day"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema (no inference).

    A table written by the ingest jobs partitioned by day keeps that column,
    so filters on it prune partitions.
    """
    schema = INPUTS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    extra = [c for c in (DAY_PARTITION.get(name),) if c and c in df.columns]
    return df.select(*schema.fieldNames(), *[F.col(c).cast("int").alias(c) for c in extra])


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source watches a folder or a glob; turning the last
    character into a one-character class lets a single-file extract be
    replayed as a stream without copying it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read an input table registered in the session catalog, checked against its schema."""
    schema = INPUTS[name]
    df = spark.table(f"{database}.{name}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str]) -> DataFrame:
    """Read an input table from a live database over JDBC, cast to its schema.

    Partitioned reads (``partitionColumn``, ``lowerBound``, ``upperBound``,
    ``numPartitions`` in ``properties``) spread the scan over executors.
    """
    schema = INPUTS[name]
    df = spark.read.jdbc(url, name, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Inputs:
    """The input tables of one run, read lazily with explicit schemas.

    ``tables_dir`` is a folder of Parquet tables (``<name>.parquet``).  With
    ``database`` set the tables come from the session catalog instead, and
    with ``jdbc_url`` from a database over JDBC.  ``tables`` stand in for those of their names.
    """

    spark: SparkSession
    tables_dir: str | None = None
    database: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: tuple[tuple[str, str], ...] = ()
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        if self.jdbc_url is not None:
            return read_jdbc_table(self.spark, self.jdbc_url, name, dict(self.jdbc_properties))
        if self.database is not None:
            return read_catalog_table(self.spark, self.database, name)
        return read_table(self.spark, self.tables_dir, name)

    @property
    def apps(self) -> DataFrame:
        return self.table("apps")

    @property
    def tlink(self) -> DataFrame:
        return self.table("tlink")

    @property
    def tracking(self) -> DataFrame:
        return self.table("tracking")

    @property
    def app_crawls(self) -> DataFrame:
        return self.table("app_crawls")

    @property
    def editor_tag_queue(self) -> DataFrame:
        return self.table("editor_tag_queue")

    @property
    def editor_tag_qa(self) -> DataFrame:
        return self.table("editor_tag_qa")
