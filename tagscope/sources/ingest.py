"""Ingest jobs: raw extracts to typed, validated, partitioned tables.

Every job reads with an explicit schema, splits rows that break the table's
rules into a quarantine table (nothing vanishes), and writes the valid rows.
Day-partitioned tables are written with dynamic partition overwrite, so
loading a day range replaces exactly those days.  Tables land where
``Inputs`` reads them (``<target>/<name>.parquet``), so a refresh over an
ingested folder prunes tag-link and tracking partitions by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import server_day_of_date, week_start, date_of_server_day
from tagscope.operators.audits import flag_catalog_keys
from tagscope.operators.downloads import crawl_snapshots
from tagscope.schemas import APPS, EDITOR_TAG_QA, EDITOR_TAG_QUEUE, TLINK, TRACKING
from tagscope.sources.tables import read_table, table_path

# Stand-in for NULL in sheet exports: an unquoted empty field reads as NULL
# while a quoted empty field ("") stays an empty string.
_CSV_NULL = "\u0000"


@dataclass(frozen=True)
class Loaded:
    """Result of an ingest: the valid rows and the quarantined ones."""

    valid: DataFrame
    quarantined: DataFrame


def _write_days(df: DataFrame, path: str, partition: str) -> None:
    """Dynamic partition overwrite; the rebalance hint lets adaptive execution give each
    day few, well-sized files and split a day that holds a hot key over several tasks."""
    (df.hint("rebalance", partition)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .parquet(path))


def load_catalog(spark: SparkSession, source: str, schema: StructType = APPS) -> Loaded:
    """Read the raw catalog and split off rows with a NULL or repeated id or package name."""
    raw = spark.read.schema(schema).parquet(source).select(*schema.fieldNames())
    flagged = flag_catalog_keys(raw)
    valid = flagged.filter(F.col("reason").isNull()).select(*schema.fieldNames())
    quarantined = flagged.filter(F.col("reason").isNotNull())
    return Loaded(valid, quarantined)


def catalog_ingest(spark: SparkSession, source: str, target: str, schema: StructType = APPS) -> DataFrame:
    """Write the valid catalog to ``target/catalog`` and the rest to ``target/catalog_quarantine``."""
    loaded = load_catalog(spark, source, schema)
    loaded.valid.write.mode("overwrite").parquet(table_path(target, "apps"))
    loaded.quarantined.write.mode("overwrite").parquet(f"{target}/apps_quarantine")
    return spark.read.schema(schema).parquet(table_path(target, "apps"))


def load_tag_links(spark: SparkSession, source: str, cfg: TagConfig = DEFAULT_CONFIG) -> Loaded:
    """Tag links with their server day; rows missing an id or time are quarantined."""
    raw = spark.read.schema(TLINK).parquet(source).select(*TLINK.fieldNames())
    complete = F.col("target_id").isNotNull() & F.col("node_id").isNotNull() & F.col("update_date").isNotNull()
    valid = raw.filter(complete).withColumn("server_day", server_day_of_date("update_date", cfg))
    return Loaded(valid, raw.filter(~complete))


def tag_link_ingest(spark: SparkSession, source: str, target: str, cfg: TagConfig = DEFAULT_CONFIG,
                    first_day: int | None = None, end_day: int | None = None) -> DataFrame:
    """Write tag links partitioned by server day; a day range replaces only those days."""
    loaded = load_tag_links(spark, source, cfg)
    valid = loaded.valid
    if first_day is not None:
        valid = valid.filter(F.col("server_day") >= first_day)
    if end_day is not None:
        valid = valid.filter(F.col("server_day") < end_day)
    _write_days(valid, table_path(target, "tlink"), "server_day")
    # Each extract has its own partition: loading it again replaces its rows and no others.
    _write_days(loaded.quarantined.withColumn("extract", F.lit(source)), f"{target}/tlink_quarantine", "extract")
    return read_table(spark, target, "tlink")


def load_tracking(spark: SparkSession, source: str, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracking rows unchanged (repeats, NULLs and corrections kept), with their week's Monday."""
    raw = spark.read.schema(TRACKING).parquet(source).select(*TRACKING.fieldNames())
    return raw.withColumn("week_start", week_start(date_of_server_day("day", cfg)))


def tracking_ingest(spark: SparkSession, source: str, target: str, cfg: TagConfig = DEFAULT_CONFIG,
                    first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """One tracking table partitioned by day instead of one table per week."""
    rows = load_tracking(spark, source, cfg)
    if first_day is not None:
        rows = rows.filter(F.col("day") >= first_day)
    if last_day is not None:
        rows = rows.filter(F.col("day") <= last_day)
    _write_days(rows, table_path(target, "tracking"), "day")
    return spark.read.parquet(table_path(target, "tracking")).select(*TRACKING.fieldNames(), "week_start")


def crawl_snapshot_ingest(spark: SparkSession, crawls: DataFrame, target: str) -> DataFrame:
    """Keep the dated download snapshots of catalog crawls, partitioned by server day."""
    _write_days(crawl_snapshots(crawls), f"{target}/download_snapshots", "server_day")
    return spark.read.parquet(f"{target}/download_snapshots").select(
        F.col("server_day").cast("int"), "package_name", "downloads"
    )


def read_sheets(spark: SparkSession, paths: list[str] | str, schema: StructType) -> DataFrame:
    """Read spreadsheet exports (CSV with a header row) as one all-string table.

    ``paths`` are files or folders (read recursively, one file per sheet).
    Quoted fields may hold commas, doubled quotes and line breaks.  An
    unquoted empty field is NULL; a quoted empty field is an empty string.
    A sheet whose header differs from ``schema`` in names or order is an error.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _CSV_NULL)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .csv(paths)
    )


def editor_sheets_ingest(spark: SparkSession, queue_paths: list[str] | str, qa_paths: list[str] | str,
                         target: str) -> tuple[DataFrame, DataFrame]:
    """Load every queue sheet into one queue table and every QA sheet into one QA table."""
    queue = read_sheets(spark, queue_paths, EDITOR_TAG_QUEUE)
    qa = read_sheets(spark, qa_paths, EDITOR_TAG_QA)
    queue.write.mode("overwrite").parquet(table_path(target, "editor_tag_queue"))
    qa.write.mode("overwrite").parquet(table_path(target, "editor_tag_qa"))
    return read_table(spark, target, "editor_tag_queue"), read_table(spark, target, "editor_tag_qa")
