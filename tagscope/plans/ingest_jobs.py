"""Ingest jobs over a folder of raw extracts, writing into a fresh folder of the checkpoint root.

Functions take ``(spark, tables_dir)``; ``*_SQL`` constants restate their
results in DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.operators import audits
from tagscope.schemas import TRACKING
from tagscope.sources import ingest
from tagscope.sources.tables import Inputs, table_path
from tagscope.sources.workspace import run_folder


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table as written: raw catalog rows that keep both keys."""
    return ingest.catalog_ingest(spark, table_path(tables_dir, "apps"), run_folder(spark, "catalog"))


_KEY_COUNTS = """
WITH ids AS (SELECT id, count(*) AS n FROM apps WHERE id IS NOT NULL GROUP BY id),
     names AS (SELECT packagename, count(*) AS n FROM apps WHERE packagename IS NOT NULL GROUP BY packagename),
     flagged AS (
       SELECT a.*, CASE WHEN a.id IS NULL OR a.packagename IS NULL THEN 'null_key'
                        WHEN i.n > 1 THEN 'duplicate_id'
                        WHEN p.n > 1 THEN 'duplicate_package' END AS reason
       FROM apps a LEFT JOIN ids i ON a.id = i.id LEFT JOIN names p ON a.packagename = p.packagename)"""

CATALOG_INGEST_SQL = _KEY_COUNTS + """
SELECT id, packagename, title, apptype, category, internalrating, rating, size, price, downloadcounttext,
       status, publication_date, hot FROM flagged WHERE reason IS NULL"""


def catalog_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with a NULL or repeated id or package name, with the reason."""
    return audits.catalog_key_violations(Inputs(spark, tables_dir).apps)


CATALOG_KEY_VIOLATIONS_SQL = _KEY_COUNTS + " SELECT id, packagename, reason FROM flagged WHERE reason IS NOT NULL"


def tag_link_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag links with their server day, as written partitioned by that day."""
    return ingest.tag_link_ingest(spark, table_path(tables_dir, "tlink"), run_folder(spark, "tlink"))


TAG_LINK_INGEST_SQL = """
SELECT target_id, node_id, update_date, updated_by,
       CAST(date_diff('day', DATE '2000-01-01', CAST(update_date AS DATE)) AS INTEGER) AS server_day
FROM tlink WHERE target_id IS NOT NULL AND node_id IS NOT NULL AND update_date IS NOT NULL"""


def tracking_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking rows with their week's Monday, as written partitioned by day."""
    written = ingest.tracking_ingest(spark, table_path(tables_dir, "tracking"), run_folder(spark, "tracking"))
    return written.select(*TRACKING.fieldNames(), F.col("week_start"))


TRACKING_INGEST_SQL = """
SELECT *, CAST(date_trunc('week', DATE '2000-01-01' + day) AS DATE) AS week_start FROM tracking"""
