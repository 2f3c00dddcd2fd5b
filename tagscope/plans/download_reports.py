"""Download snapshot and milestone-trend jobs over a folder of input tables.

Functions take ``(spark, tables_dir)``; ``*_SQL`` constants restate them in
DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG
from tagscope.operators import downloads as dl
from tagscope.operators import enrichment
from tagscope.plans.refresh import admissions
from tagscope.plans.sql_fragments import CRAWL_SNAPSHOTS_CTE, lower_bound_sql, milestones_from
from tagscope.schemas import DOWNLOAD_TRENDS, EDITOR_TAGS
from tagscope.sources.ingest import crawl_snapshot_ingest
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.sources.workspace import run_folder

TODAY = DEFAULT_CONFIG.as_of_day


def download_snapshot(spark: SparkSession, tables_dir: str, day: int = TODAY - 1) -> DataFrame:
    """Download lower bound of every listed catalog app, stamped with ``day`` (yesterday)."""
    return dl.download_snapshot(Inputs(spark, tables_dir).apps, day)


DOWNLOAD_SNAPSHOT_SQL = f"""
SELECT CAST({TODAY - 1} AS INTEGER) AS server_day, packagename AS package_name,
       {lower_bound_sql('downloadcounttext')} AS downloads
FROM apps WHERE status IS NOT NULL AND status <> 2"""


def crawl_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated download snapshots from the catalog crawls, kept partitioned by server day."""
    crawls = Inputs(spark, tables_dir).app_crawls
    return crawl_snapshot_ingest(spark, crawls, run_folder(spark, "snapshots"))


CRAWL_SNAPSHOTS_SQL = f"WITH {CRAWL_SNAPSHOTS_CTE} SELECT * FROM crawl_snapshots"


def _store_trends(spark: SparkSession, trends: DataFrame, label: str) -> DataFrame:
    store = TableStore(spark, run_folder(spark, label))
    store.stage("download_trends", trends)
    store.commit()
    return store.read("download_trends", DOWNLOAD_TRENDS)


def download_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First crawl day of every crawled package at each download milestone (0 when never), written as trends."""
    crawls = dl.listed_crawls(Inputs(spark, tables_dir).app_crawls)
    return _store_trends(spark, dl.download_milestones(crawls), "milestones")


DOWNLOAD_MILESTONES_SQL = f"WITH {CRAWL_SNAPSHOTS_CTE} {milestones_from('crawl_snapshots')}"


def download_milestones_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trends a daily run would have built by applying each crawl day's snapshot in order.

    Applying snapshots is a fold whose steps commute with merging (set-once
    stamps, earliest day wins), so the whole history is applied in one
    aggregation rather than one job per day.
    """
    return dl.apply_snapshots(dl.empty_trends(spark), dl.listed_crawls(Inputs(spark, tables_dir).app_crawls))


DOWNLOAD_MILESTONES_REPLAY_SQL = DOWNLOAD_MILESTONES_SQL


def prune_delisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends of all crawls without the packages the catalog lists as delisted."""
    inputs = Inputs(spark, tables_dir)
    trends = dl.download_milestones(dl.listed_crawls(inputs.app_crawls))
    return dl.prune_delisted(trends, inputs.apps)


PRUNE_DELISTED_SQL = f"""WITH {CRAWL_SNAPSHOTS_CTE}, trends AS ({milestones_from('crawl_snapshots')})
SELECT * FROM trends WHERE package_name NOT IN (SELECT packagename FROM apps WHERE status = 2)"""


def milestone_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages first reaching each milestone on each day, from the crawl trends."""
    trends = dl.download_milestones(dl.listed_crawls(Inputs(spark, tables_dir).app_crawls))
    return dl.milestone_day_counts(trends)


MILESTONE_DAY_COUNTS_SQL = (
    f"WITH {CRAWL_SNAPSHOTS_CTE}, trends AS ({milestones_from('crawl_snapshots')}) "
    + " UNION ALL ".join(
        f"SELECT CAST({m} AS BIGINT) AS milestone, m_{m} AS server_day, CAST(count(*) AS BIGINT) AS packages "
        f"FROM trends WHERE m_{m} <> 0 GROUP BY m_{m}"
        for m in DEFAULT_CONFIG.milestones
    )
)


def hot_app_flags(spark: SparkSession, tables_dir: str, start: int = DEFAULT_CONFIG.start_day,
                  today: int = TODAY, window_days: int = 7) -> DataFrame:
    """Hot flag of every admitted app, derived from its download trends and written into ``editor_tags``.

    An app is hot when it was first seen at some download milestone in the ``window_days`` days before
    ``today``.  Apps that were never crawled are not hot.  ``catalog_hot`` shows the catalog's own flag
    for comparison.
    """
    inputs = Inputs(spark, tables_dir)
    trends = dl.download_milestones(dl.listed_crawls(inputs.app_crawls))
    flagged = enrichment.hot_flags(admissions(inputs, start, today), trends, today, window_days)
    store = TableStore(spark, run_folder(spark, "hot"))
    with store.transaction():
        store.stage("editor_tags", flagged)
    catalog = inputs.apps.select(F.col("packagename").alias("package_name"), F.coalesce("hot", F.lit(0)).alias("catalog_hot"))
    return store.read("editor_tags", EDITOR_TAGS).join(catalog, "package_name").select(
        "package_name", "server_day", "hot", "catalog_hot")


def crawl_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl day: how often the crawled status disagrees with the catalog's current status."""
    from tagscope.operators import audits

    inputs = Inputs(spark, tables_dir)
    return audits.crawl_status_drift(inputs.app_crawls, inputs.apps)


CRAWL_STATUS_DRIFT_SQL = """
SELECT CAST(c.crawl_day AS INTEGER) AS server_day, CAST(count(*) AS BIGINT) AS crawls,
       CAST(count(a.packagename) AS BIGINT) AS in_catalog,
       CAST(count(*) FILTER (WHERE c.status IS NOT NULL AND a.status IS NOT NULL AND c.status <> a.status) AS BIGINT)
         AS status_differs,
       CAST(count(*) FILTER (WHERE c.status = 2 AND a.status IS NOT NULL AND a.status <> 2) AS BIGINT)
         AS delisted_in_crawl_only,
       CAST(count(*) FILTER (WHERE c.status IS NOT NULL AND c.status <> 2 AND a.status = 2) AS BIGINT)
         AS delisted_in_catalog_only
FROM app_crawls c LEFT JOIN apps a ON a.packagename = c.packagename
GROUP BY c.crawl_day"""
