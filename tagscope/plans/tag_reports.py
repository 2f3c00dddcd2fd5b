"""Tagging jobs and reports over a folder of input tables.

Every function takes ``(spark, tables_dir)`` -- the folder holding
``apps.parquet``, ``tlink.parquet`` and the other inputs -- and returns a
DataFrame.  Window parameters default to the configured tagging window.
Each ``*_SQL`` constant restates the job in DuckDB SQL over the same tables,
for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tagscope.config import DEFAULT_CONFIG
from tagscope.operators import audits, enrichment, tagging
from tagscope.operators.catalog import app_catalog as catalog_view
from tagscope.plans.refresh import admissions, rebuild_by_day
from tagscope.plans.sql_fragments import (
    ADMISSION_WITH,
    APP_CATALOG_CTE,
    HUMAN_TAG_COUNTS_CTE,
    QUALIFIED_CTE,
    lower_bound_sql,
)
from tagscope.schemas import EDITOR_TAG_REPORT, EDITOR_TAGS
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.sources.workspace import run_folder

START = DEFAULT_CONFIG.start_day
TODAY = DEFAULT_CONFIG.as_of_day
# Queue flags in the enrichment reports apply to cohorts from this day (2026-07-03) on.
FLAG_SINCE = 9680


def app_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised catalog, one row per catalog row."""
    return catalog_view(Inputs(spark, tables_dir).apps)


APP_CATALOG_SQL = f"WITH {APP_CATALOG_CTE} SELECT * FROM app_catalog"


def download_text_lower_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct download text of the catalog and the crawls, its lower bound and row count."""
    inputs = Inputs(spark, tables_dir)
    return audits.download_text_lower_bound(inputs.apps, inputs.app_crawls)


DOWNLOAD_TEXT_LOWER_BOUND_SQL = f"""
SELECT download_text, {lower_bound_sql('download_text')} AS min_downloads, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT downloadcounttext AS download_text FROM apps
      UNION ALL SELECT downloadcounttext FROM app_crawls)
GROUP BY download_text"""


def human_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct human tags per app and calendar day over the whole link history."""
    return tagging.human_tag_counts(Inputs(spark, tables_dir).tlink)


HUMAN_TAG_COUNTS_SQL = f"WITH {HUMAN_TAG_COUNTS_CTE} SELECT * FROM human_tag_counts"


def qualified_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App-days meeting the admission thresholds, over the whole link history."""
    inputs = Inputs(spark, tables_dir)
    counts = tagging.human_tag_counts(inputs.tlink)
    return tagging.qualified_tags(counts, catalog_view(inputs.apps))


QUALIFIED_TAGS_SQL = (
    f"WITH {APP_CATALOG_CTE}, {HUMAN_TAG_COUNTS_CTE}, {QUALIFIED_CTE} "
    "SELECT package_name, server_day, app_type, internal_rating, number_of_tags, tagged_by FROM qualified"
)


def editor_tags_admission(spark: SparkSession, tables_dir: str, start: int = START, today: int = TODAY) -> DataFrame:
    """``editor_tags`` from empty state: each app once, on its earliest qualifying day in ``[start, today)``."""
    return admissions(Inputs(spark, tables_dir), start, today)


EDITOR_TAGS_ADMISSION_SQL = f"{ADMISSION_WITH} SELECT * FROM admitted"


def editor_tag_report(spark: SparkSession, tables_dir: str, start: int = START, today: int = TODAY) -> DataFrame:
    """Per day and editor, the apps admitted in ``[start, today)`` by type and rating band."""
    report = tagging.editor_tag_report(admissions(Inputs(spark, tables_dir), start, today))
    return stored_table(spark, "editor_tag_report", report, EDITOR_TAG_REPORT)


def stored_table(spark: SparkSession, name: str, rows: DataFrame, schema: StructType) -> DataFrame:
    """Store ``rows`` as table ``name`` and read it back.  These tables have a few rows a day, so they aren't split by day."""
    store = TableStore(spark, run_folder(spark, name))
    with store.transaction():
        store.stage(name, rebuild_by_day(store.read(name, schema), rows, START, TODAY))
    return store.read(name, schema)


EDITOR_TAG_REPORT_SQL = f"""{ADMISSION_WITH}
SELECT server_day, date, day, tagged_by,
       CAST(count(*) AS BIGINT) AS total_tags,
       CAST(count_if(upper(app_type) = 'APPLICATION') AS BIGINT) AS apps_tagged,
       CAST(count_if(upper(app_type) = 'GAME') AS BIGINT) AS games_tagged,
       CAST(count_if(internal_rating < 7) AS BIGINT) AS rating_1to6,
       CAST(count_if(internal_rating >= 7 AND internal_rating <= 8) AS BIGINT) AS rating_7to8,
       CAST(count_if(internal_rating >= 9) AS BIGINT) AS rating_9to10
FROM admitted GROUP BY server_day, date, day, tagged_by"""


def pie_flags(spark: SparkSession, tables_dir: str, since: int = FLAG_SINCE) -> DataFrame:
    """Admitted apps with ``pie = 1`` where queued and admitted on or after ``since``."""
    inputs = Inputs(spark, tables_dir)
    return enrichment.pie_flags(admissions(inputs, START, TODAY), inputs.editor_tag_queue, since)


_PIE_CASE = """CASE WHEN a.server_day >= {since} AND EXISTS (
    SELECT 1 FROM editor_tag_queue q WHERE q.package_name = a.package_name AND q.package_name <> '')
  THEN 1 ELSE a.pie END"""
_DELISTED_CASE = """CASE WHEN EXISTS (
    SELECT 1 FROM apps x WHERE x.packagename = a.package_name AND x.status = 2)
  THEN 0 ELSE a.in_playstore END"""


def _replace_column_sql(replacements: dict[str, str]) -> str:
    columns = [
        "server_day", "date", "day", "in_playstore", "app_type", "package_name", "play_category",
        "internal_rating", "play_rating", "size", "price", "min_downloads", "number_of_tags", "tagged_by",
        "pie", "hot", "publication_date", "impression_7d", "detail_7d", "market_7d", "install_7d",
        "uninstall_7d",
    ]
    return ", ".join(f"{replacements[c]} AS {c}" if c in replacements else f"a.{c}" for c in columns)


PIE_FLAGS_SQL = (
    f"{ADMISSION_WITH} SELECT {_replace_column_sql({'pie': _PIE_CASE.format(since=FLAG_SINCE)})} FROM admitted a"
)


def store_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted apps with ``in_playstore = 0`` where the catalog lists them as delisted."""
    inputs = Inputs(spark, tables_dir)
    return enrichment.store_status(admissions(inputs, START, TODAY), inputs.apps)


STORE_STATUS_SQL = f"{ADMISSION_WITH} SELECT {_replace_column_sql({'in_playstore': _DELISTED_CASE})} FROM admitted a"


def editor_tags_enrichment(spark: SparkSession, tables_dir: str, since: int = FLAG_SINCE) -> DataFrame:
    """Both enrichments of the admitted apps: queue flags from ``since`` on, and delisting."""
    inputs = Inputs(spark, tables_dir)
    tags = enrichment.pie_flags(admissions(inputs, START, TODAY), inputs.editor_tag_queue, since)
    return stored_table(spark, "editor_tags", enrichment.store_status(tags, inputs.apps), EDITOR_TAGS)


EDITOR_TAGS_ENRICHMENT_SQL = (
    f"{ADMISSION_WITH} SELECT "
    + _replace_column_sql({"pie": _PIE_CASE.format(since=FLAG_SINCE), "in_playstore": _DELISTED_CASE})
    + " FROM admitted a"
)


def queue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued packages not admitted in the window, with times queued and catalog presence."""
    inputs = Inputs(spark, tables_dir)
    return audits.queue_backlog(inputs.editor_tag_queue, admissions(inputs, START, TODAY), inputs.apps)


QUEUE_BACKLOG_SQL = f"""{ADMISSION_WITH}
SELECT q.package_name, CAST(count(*) AS BIGINT) AS times_queued,
       EXISTS (SELECT 1 FROM apps x WHERE x.packagename = q.package_name) AS in_catalog
FROM editor_tag_queue q
WHERE q.package_name IS NOT NULL AND q.package_name <> ''
  AND q.package_name NOT IN (SELECT package_name FROM admitted)
GROUP BY q.package_name"""


def orphan_tag_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag-link target missing from the catalog: links, tags and time span."""
    inputs = Inputs(spark, tables_dir)
    return audits.orphan_tag_links(inputs.tlink, inputs.apps)


ORPHAN_TAG_LINKS_SQL = """
SELECT target_id, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT node_id) AS BIGINT) AS tags,
       min(update_date) AS first_update, max(update_date) AS last_update
FROM tlink WHERE target_id NOT IN (SELECT id FROM apps WHERE id IS NOT NULL)
GROUP BY target_id"""


def editor_daily_tag_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and human handle: distinct links and distinct apps tagged."""
    return audits.editor_daily_tag_volume(Inputs(spark, tables_dir).tlink)


EDITOR_DAILY_TAG_VOLUME_SQL = """
SELECT CAST(date_diff('day', DATE '2000-01-01', CAST(update_date AS DATE)) AS INTEGER) AS server_day, updated_by,
       CAST(count(DISTINCT (target_id, node_id)) AS BIGINT) AS links,
       CAST(count(DISTINCT target_id) AS BIGINT) AS apps
FROM tlink WHERE updated_by IS NOT NULL AND NOT (updated_by ILIKE 'ALGO_%')
GROUP BY 1, 2"""


def approx_editor_tag_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and human handle: estimated distinct links and apps (HyperLogLog++ sketches)."""
    return audits.approx_editor_tag_volume(Inputs(spark, tables_dir).tlink)


def never_admitted_tagged_apps(spark: SparkSession, tables_dir: str, start: int = START,
                               today: int = TODAY) -> DataFrame:
    """Catalog apps tagged by humans in the window that never qualified on a single day."""
    inputs = Inputs(spark, tables_dir)
    counts = tagging.day_tag_counts(tagging.human_links(inputs.tlink, start, today))
    return audits.never_admitted_tagged_apps(counts, catalog_view(inputs.apps))


NEVER_ADMITTED_TAGGED_APPS_SQL = f"""{ADMISSION_WITH}
SELECT c.package_name, c.app_type, c.internal_rating, CAST(count(*) AS BIGINT) AS tag_days,
       max(h.number_of_tags) AS best_day_tags, CAST(sum(h.number_of_tags) AS BIGINT) AS total_day_tags
FROM human_tag_counts h JOIN app_catalog c ON h.target_id = c.id
WHERE h.server_day >= 9648 AND h.server_day < 9732
  AND c.package_name NOT IN (SELECT package_name FROM admitted)
GROUP BY c.package_name, c.app_type, c.internal_rating"""


def editor_qa_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed editor: reviews, verdict counts, pass rate and packages reviewed.

    Verdicts are compared trimmed and lower-cased ('PASS', 'Pass ' and
    'pass' are one verdict); blank or missing verdicts count as unrated.
    """
    qa = Inputs(spark, tables_dir).editor_tag_qa
    verdict = F.lower(F.trim(F.col("verdict")))
    summary = qa.groupBy("tagged_by").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(verdict == "pass").alias("passed"),
        F.count_if(verdict == "fail").alias("failed"),
        F.count_if(verdict == "redo").alias("redo"),
        F.count_if(F.coalesce(verdict, F.lit("")) == "").alias("unrated"),
        F.count_distinct(F.trim(F.col("package_name"))).alias("packages_reviewed"),
        F.count_distinct("reviewed_by").alias("reviewers"),
    )
    rated = F.col("passed") + F.col("failed") + F.col("redo")
    return summary.withColumn(
        "pass_rate", F.when(rated > 0, F.col("passed").cast("double") / rated)
    )


EDITOR_QA_SUMMARY_SQL = """
SELECT tagged_by, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE lower(trim(verdict)) = 'pass') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE lower(trim(verdict)) = 'fail') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE lower(trim(verdict)) = 'redo') AS BIGINT) AS redo,
       CAST(count(*) FILTER (WHERE coalesce(lower(trim(verdict)), '') = '') AS BIGINT) AS unrated,
       CAST(count(DISTINCT trim(package_name)) AS BIGINT) AS packages_reviewed,
       CAST(count(DISTINCT reviewed_by) AS BIGINT) AS reviewers,
       CAST(count(*) FILTER (WHERE lower(trim(verdict)) = 'pass') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE lower(trim(verdict)) IN ('pass', 'fail', 'redo')), 0) AS pass_rate
FROM editor_tag_qa GROUP BY tagged_by"""


def queue_to_admission_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast the editors' queue is worked: days from first queueing to admission, per package."""
    inputs = Inputs(spark, tables_dir)
    return audits.queue_to_admission_latency(inputs.editor_tag_queue, admissions(inputs, START, TODAY))


QUEUE_TO_ADMISSION_LATENCY_SQL = f"""{ADMISSION_WITH},
q AS (
  SELECT package_name, CAST(count(*) AS BIGINT) AS times_queued,
         min(coalesce(CAST(try_strptime(trim(queued_on), '%Y-%m-%d') AS DATE),
                      CAST(try_strptime(trim(queued_on), '%m/%d/%Y') AS DATE))) AS first_queued_on
  FROM editor_tag_queue WHERE package_name IS NOT NULL AND package_name <> ''
  GROUP BY package_name)
SELECT q.package_name, q.times_queued, q.first_queued_on, a.server_day AS admitted_day,
       CAST(date_diff('day', q.first_queued_on, a.date) AS INTEGER) AS latency_days
FROM q LEFT JOIN admitted a ON a.package_name = q.package_name"""
