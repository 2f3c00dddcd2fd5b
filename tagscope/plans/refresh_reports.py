"""The daily job over a folder of input tables, and the reports read from its output.

``daily_refresh`` runs the job from empty state into a fresh store under the
session's checkpoint folder and returns the committed ``editor_tags``; the
cohort reports and those of one segment compute the same rows in their own plans
and write nothing.  ``segment_metrics_report`` stores its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG
from tagscope.operators import cohorts, performance, segments
from tagscope.plans import refresh
from tagscope.plans.sql_fragments import REFRESHED_WITH
from tagscope.plans.tag_reports import stored_table
from tagscope.schemas import EDITOR_TAG_REPORT, EDITOR_TAGS, SEGMENT_METRICS
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.sources.workspace import run_folder

START = DEFAULT_CONFIG.start_day
TODAY = DEFAULT_CONFIG.as_of_day
LAST_MATURE = DEFAULT_CONFIG.last_mature_day(TODAY)


def refreshed_store(spark: SparkSession, tables_dir: str, today: int = TODAY, start: int = START) -> TableStore:
    """A new store holding the tables of one daily run from empty state."""
    store = TableStore(spark, run_folder(spark, "refresh"))
    refresh.daily_refresh(spark, Inputs(spark, tables_dir), store, today, start)
    return store


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``editor_tags`` after one daily run for ``today`` from empty state."""
    return refreshed_store(spark, tables_dir).read("editor_tags", EDITOR_TAGS)


DAILY_REFRESH_SQL = f"{REFRESHED_WITH} SELECT * FROM refreshed"


def daily_refresh_series(spark: SparkSession, tables_dir: str, start: int = START, today: int = TODAY) -> DataFrame:
    """Final ``editor_tags`` of one daily run per day from ``start + 1`` through ``today``, each resuming."""
    store = TableStore(spark, run_folder(spark, "series"))
    return refresh.daily_refresh_series(spark, Inputs(spark, tables_dir), store, start + 1, today, start)


DAILY_REFRESH_SERIES_SQL = DAILY_REFRESH_SQL


def full_history_rebuild(spark: SparkSession, tables_dir: str, today: int = TODAY) -> DataFrame:
    """``editor_tags`` rebuilt from empty state over all tag history, back-dated links included."""
    inputs = Inputs(spark, tables_dir)
    first = inputs.tlink.agg(F.min("update_date")).first()[0]
    start = today if first is None else DEFAULT_CONFIG.server_day_of(first.date())
    store = TableStore(spark, run_folder(spark, "rebuild"))
    return refresh.daily_refresh(spark, inputs, store, today, start)


def _refreshed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.current_tags(Inputs(spark, tables_dir), START, TODAY)


def _segment_metrics(spark: SparkSession, tables_dir: str, labels: tuple[str, ...] | None = None) -> DataFrame:
    return segments.segment_metrics(spark, _refreshed_tags(spark, tables_dir), START, TODAY, labels)


def segment_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six segment metrics of every day of the window, stored by day as ``segment_metrics``."""
    return stored_table(spark, "segment_metrics", _segment_metrics(spark, tables_dir), SEGMENT_METRICS)


SEGMENT_METRICS_REPORT_SQL = f"""{REFRESHED_WITH},
days AS (SELECT CAST(d AS INTEGER) AS server_day, DATE '2000-01-01' + CAST(d AS INTEGER) AS date FROM range(9648, 9732) t(d)),
labels AS (SELECT * FROM (VALUES ('Total'), ('Editor'), ('PIE'), ('New'), ('Hidden'), ('Hot')) v(tag_segment)),
members AS (
  SELECT r.*, l.tag_segment FROM refreshed r JOIN labels l ON
    (l.tag_segment = 'Total')
    OR (l.tag_segment = 'Editor' AND r.pie = 0)
    OR (l.tag_segment = 'PIE' AND r.pie = 1)
    OR (l.tag_segment = 'New' AND date_diff('day', r.publication_date, r.date) BETWEEN 0 AND 14)
    OR (l.tag_segment = 'Hidden' AND date_diff('day', r.publication_date, r.date) > 14 AND r.min_downloads < 1000)
    OR (l.tag_segment = 'Hot' AND r.hot = 1)),
agg AS (
  SELECT server_day, tag_segment,
         CAST(sum(play_rating) AS DOUBLE) / nullif(count(play_rating), 0) AS avg_rating,
         CAST(count(DISTINCT package_name) AS BIGINT) AS tag_count,
         CAST(sum(impression_7d) AS BIGINT) AS impression_7d,
         CAST(sum(install_7d) AS BIGINT) AS install_7d
  FROM members GROUP BY server_day, tag_segment)
SELECT d.server_day, d.date, l.tag_segment, a.avg_rating, coalesce(a.tag_count, 0) AS tag_count,
       a.impression_7d, a.install_7d
FROM days d CROSS JOIN labels l
LEFT JOIN agg a ON a.server_day = d.server_day AND a.tag_segment = l.tag_segment"""


def _segment(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return _segment_metrics(spark, tables_dir, (label,))


def _segment_sql(label: str) -> str:
    return f"SELECT * FROM ({SEGMENT_METRICS_REPORT_SQL}) WHERE tag_segment = '{label}'"


def segment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of the whole cohort admitted each day."""
    return _segment(spark, tables_dir, "Total")


def segment_editor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of apps the editors chose themselves (not queued)."""
    return _segment(spark, tables_dir, "Editor")


def segment_pie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of apps admitted from the editors' work queue."""
    return _segment(spark, tables_dir, "PIE")


def segment_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of apps published at most 14 days before admission."""
    return _segment(spark, tables_dir, "New")


def segment_hidden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of older apps with fewer than 1000 downloads."""
    return _segment(spark, tables_dir, "Hidden")


def segment_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of apps the catalog marks as hot."""
    return _segment(spark, tables_dir, "Hot")


SEGMENT_TOTAL_SQL = _segment_sql("Total")
SEGMENT_EDITOR_SQL = _segment_sql("Editor")
SEGMENT_PIE_SQL = _segment_sql("PIE")
SEGMENT_NEW_SQL = _segment_sql("New")
SEGMENT_HIDDEN_SQL = _segment_sql("Hidden")
SEGMENT_HOT_SQL = _segment_sql("Hot")


def cohort_funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matured cohort day: apps, seven-day counters and installs per impression."""
    return cohorts.cohort_funnel_summary(_refreshed_tags(spark, tables_dir), TODAY)


COHORT_FUNNEL_SUMMARY_SQL = f"""{REFRESHED_WITH}
SELECT server_day, CAST(count(*) AS BIGINT) AS apps,
       CAST(sum(impression_7d) AS BIGINT) AS impression_7d, CAST(sum(detail_7d) AS BIGINT) AS detail_7d,
       CAST(sum(market_7d) AS BIGINT) AS market_7d, CAST(sum(install_7d) AS BIGINT) AS install_7d,
       CAST(sum(uninstall_7d) AS BIGINT) AS uninstall_7d,
       CASE WHEN sum(impression_7d) <> 0 THEN CAST(sum(install_7d) AS DOUBLE) / CAST(sum(impression_7d) AS DOUBLE) END
         AS install_rate
FROM refreshed WHERE server_day <= {LAST_MATURE} GROUP BY server_day"""


def editor_cohort_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matured cohort day and credited editor: apps and seven-day impressions, installs, uninstalls."""
    return cohorts.editor_cohort_performance(_refreshed_tags(spark, tables_dir), TODAY)


EDITOR_COHORT_PERFORMANCE_SQL = f"""{REFRESHED_WITH}
SELECT server_day, tagged_by, CAST(count(*) AS BIGINT) AS apps,
       CAST(sum(impression_7d) AS BIGINT) AS impression_7d, CAST(sum(install_7d) AS BIGINT) AS install_7d,
       CAST(sum(uninstall_7d) AS BIGINT) AS uninstall_7d
FROM refreshed WHERE server_day <= {LAST_MATURE} GROUP BY server_day, tagged_by"""


def category_cohort_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matured cohort day and store category: apps and seven-day impressions and installs."""
    return cohorts.category_cohort_performance(_refreshed_tags(spark, tables_dir), TODAY)


CATEGORY_COHORT_PERFORMANCE_SQL = f"""{REFRESHED_WITH}
SELECT server_day, play_category, CAST(count(*) AS BIGINT) AS apps,
       CAST(sum(impression_7d) AS BIGINT) AS impression_7d, CAST(sum(install_7d) AS BIGINT) AS install_7d
FROM refreshed WHERE server_day <= {LAST_MATURE} GROUP BY server_day, play_category"""


def approx_cohort_install_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matured cohort day: apps and approximate median and 90th percentile of seven-day installs."""
    return cohorts.approx_cohort_install_quantiles(_refreshed_tags(spark, tables_dir), TODAY)


def untracked_admitted_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted apps of matured cohorts with no tracking row in their seven-day window."""
    inputs = Inputs(spark, tables_dir)
    return performance.untracked_cohort_apps(_refreshed_tags(spark, tables_dir), inputs.tracking, START, LAST_MATURE)


UNTRACKED_ADMITTED_APPS_SQL = f"""{REFRESHED_WITH}
SELECT package_name, server_day, app_type, tagged_by FROM refreshed r
WHERE server_day <= {LAST_MATURE}
  AND NOT EXISTS (SELECT 1 FROM tracking t WHERE t.app = r.package_name
                  AND t.day BETWEEN r.server_day + 1 AND r.server_day + 7)"""


def state_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per consistency check of the tables one daily run stored (all 0 when correct)."""
    store = refreshed_store(spark, tables_dir)
    return refresh.consistency_checks(
        store.read("editor_tags", EDITOR_TAGS),
        store.read("editor_tag_report", EDITOR_TAG_REPORT),
        store.read("segment_metrics", SEGMENT_METRICS),
    )


STATE_CONSISTENCY_CHECKS_SQL = """
SELECT * FROM (VALUES ('duplicate_package', CAST(0 AS BIGINT)), ('type_split', CAST(0 AS BIGINT)),
                      ('report_total', CAST(0 AS BIGINT)), ('segment_split', CAST(0 AS BIGINT)))
  v(check_name, violations)"""
