"""Analyses of tags, taggers and the effect of tagging, over a folder of input tables.

Functions take ``(spark, tables_dir)``.  Each ``*_SQL`` constant restates a job in DuckDB SQL over the same
tables; jobs whose result is an estimate have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG
from tagscope.operators import audits, history, lift, performance, studies, tag_relations, tagging
from tagscope.operators.catalog import app_catalog
from tagscope.plans.refresh import admissions
from tagscope.plans.sql_fragments import ADMISSION_WITH, APP_CATALOG_CTE, HUMAN_TAG_COUNTS_CTE, SEVEN_DAY_CTE, lower_bound_sql
from tagscope.plans.tag_reports import never_admitted_tagged_apps
from tagscope.schemas import CATALOG_HISTORY
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.sources.workspace import cut_lineage, run_folder

START = DEFAULT_CONFIG.start_day
TODAY = DEFAULT_CONFIG.as_of_day
LAST_MATURE = DEFAULT_CONFIG.last_mature_day(TODAY)
# A day (2026-08-07) whose newest cohorts have since matured, so that their forecasts can be compared with the outcome.
FORECAST_TODAY = 9715
_HUMAN = "updated_by IS NOT NULL AND NOT (updated_by ILIKE 'ALGO_%')"


def _admitted(inputs: Inputs) -> DataFrame:
    """target_id, package_name and server_day of every admitted app."""
    ids = inputs.apps.select(F.col("id").alias("target_id"), F.col("packagename").alias("package_name"))
    return admissions(inputs, START, TODAY).select("package_name", "server_day").join(ids, "package_name")


def similar_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each admitted app, the ten admitted apps whose tags resemble its own most."""
    inputs = Inputs(spark, tables_dir)
    admitted = cut_lineage(_admitted(inputs).select("target_id", "package_name"))
    pairs = tag_relations.app_tags(inputs.tlink).join(admitted, "target_id", "left_semi")
    found = tag_relations.similar_apps(pairs, 10)
    return found.join(admitted, "target_id").join(
        admitted.toDF("similar_id", "similar_package"), "similar_id").select(
        "package_name", "rank", "similar_package", "shared_tags", "similarity")


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each two tags that editors used on the same app, with how often they go together."""
    return tag_relations.related_tags(tag_relations.app_tags(Inputs(spark, tables_dir).tlink))


RELATED_TAGS_SQL = f"""
WITH pairs AS (SELECT DISTINCT target_id, node_id FROM tlink WHERE {_HUMAN}),
apps AS (SELECT node_id, count(*) AS n FROM pairs GROUP BY node_id),
both_tags AS (SELECT a.node_id AS tag_a, b.node_id AS tag_b, count(*) AS apps_both
              FROM pairs a JOIN pairs b ON a.target_id = b.target_id AND a.node_id < b.node_id GROUP BY 1, 2)
SELECT tag_a, tag_b, apps_both, x.n AS apps_a, y.n AS apps_b,
       CAST(apps_both AS DOUBLE) / (x.n + y.n - apps_both) AS similarity
FROM both_tags JOIN apps x ON x.node_id = tag_a JOIN apps y ON y.node_id = tag_b"""


def tag_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five further tags for each app that editors tagged but that never reached the admission threshold."""
    inputs = Inputs(spark, tables_dir)
    ids = inputs.apps.select(F.col("id").alias("target_id"), F.col("packagename").alias("package_name"))
    missed = cut_lineage(never_admitted_tagged_apps(spark, tables_dir).select("package_name").join(ids, "package_name"))
    found = tag_relations.suggested_tags(missed, cut_lineage(tag_relations.app_tags(inputs.tlink)), 5)
    return found.join(missed, "target_id").select("package_name", "rank", "node_id", "score")


def admission_threshold_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many apps other tag thresholds would admit, and how those would perform."""
    inputs = Inputs(spark, tables_dir)
    counts = tagging.day_tag_counts(tagging.human_links(inputs.tlink, START, TODAY))
    return studies.admission_threshold_study(counts, app_catalog(inputs.apps), inputs.tracking, LAST_MATURE)


ADMISSION_THRESHOLD_STUDY_SQL = f"""WITH {APP_CATALOG_CTE}, {HUMAN_TAG_COUNTS_CTE},
days AS (
  SELECT upper(app_type) AS app_type, package_name, server_day, number_of_tags FROM human_tag_counts JOIN app_catalog ON id = target_id
  WHERE internal_rating > 0 AND upper(app_type) IN ('APPLICATION', 'GAME') AND server_day BETWEEN 9648 AND 9731),
admitted AS (
  SELECT app_type, m AS min_tags, package_name, min(server_day) AS server_day
  FROM days, range(1, (SELECT max(number_of_tags) + 1 FROM days)) t(m) WHERE number_of_tags >= m GROUP BY ALL),
usage AS (SELECT app, day, sum(impression) AS impression, sum(install) AS install FROM tracking GROUP BY app, day),
sums AS (
  SELECT a.package_name, a.server_day, coalesce(sum(impression), 0) AS impression, coalesce(sum(install), 0) AS install
  FROM (SELECT DISTINCT package_name, server_day FROM admitted WHERE server_day <= 9723) a
  LEFT JOIN usage ON app = package_name AND day BETWEEN server_day + 1 AND server_day + 7 GROUP BY ALL)
SELECT app_type, min_tags, count(*) AS apps, count(impression) AS measured_apps,
       CAST(coalesce(sum(impression), 0) AS BIGINT) AS impression_7d, CAST(coalesce(sum(install), 0) AS BIGINT) AS install_7d
FROM admitted LEFT JOIN sums USING (package_name, server_day) GROUP BY app_type, min_tags"""


def early_performance_forecast(spark: SparkSession, tables_dir: str, today: int = FORECAST_TODAY) -> DataFrame:
    """What the apps admitted in the days before ``today`` can expect of their first week."""
    inputs = Inputs(spark, tables_dir)
    return studies.early_forecast(admissions(inputs, START, today), inputs.tracking, today)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's store status and download bracket by period, stored as ``catalog_history``."""
    store = TableStore(spark, run_folder(spark, "history"))
    with store.transaction():
        store.stage("catalog_history", history.catalog_history(Inputs(spark, tables_dir).app_crawls))
    return store.read("catalog_history", CATALOG_HISTORY)


CATALOG_HISTORY_SQL = f"""
WITH states AS (
  SELECT packagename AS package_name, crawl_day AS day, status, {lower_bound_sql('downloadcounttext')} AS downloads
  FROM app_crawls
  QUALIFY row_number() OVER (PARTITION BY packagename, crawl_day
    ORDER BY crawled_at DESC NULLS LAST, downloads DESC NULLS LAST, status DESC NULLS LAST) = 1),
changes AS (
  SELECT *, coalesce(status IS DISTINCT FROM lag(status) OVER w OR downloads IS DISTINCT FROM lag(downloads) OVER w
                     OR row_number() OVER w = 1, true) AS changed
  FROM states WINDOW w AS (PARTITION BY package_name ORDER BY day)),
periods AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY package_name ORDER BY day) AS period FROM changes),
found AS (SELECT package_name, min(day) AS valid_from, any_value(status) AS status, any_value(downloads) AS downloads,
                 count(*) AS crawl_days FROM periods GROUP BY package_name, period)
SELECT package_name, CAST(valid_from AS INTEGER) AS valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY package_name ORDER BY valid_from) - 1 AS INTEGER) AS valid_to,
       status, downloads, crawl_days
FROM found"""


def tagging_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic in the weeks around each admission day, of the apps admitted then and of those never admitted."""
    inputs = Inputs(spark, tables_dir)
    packages = inputs.apps.select(F.col("packagename").alias("package_name"))
    return lift.tagging_lift(cut_lineage(admissions(inputs, START, TODAY).select("package_name", "server_day")), packages,
                             inputs.tracking, START + DEFAULT_CONFIG.window_days, LAST_MATURE)


TAGGING_LIFT_SQL = f"""{ADMISSION_WITH},
days AS (SELECT DISTINCT server_day AS d FROM admitted WHERE server_day BETWEEN 9655 AND 9723),
members AS (
  SELECT server_day AS d, 'admitted' AS app_group, package_name FROM admitted WHERE server_day BETWEEN 9655 AND 9723
  UNION ALL
  SELECT d, 'control', packagename FROM days, apps WHERE packagename NOT IN (SELECT package_name FROM admitted)),
totals AS (SELECT app, day, sum(impression) AS impression, sum(install) AS install FROM tracking GROUP BY app, day),
found AS (
  SELECT m.d, m.app_group, count(DISTINCT package_name) AS apps,
         coalesce(sum(impression) FILTER (WHERE day < d), 0) AS impression_before,
         coalesce(sum(impression) FILTER (WHERE day > d), 0) AS impression_after,
         coalesce(sum(install) FILTER (WHERE day < d), 0) AS install_before,
         coalesce(sum(install) FILTER (WHERE day > d), 0) AS install_after
  FROM members m LEFT JOIN totals t ON t.app = m.package_name AND t.day BETWEEN d - 7 AND d + 7 GROUP BY 1, 2)
SELECT d AS server_day, app_group, apps, CAST(impression_before AS BIGINT) AS impression_before,
       CAST(impression_after AS BIGINT) AS impression_after, CAST(install_before AS BIGINT) AS install_before,
       CAST(install_after AS BIGINT) AS install_after,
       CASE WHEN install_before > 0 THEN CAST(install_after AS DOUBLE) / CAST(install_before AS DOUBLE) END AS install_change
FROM found"""


def tag_install_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, the admitted apps of matured cohorts that carry it and their summed seven-day funnel."""
    inputs = Inputs(spark, tables_dir)
    admitted = cut_lineage(_admitted(inputs))
    sums = performance.seven_day_performance(admitted, inputs.tracking, START, LAST_MATURE)
    return tag_relations.tag_install_performance(inputs.tlink, admitted, sums)


TAG_INSTALL_PERFORMANCE_SQL = f"""{ADMISSION_WITH}, {SEVEN_DAY_CTE},
carried AS (
  SELECT DISTINCT t.node_id, s.* FROM seven_day s JOIN apps x ON x.packagename = s.package_name
  JOIN tlink t ON t.target_id = x.id AND CAST(t.update_date AS DATE) = DATE '2000-01-01' + s.server_day
  WHERE {_HUMAN})
SELECT node_id, count(*) AS apps, CAST(sum(impression) AS BIGINT) AS impression, CAST(sum(detail) AS BIGINT) AS detail,
       CAST(sum(market) AS BIGINT) AS market, CAST(sum(install) AS BIGINT) AS install,
       CAST(sum(uninstall) AS BIGINT) AS uninstall,
       CASE WHEN sum(impression) <> 0 THEN CAST(sum(install) AS DOUBLE) / CAST(sum(impression) AS DOUBLE) END AS install_rate
FROM carried GROUP BY node_id"""


def auto_tagger_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each automatic tagger, taking the editors' tags as right."""
    return tag_relations.auto_tagger_accuracy(Inputs(spark, tables_dir).tlink)


AUTO_TAGGER_ACCURACY_SQL = f"""
WITH editor AS (SELECT DISTINCT target_id, node_id FROM tlink WHERE {_HUMAN}),
auto AS (SELECT DISTINCT updated_by, target_id, node_id FROM tlink WHERE updated_by ILIKE 'ALGO_%'),
per_app AS (SELECT target_id, count(*) AS n FROM editor GROUP BY target_id),
tagged AS (SELECT updated_by, sum(n) AS editor_tags FROM (SELECT DISTINCT updated_by, target_id FROM auto)
           JOIN per_app USING (target_id) GROUP BY updated_by),
found AS (
  SELECT a.updated_by, count(*) AS tags, count(p.n) AS judged_tags, count(e.node_id) AS confirmed_tags
  FROM auto a LEFT JOIN per_app p ON p.target_id = a.target_id
  LEFT JOIN editor e ON e.target_id = a.target_id AND e.node_id = a.node_id GROUP BY a.updated_by)
SELECT f.updated_by, tags, judged_tags, confirmed_tags, CAST(coalesce(editor_tags, 0) AS BIGINT) AS editor_tags,
       CAST(confirmed_tags AS DOUBLE) / nullif(judged_tags, 0) AS precision,
       CAST(confirmed_tags AS DOUBLE) / nullif(CAST(editor_tags AS DOUBLE), 0) AS recall
FROM found f LEFT JOIN tagged t ON t.updated_by = f.updated_by"""


def editor_qa_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor and day, the quality-review verdicts on the apps admitted that day."""
    inputs = Inputs(spark, tables_dir)
    return audits.editor_qa_agreement(cut_lineage(admissions(inputs, START, TODAY)), inputs.editor_tag_qa)


EDITOR_QA_AGREEMENT_SQL = f"""{ADMISSION_WITH},
reviews AS (
  SELECT a.package_name, count(*) AS reviews, count_if(q.tagged_by = a.tagged_by) AS same_editor,
         count_if(lower(trim(verdict)) = 'pass') AS passes, count_if(lower(trim(verdict)) = 'fail') AS fails,
         count_if(lower(trim(verdict)) = 'redo') AS redos, count_if(coalesce(lower(trim(verdict)), '') = '') AS unrated
  FROM admitted a JOIN editor_tag_qa q ON q.package_name = a.package_name GROUP BY a.package_name),
found AS (
  SELECT server_day, tagged_by, count(*) AS admitted_apps, count(r.reviews) AS reviewed_apps,
         CAST(coalesce(sum(reviews), 0) AS BIGINT) AS reviews, CAST(coalesce(sum(same_editor), 0) AS BIGINT) AS same_editor,
         CAST(coalesce(sum(passes), 0) AS BIGINT) AS passes, CAST(coalesce(sum(fails), 0) AS BIGINT) AS fails,
         CAST(coalesce(sum(redos), 0) AS BIGINT) AS redos, CAST(coalesce(sum(unrated), 0) AS BIGINT) AS unrated
  FROM admitted a LEFT JOIN reviews r ON r.package_name = a.package_name GROUP BY server_day, tagged_by)
SELECT *, CAST(passes AS DOUBLE) / nullif(passes + fails + redos, 0) AS pass_rate FROM found"""


def package_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in usage, crawls and sheets that match the catalog only after folding case and padding."""
    inputs = Inputs(spark, tables_dir)
    return audits.unmatched_names({
        "tracking": inputs.tracking.select("app"), "crawls": inputs.app_crawls.select("packagename"),
        "queue": inputs.editor_tag_queue.select("package_name"), "qa": inputs.editor_tag_qa.select("package_name"),
    }, inputs.apps)


def _folded_sql(name: str) -> str:
    return f"translate(trim({name}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


PACKAGE_NAME_REPAIR_SQL = f"""
WITH names AS (
  SELECT 'tracking' AS source, app AS name FROM tracking UNION ALL SELECT 'crawls', packagename FROM app_crawls
  UNION ALL SELECT 'queue', package_name FROM editor_tag_queue UNION ALL SELECT 'qa', package_name FROM editor_tag_qa),
counts AS (SELECT source, name, count(*) AS row_count FROM names
           WHERE trim(name, ' ') <> '' AND name NOT IN (SELECT packagename FROM apps) GROUP BY source, name),
packages AS (SELECT {_folded_sql('packagename')} AS folded, count(DISTINCT packagename) AS n, min(packagename) AS package_name
             FROM apps GROUP BY 1)
SELECT source, name, row_count, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN package_name END AS package_name
FROM counts LEFT JOIN packages ON folded = {_folded_sql('name')}"""
