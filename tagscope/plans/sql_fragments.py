"""Independent SQL statements of the shared steps, for checking the jobs against DuckDB.

They restate the rules in plain SQL over the input tables (registered under
their own names), with the reporting window 9648 <= day < 9732 written out.
Each is a ``WITH`` clause fragment that the statements of the jobs build on.
"""

from __future__ import annotations


def lower_bound_sql(text: str) -> str:
    """Leading digits of the text before the first '-', commas removed, leading spaces skipped."""
    digits = f"regexp_extract(ltrim(replace(split_part({text}, '-', 1), ',', ''), ' '), '^[0-9]+')"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN {digits} = '' THEN CAST(0 AS BIGINT) "
        f"ELSE TRY_CAST({digits} AS BIGINT) END"
    )


APP_CATALOG_CTE = f"""
app_catalog AS (
  SELECT id, packagename AS package_name, apptype AS app_type, upper(category) AS play_category,
         CAST(round(internalrating, 1) AS DECIMAL(3,1)) AS internal_rating,
         CAST(round(rating * 2, 1) AS DECIMAL(3,1)) AS play_rating,
         size, price, {lower_bound_sql('downloadcounttext')} AS min_downloads,
         status, publication_date, CAST(coalesce(hot, 0) AS INTEGER) AS hot
  FROM apps)"""

HUMAN_TAG_COUNTS_CTE = """
human_tag_counts AS (
  SELECT target_id,
         CAST(date_diff('day', DATE '2000-01-01', CAST(update_date AS DATE)) AS INTEGER) AS server_day,
         CAST(update_date AS DATE) AS date,
         CAST(count(DISTINCT node_id) AS BIGINT) AS number_of_tags,
         min(updated_by) AS tagged_by
  FROM tlink
  WHERE updated_by IS NOT NULL AND NOT (updated_by ILIKE 'ALGO_%')
  GROUP BY 1, 2, 3)"""

QUALIFIED_CTE = """
qualified AS (
  SELECT h.server_day, h.number_of_tags, h.tagged_by, c.*
  FROM human_tag_counts h JOIN app_catalog c ON h.target_id = c.id
  WHERE c.internal_rating > 0
    AND ((upper(c.app_type) = 'APPLICATION' AND h.number_of_tags >= 3)
      OR (upper(c.app_type) = 'GAME' AND h.number_of_tags >= 12)))"""

ADMITTED_CTE = """
admitted AS (
  SELECT CAST(server_day AS INTEGER) AS server_day,
         DATE '2000-01-01' + server_day AS date,
         dayname(DATE '2000-01-01' + server_day) AS day,
         1 AS in_playstore, app_type, package_name, play_category, internal_rating, play_rating,
         size, price, min_downloads, number_of_tags, tagged_by, 0 AS pie, hot, publication_date,
         CAST(0 AS BIGINT) AS impression_7d, CAST(0 AS BIGINT) AS detail_7d, CAST(0 AS BIGINT) AS market_7d,
         CAST(0 AS BIGINT) AS install_7d, CAST(0 AS BIGINT) AS uninstall_7d
  FROM (SELECT q.*, row_number() OVER (PARTITION BY package_name ORDER BY server_day) AS rn
        FROM qualified q WHERE server_day >= 9648 AND server_day < 9732)
  WHERE rn = 1)"""

# Admission over the window, as a WITH clause.
ADMISSION_WITH = "WITH " + ",".join([APP_CATALOG_CTE, HUMAN_TAG_COUNTS_CTE, QUALIFIED_CTE, ADMITTED_CTE])

SEVEN_DAY_CTE = """
seven_day AS (
  SELECT a.server_day, a.package_name,
         CAST(coalesce(sum(t.impression), 0) AS BIGINT) AS impression,
         CAST(coalesce(sum(t.detail), 0) AS BIGINT) AS detail,
         CAST(coalesce(sum(t.market), 0) AS BIGINT) AS market,
         CAST(coalesce(sum(t.install), 0) AS BIGINT) AS install,
         CAST(coalesce(sum(t.samedayuninstall), 0) AS BIGINT) AS uninstall
  FROM admitted a
  LEFT JOIN tracking t ON t.app = a.package_name AND t.day BETWEEN a.server_day + 1 AND a.server_day + 7
  WHERE a.server_day <= 9723
  GROUP BY a.server_day, a.package_name)"""

# The editor_tags of a refresh from empty state (start 9648, today 9732): admission,
# queue and delisting flags, and seven-day counters of every cohort up to today - 9.
REFRESHED_CTE = """
queued AS (SELECT DISTINCT package_name FROM editor_tag_queue WHERE package_name IS NOT NULL AND package_name <> ''),
delisted AS (SELECT DISTINCT packagename AS package_name FROM apps WHERE status = 2),
refreshed AS (
  SELECT a.server_day, a.date, a.day,
         CASE WHEN d.package_name IS NOT NULL THEN 0 ELSE a.in_playstore END AS in_playstore,
         a.app_type, a.package_name, a.play_category, a.internal_rating, a.play_rating, a.size, a.price,
         a.min_downloads, a.number_of_tags, a.tagged_by,
         CASE WHEN q.package_name IS NOT NULL AND a.server_day >= 9648 THEN 1 ELSE a.pie END AS pie,
         a.hot, a.publication_date,
         coalesce(s.impression, a.impression_7d) AS impression_7d,
         coalesce(s.detail, a.detail_7d) AS detail_7d,
         coalesce(s.market, a.market_7d) AS market_7d,
         coalesce(s.install, a.install_7d) AS install_7d,
         coalesce(s.uninstall, a.uninstall_7d) AS uninstall_7d
  FROM admitted a
  LEFT JOIN queued q ON q.package_name = a.package_name
  LEFT JOIN delisted d ON d.package_name = a.package_name
  LEFT JOIN seven_day s ON s.server_day = a.server_day AND s.package_name = a.package_name)"""

REFRESHED_WITH = ADMISSION_WITH + "," + SEVEN_DAY_CTE + "," + REFRESHED_CTE

CRAWL_SNAPSHOTS_CTE = f"""
crawl_snapshots AS (
  SELECT DISTINCT CAST(crawl_day AS INTEGER) AS server_day, packagename AS package_name,
         {lower_bound_sql('downloadcounttext')} AS downloads
  FROM app_crawls WHERE status IS NOT NULL AND status <> 2)"""

MILESTONES_SQL = (500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000, 10000000)


def milestones_from(snapshots: str) -> str:
    """Trends from a snapshot relation: smallest matching day per milestone, 0 when none."""
    cols = ", ".join(
        f"CAST(coalesce(min(CASE WHEN downloads = {m} THEN server_day END), 0) AS INTEGER) AS m_{m}"
        for m in MILESTONES_SQL
    )
    return f"SELECT package_name, {cols} FROM {snapshots} GROUP BY package_name"
