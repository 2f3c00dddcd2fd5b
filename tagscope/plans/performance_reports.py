"""Funnel jobs over tracking, for the apps admitted in the tagging window.

Functions take ``(spark, tables_dir)``; ``*_SQL`` constants restate them in
DuckDB SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.config import DEFAULT_CONFIG
from tagscope.operators import audits, performance
from tagscope.plans.refresh import admissions
from tagscope.plans.sql_fragments import ADMISSION_WITH, SEVEN_DAY_CTE
from tagscope.sources.tables import Inputs

START = DEFAULT_CONFIG.start_day
TODAY = DEFAULT_CONFIG.as_of_day


def app_day_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (app, day) of the whole tracking table: rows and summed funnel counters."""
    return performance.app_day_funnel(Inputs(spark, tables_dir).tracking)


APP_DAY_FUNNEL_SQL = """
SELECT app, day, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(impression) AS BIGINT) AS impression, CAST(sum(detail) AS BIGINT) AS detail,
       CAST(sum(market) AS BIGINT) AS market, CAST(sum(install) AS BIGINT) AS install,
       CAST(sum(samedayuninstall) AS BIGINT) AS uninstall
FROM tracking GROUP BY app, day"""


def daily_app_performance(spark: SparkSession, tables_dir: str, start: int = START, today: int = TODAY) -> DataFrame:
    """Per admitted app and tracked day of the seven days after admission: the day's sums."""
    inputs = Inputs(spark, tables_dir)
    tags = admissions(inputs, start, today)
    return performance.daily_app_performance(tags, inputs.tracking, start, today - 1)


DAILY_APP_PERFORMANCE_SQL = f"""{ADMISSION_WITH}
SELECT a.server_day, a.package_name, t.day,
       CAST(sum(t.impression) AS BIGINT) AS impression, CAST(sum(t.detail) AS BIGINT) AS detail,
       CAST(sum(t.market) AS BIGINT) AS market, CAST(sum(t.install) AS BIGINT) AS install,
       CAST(sum(t.samedayuninstall) AS BIGINT) AS uninstall
FROM admitted a JOIN tracking t ON t.app = a.package_name AND t.day BETWEEN a.server_day + 1 AND a.server_day + 7
GROUP BY a.server_day, a.package_name, t.day"""


def seven_day_performance(spark: SparkSession, tables_dir: str, start: int = START, today: int = TODAY) -> DataFrame:
    """Seven-day totals per app admitted on a matured cohort day (``<= today - lag``), zero-filled."""
    inputs = Inputs(spark, tables_dir)
    tags = admissions(inputs, start, today)
    return performance.seven_day_performance(tags, inputs.tracking, start, DEFAULT_CONFIG.last_mature_day(today))


SEVEN_DAY_PERFORMANCE_SQL = f"{ADMISSION_WITH}, {SEVEN_DAY_CTE} SELECT * FROM seven_day"


def unmatched_tracking_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking app names matching no catalog package, with rows, day span and impressions."""
    inputs = Inputs(spark, tables_dir)
    return audits.unmatched_tracking_apps(inputs.tracking, inputs.apps)


UNMATCHED_TRACKING_APPS_SQL = """
SELECT app, CAST(count(*) AS BIGINT) AS row_count, min(day) AS first_day, max(day) AS last_day,
       CAST(sum(impression) AS BIGINT) AS impression
FROM tracking WHERE app NOT IN (SELECT packagename FROM apps WHERE packagename IS NOT NULL)
GROUP BY app"""
