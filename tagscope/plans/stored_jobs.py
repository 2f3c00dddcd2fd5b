"""Jobs that work on the stored tables of earlier runs: reports, enrichment and corrections.

None of them admits or measures anew what is already right; raw tables are read only for what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.operators import cohorts, enrichment, performance, segments, tagging
from tagscope.operators.catalog import app_catalog
from tagscope.plans.refresh import segment_metrics_report
from tagscope.schemas import EDITOR_TAG_REPORT, EDITOR_TAGS, MEASURED_DAYS, SEGMENT_METRICS, TLINK, WEEKLY_REPORT
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs

_CHANGES = {"day": "server_day", "tags": "number_of_tags", "tagged_by": "tagged_by"}


def enrich_stored_tags(spark: SparkSession, inputs: Inputs, store: TableStore, trends: DataFrame, today: int,
                       first_day: int, end_day: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill publication dates and hot flags into the stored ``editor_tags``, and restate the segment metrics.

    Dates that are stored already stay.  ``trends`` are the download trends that decide which apps are hot on
    ``today``.  Returns the stored metrics of days ``[first_day, end_day)``; running again changes nothing.
    """
    tags = enrichment.publication_dates(store.read("editor_tags", EDITOR_TAGS), inputs.apps, only_missing=True)
    with store.transaction():
        store.stage("editor_tags", enrichment.hot_flags(tags, trends, today, cfg=cfg))
    return segment_metrics_report(spark, store, first_day, end_day, cfg)


def weekly_report(spark: SparkSession, store: TableStore, today: int, start: int | None = None,
                  cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The segments of matured cohorts by week, from the stored ``editor_tags`` alone, stored as ``weekly_report``."""
    tags = store.read("editor_tags", EDITOR_TAGS)
    first = cfg.start_day if start is None else start
    with store.transaction():
        store.stage("weekly_report", segments.weekly_segments(spark, tags, first, cfg.last_mature_day(today), cfg))
    return store.read("weekly_report", WEEKLY_REPORT)


def stored_report(spark: SparkSession, store: TableStore, name: str, today: int, start: int | None = None,
                  cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """One of the reports that need nothing but the stored tables: see REPORTS."""
    if name == "weekly":
        return weekly_report(spark, store, today, start, cfg)
    if name in TABLES:
        return store.read(*TABLES[name])
    return REPORTS[name](store.read("editor_tags", EDITOR_TAGS), today, cfg=cfg)


TABLES = {"editors": ("editor_tag_report", EDITOR_TAG_REPORT), "segments": ("segment_metrics", SEGMENT_METRICS),
          "measured": ("measured_days", MEASURED_DAYS)}
REPORTS = {"cohorts": cohorts.cohort_funnel_summary, "editor-cohorts": cohorts.editor_cohort_performance,
           "category-cohorts": cohorts.category_cohort_performance}


def correct_tag_links(spark: SparkSession, inputs: Inputs, store: TableStore, links: DataFrame, today: int,
                      start: int | None = None, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace all stored tag links by ``links`` and restate the tables that follow from them.

    Apps that no longer qualify lose their admission, and the others are admitted on their earliest
    qualifying day.  Counters depend on that day only, so apps that keep it keep their counters, and tracking
    is read for the others alone.  Days that end up without rows disappear from every table.  Returns one row
    for each app whose admission changed, with old and new values; correcting again returns none.
    """
    first = cfg.start_day if start is None else start
    old = store.read("editor_tags", EDITOR_TAGS)
    with store.transaction():
        store.stage("tlink", links.select(*TLINK.fieldNames()))
        human = tagging.human_links(store.staged("tlink", TLINK), first, today, cfg)
        tags, moved = performance.keep_counters(
            tagging.admit_from_links(human, app_catalog(inputs.apps), first, today, cfg=cfg), old)
        last = cfg.last_mature_day(today)
        span = moved.filter(F.col("server_day") <= last).agg(F.min("server_day"), F.max("server_day")).first()
        if span[0] is not None:
            tags = performance.merge_performance(tags, performance.seven_day_performance(moved, inputs.tracking, *span, cfg))
        store.stage("editor_tags", enrichment.store_status(
            enrichment.pie_flags(tags, inputs.editor_tag_queue, first), inputs.apps))
        tags = store.staged("editor_tags", EDITOR_TAGS)
        store.stage("editor_tag_report", tagging.editor_tag_report(tags, cfg))
        store.stage("segment_metrics", segments.segment_metrics(spark, tags, first, today, cfg=cfg))
        measured = sorted(row[0] for row in tags.select("server_day").distinct().collect() if row[0] <= last)
        store.stage("measured_days", performance.record_measured(
            store.read("measured_days", MEASURED_DAYS).filter(F.col("server_day").isin(measured)), tags, measured, today).coalesce(1))
    before = old.select("package_name", *[F.col(c).alias(f"old_{name}") for name, c in _CHANGES.items()])
    after = store.read("editor_tags", EDITOR_TAGS).select("package_name", *[F.col(c).alias(f"new_{name}") for name, c in _CHANGES.items()])
    same = F.lit(True)
    for name in _CHANGES:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return before.join(after, "package_name", "full_outer").filter(~same).select(
        "package_name", *[f"{side}_{name}" for name in _CHANGES for side in ("old", "new")])
