"""Each job against its DuckDB statement over the sf0.001 tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tagscope.plans import download_reports as downloads
from tagscope.plans import ingest_jobs as ingest
from tagscope.plans import performance_reports as performance
from tagscope.plans import refresh_reports as refresh
from tagscope.plans import tag_analysis as analysis
from tagscope.plans import tag_reports as tags

CASES = [
    (tags.app_catalog, tags.APP_CATALOG_SQL),
    (tags.download_text_lower_bound, tags.DOWNLOAD_TEXT_LOWER_BOUND_SQL),
    (tags.human_tag_counts, tags.HUMAN_TAG_COUNTS_SQL),
    (tags.qualified_tags, tags.QUALIFIED_TAGS_SQL),
    (tags.editor_tags_admission, tags.EDITOR_TAGS_ADMISSION_SQL),
    (tags.editor_tag_report, tags.EDITOR_TAG_REPORT_SQL),
    (tags.pie_flags, tags.PIE_FLAGS_SQL),
    (tags.store_status, tags.STORE_STATUS_SQL),
    (tags.editor_tags_enrichment, tags.EDITOR_TAGS_ENRICHMENT_SQL),
    (tags.queue_backlog, tags.QUEUE_BACKLOG_SQL),
    (tags.orphan_tag_links, tags.ORPHAN_TAG_LINKS_SQL),
    (tags.editor_daily_tag_volume, tags.EDITOR_DAILY_TAG_VOLUME_SQL),
    (tags.never_admitted_tagged_apps, tags.NEVER_ADMITTED_TAGGED_APPS_SQL),
    (tags.editor_qa_summary, tags.EDITOR_QA_SUMMARY_SQL),
    (tags.queue_to_admission_latency, tags.QUEUE_TO_ADMISSION_LATENCY_SQL),
    (downloads.crawl_status_drift, downloads.CRAWL_STATUS_DRIFT_SQL),
    (performance.app_day_funnel, performance.APP_DAY_FUNNEL_SQL),
    (performance.daily_app_performance, performance.DAILY_APP_PERFORMANCE_SQL),
    (performance.seven_day_performance, performance.SEVEN_DAY_PERFORMANCE_SQL),
    (performance.unmatched_tracking_apps, performance.UNMATCHED_TRACKING_APPS_SQL),
    (ingest.catalog_ingest, ingest.CATALOG_INGEST_SQL),
    (ingest.catalog_key_violations, ingest.CATALOG_KEY_VIOLATIONS_SQL),
    (ingest.tag_link_ingest, ingest.TAG_LINK_INGEST_SQL),
    (ingest.tracking_ingest, ingest.TRACKING_INGEST_SQL),
    (downloads.download_snapshot, downloads.DOWNLOAD_SNAPSHOT_SQL),
    (downloads.crawl_snapshots, downloads.CRAWL_SNAPSHOTS_SQL),
    (downloads.download_milestones, downloads.DOWNLOAD_MILESTONES_SQL),
    (downloads.download_milestones_replay, downloads.DOWNLOAD_MILESTONES_REPLAY_SQL),
    (downloads.prune_delisted, downloads.PRUNE_DELISTED_SQL),
    (downloads.milestone_day_counts, downloads.MILESTONE_DAY_COUNTS_SQL),
    (refresh.daily_refresh, refresh.DAILY_REFRESH_SQL),
    (refresh.segment_metrics_report, refresh.SEGMENT_METRICS_REPORT_SQL),
    (refresh.cohort_funnel_summary, refresh.COHORT_FUNNEL_SUMMARY_SQL),
    (refresh.editor_cohort_performance, refresh.EDITOR_COHORT_PERFORMANCE_SQL),
    (refresh.category_cohort_performance, refresh.CATEGORY_COHORT_PERFORMANCE_SQL),
    (refresh.untracked_admitted_apps, refresh.UNTRACKED_ADMITTED_APPS_SQL),
    (refresh.state_consistency_checks, refresh.STATE_CONSISTENCY_CHECKS_SQL),
    (analysis.related_tags, analysis.RELATED_TAGS_SQL),
    (analysis.catalog_history, analysis.CATALOG_HISTORY_SQL),
    (analysis.tagging_lift, analysis.TAGGING_LIFT_SQL),
    (analysis.tag_install_performance, analysis.TAG_INSTALL_PERFORMANCE_SQL),
    (analysis.auto_tagger_accuracy, analysis.AUTO_TAGGER_ACCURACY_SQL),
    (analysis.editor_qa_agreement, analysis.EDITOR_QA_AGREEMENT_SQL),
    (analysis.package_name_repair, analysis.PACKAGE_NAME_REPAIR_SQL),
]


def _norm(row):
    return tuple(float(v) if isinstance(v, Decimal) else (round(v, 9) if isinstance(v, float) else v) for v in row)


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, small_dir, job, sql):
    df = job(spark, small_dir)
    got = sorted((_norm(r) for r in df.collect()), key=_key)
    res = duck.execute(sql)
    want = sorted((_norm(r) for r in res.fetchall()), key=_key)
    assert df.columns == [d[0] for d in res.description]
    assert got == want
