"""Physical plans: filters reach the scans, no Python UDFs, no cartesian products."""

from __future__ import annotations

import re

from tagscope.plans import performance_reports, refresh_reports, tag_reports


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_admission_pushes_day_bounds_into_the_link_scan(spark, small_dir):
    plan = _plan(tag_reports.editor_tags_admission(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    link_scan = [p for p in pushed if "update_date" in p]
    assert link_scan and "GreaterThanOrEqual(update_date" in link_scan[0] and "LessThan(update_date" in link_scan[0]


def test_seven_day_scan_is_bounded_and_aggregated_before_the_join(spark, small_dir):
    plan = _plan(performance_reports.seven_day_performance(spark, small_dir))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "GreaterThanOrEqual(day,9649)" in pushed and "LessThanOrEqual(day,9730)" in pushed
    assert "ReadSchema: struct<app:string,day:int,impression:bigint" in plan
    assert "partial_sum" in plan


def test_no_python_udfs_or_cartesian_products(spark, small_dir):
    frames = [
        tag_reports.editor_tag_report(spark, small_dir),
        tag_reports.editor_daily_tag_volume(spark, small_dir),
        performance_reports.daily_app_performance(spark, small_dir),
        refresh_reports.untracked_admitted_apps(spark, small_dir),
    ]
    for df in frames:
        plan = _plan(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan


def test_ingested_tables_feed_the_refresh_with_partition_pruning(spark, small_dir, scratch):
    from tagscope.plans.refresh import admissions
    from tagscope.sources import ingest
    from tagscope.sources.tables import Inputs, table_path
    from tests.conftest import rows_of

    ingest.catalog_ingest(spark, table_path(small_dir, "apps"), scratch)
    ingest.tag_link_ingest(spark, table_path(small_dir, "tlink"), scratch)
    ingest.tracking_ingest(spark, table_path(small_dir, "tracking"), scratch)
    ingested = admissions(Inputs(spark, scratch), 9700, 9710)
    assert rows_of(ingested) == rows_of(admissions(Inputs(spark, small_dir), 9700, 9710))
    plan = _plan(ingested)
    partition_filters = " ".join(re.findall(r"PartitionFilters: \[([^\]]*)\]", plan))
    assert "server_day" in partition_filters and ">= 9700" in partition_filters
    tracking = Inputs(spark, scratch).tracking.filter("day >= 9701 AND day <= 9716")
    assert "(day#" in " ".join(re.findall(r"PartitionFilters: \[([^\]]*)\]", _plan(tracking)))


def test_segment_metrics_are_stored_for_every_day(spark, small_dir):
    report = refresh_reports.segment_metrics_report(spark, small_dir)
    assert report.inputFiles() and all("/segment_metrics/v-" in file for file in report.inputFiles())
    assert {r.server_day for r in report.select("server_day").distinct().collect()} == set(
        range(refresh_reports.START, refresh_reports.TODAY))


def test_overwriting_days_keeps_all_others(spark):
    from tagscope.plans.refresh import rebuild_by_day

    stored = spark.createDataFrame([(1, "old"), (2, "old"), (3, "old"), (9, "old")], "server_day int, v string")
    rebuilt = spark.createDataFrame([(1, "new"), (2, "new"), (2, "newer"), (9, "new")], "server_day int, v string")
    got = sorted(map(tuple, rebuild_by_day(stored, rebuilt, 2, 4, {9}).collect()))
    assert got == [(1, "old"), (2, "new"), (2, "newer"), (9, "new")]
