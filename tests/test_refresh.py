"""Laws of the daily refresh through the table store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagscope.plans import refresh
from tagscope.schemas import DOWNLOAD_TRENDS, EDITOR_TAG_REPORT, EDITOR_TAGS, SEGMENT_METRICS
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tests import builders as b
from tests.conftest import rows_of

START, TODAY = 9648, 9732


def _tables(store):
    return {
        "editor_tags": rows_of(store.read("editor_tags", EDITOR_TAGS)),
        "editor_tag_report": rows_of(store.read("editor_tag_report", EDITOR_TAG_REPORT)),
        "segment_metrics": rows_of(store.read("segment_metrics", SEGMENT_METRICS)),
        "download_trends": rows_of(store.read("download_trends", DOWNLOAD_TRENDS)),
    }


@pytest.fixture(scope="module")
def one_run(spark, small_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("one")))
    refresh.daily_refresh(spark, Inputs(spark, small_dir), store, TODAY, START)
    return store


def test_rerun_changes_nothing(spark, small_dir, one_run):
    before = _tables(one_run)
    refresh.daily_refresh(spark, Inputs(spark, small_dir), one_run, TODAY, START)
    assert _tables(one_run) == before


def test_resumed_runs_equal_one_run(spark, small_dir, one_run, tmp_path):
    store = TableStore(spark, str(tmp_path))
    inputs = Inputs(spark, small_dir)
    for today in (9680, 9681, 9700, TODAY):
        refresh.daily_refresh(spark, inputs, store, today, START)
    resumed = _tables(store)
    assert resumed["editor_tags"] == _tables(one_run)["editor_tags"]
    assert resumed["editor_tag_report"] == _tables(one_run)["editor_tag_report"]
    assert resumed["segment_metrics"] == _tables(one_run)["segment_metrics"]


def test_stop_after_editor_tags_is_repaired(spark, small_dir, one_run, tmp_path):
    store = TableStore(spark, str(tmp_path))
    complete = one_run.read("editor_tags", EDITOR_TAGS)
    store.stage("editor_tags", complete.filter(F.col("server_day") < 9680))
    store.commit()
    refresh.daily_refresh(spark, Inputs(spark, small_dir), store, TODAY, START)
    repaired = _tables(store)
    expected = _tables(one_run)
    assert repaired["editor_tags"] == expected["editor_tags"]
    assert repaired["editor_tag_report"] == expected["editor_tag_report"]
    assert repaired["segment_metrics"] == expected["segment_metrics"]


def test_laws_of_stored_tables(one_run):
    tags = one_run.read("editor_tags", EDITOR_TAGS)
    assert tags.count() == tags.select("package_name").distinct().count()
    checks = refresh.consistency_checks(
        tags, one_run.read("editor_tag_report", EDITOR_TAG_REPORT), one_run.read("segment_metrics", SEGMENT_METRICS)
    )
    assert {r["check_name"]: r["violations"] for r in checks.collect()} == {
        "duplicate_package": 0, "type_split": 0, "report_total": 0, "segment_split": 0}
    assert one_run.read("segment_metrics", SEGMENT_METRICS).count() == 6 * (TODAY - START)


def test_failed_checks_commit_nothing(spark, small_dir, one_run, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    refresh.daily_refresh(spark, Inputs(spark, small_dir), store, 9700, START)
    before = _tables(store)

    def broken(tags, report, metrics):
        return spark.createDataFrame([("type_split", 3)], "check_name STRING, violations BIGINT")

    monkeypatch.setattr(refresh, "consistency_checks", broken)
    with pytest.raises(refresh.ConsistencyError):
        refresh.daily_refresh(spark, Inputs(spark, small_dir), store, TODAY, START)
    assert _tables(TableStore(spark, str(tmp_path))) == before


def test_segment_rebuild_job_replaces_days_with_equal_rows(spark, one_run):
    before = _tables(one_run)["segment_metrics"]
    rebuilt = refresh.segment_metrics_report(spark, one_run, START, TODAY)
    assert rows_of(rebuilt) == before
    assert _tables(one_run)["segment_metrics"] == before


def test_daily_series_equals_one_run(spark, small_dir, one_run, tmp_path):
    store = TableStore(spark, str(tmp_path))
    refresh.daily_refresh_series(spark, Inputs(spark, small_dir), store, TODAY - 3, TODAY, START)
    series, expected = _tables(store), _tables(one_run)
    for name in ("editor_tags", "editor_tag_report", "segment_metrics"):
        assert series[name] == expected[name]
    assert store._latest()[0] == 4  # every run stored its tables


@pytest.mark.parametrize("check", ["duplicate_package", "type_split", "report_total", "segment_split"])
def test_each_check_finds_its_violation(one_run, check):
    tags = one_run.read("editor_tags", EDITOR_TAGS)
    report = one_run.read("editor_tag_report", EDITOR_TAG_REPORT)
    metrics = one_run.read("segment_metrics", SEGMENT_METRICS)
    day = report.agg(F.min("server_day")).first()[0]
    first = tags.filter(F.col("server_day") == day).limit(1)
    hit = F.col("server_day") == day
    expected = {"duplicate_package": 0, "type_split": 0, "report_total": 0, "segment_split": 0, check: 1}
    if check == "duplicate_package":  # the day then has one row too many as well
        tags, expected["report_total"] = tags.unionByName(first), 1
    elif check == "type_split":
        one = report.filter(hit).agg(F.min("tagged_by")).first()[0]
        wrong = F.when(hit & (F.col("tagged_by") == one), F.col("apps_tagged") + 1).otherwise(F.col("apps_tagged"))
        report = report.withColumn("apps_tagged", wrong)
    elif check == "report_total":
        report = report.filter(~hit)
    else:
        wrong = F.when(hit & (F.col("tag_segment") == "PIE"), F.col("tag_count") + 1).otherwise(F.col("tag_count"))
        metrics = metrics.withColumn("tag_count", wrong)
    found = refresh.consistency_checks(tags, report, metrics)
    assert {r["check_name"]: r["violations"] for r in found.collect()} == expected


def test_a_resumed_run_brings_no_table_to_the_driver(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.stage("editor_tags", b.tags(spark, [dict(package_name="a", server_day=9690)]))
    store.commit()
    catalog = b.apps(spark, [dict(id=1, packagename="a", status=2), dict(id=2, packagename="b")])
    inputs = Inputs(spark, tables={"apps": catalog, "editor_tag_queue": b.queue(spark, ["b"]), "tlink": b.tlink(
        spark, [(2, node, 9700, "ed") for node in range(3)]), "tracking": b.tracking(spark, [("a", 9691, 5, 0, 0, 1, 0)])})
    prepared = refresh.prepare_days(inputs, str(tmp_path / "days"), START, 9701)
    tags = refresh.refresh_editor_tags(inputs, store, START, 9701, prepared=prepared).tags
    assert {r.package_name: (r.in_playstore, r.pie, r.impression_7d) for r in tags.collect()} == {"a": (0, 0, 5), "b": (1, 1, 0)}
    assert "Broadcast" not in tags._jdf.queryExecution().executedPlan().toString()
