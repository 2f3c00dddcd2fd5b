"""Queries with no SQL statement, checked against brute force, exact versions or their laws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tagscope.operators import audits, cohorts
from tagscope.plans import download_reports, refresh_reports, tag_reports
from tagscope.plans.refresh import admissions
from tagscope.schemas import EDITOR_TAGS
from tagscope.sources.tables import Inputs
from tests import builders as b


def test_approx_volume_within_five_percent_of_exact(spark, small_dir):
    tlink = Inputs(spark, small_dir).tlink
    exact = {(r[0], r[1]): (r[2], r[3]) for r in audits.editor_daily_tag_volume(tlink).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in audits.approx_editor_tag_volume(tlink).collect()}
    assert set(exact) == set(approx)
    for key, (links, apps) in exact.items():
        est_links, est_apps = approx[key]
        assert est_links >= 1 and est_apps >= 1
        assert abs(est_links - links) <= 0.05 * links and abs(est_apps - apps) <= 0.05 * apps


def test_approx_volume_on_a_large_group(spark):
    # Made-up links: one editor, one day, 20,000 distinct (app, tag) pairs over 4,000 apps.
    rows = [(t, n, 9700, "ed_big") for t in range(4000) for n in range(5)]
    est = audits.approx_editor_tag_volume(b.tlink(spark, rows)).collect()[0]
    assert abs(est["links"] - 20000) <= 1000 and abs(est["apps"] - 4000) <= 200


def test_install_quantiles_sit_near_the_exact_positions(spark):
    values = {9700: [5, 1, 9, 3, 3, 7, 100, 0, 2, 8], 9701: [4], 9702: list(range(250))}
    tags = b.tags(spark, [dict(server_day=d, package_name=f"p{d}-{i}", install_7d=v)
                          for d, vs in values.items() for i, v in enumerate(vs)])
    got = {r["server_day"]: r for r in cohorts.approx_cohort_install_quantiles(tags, 9732).collect()}
    for day, vs in values.items():
        ordered = sorted(vs)
        n = len(ordered)
        assert got[day]["apps"] == n
        for q, col in ((0.5, "install_p50"), (0.9, "install_p90")):
            exact_pos = math.ceil(q * n)
            value = got[day][col]
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= math.ceil(0.01 * n)


def test_full_history_rebuild_agrees_with_the_window_run(spark, small_dir):
    rebuilt = refresh_reports.full_history_rebuild(spark, small_dir)
    window = refresh_reports.daily_refresh(spark, small_dir)
    inputs = Inputs(spark, small_dir)
    first = inputs.tlink.agg(F.min("update_date")).first()[0].date()
    early = admissions(inputs, (first - dt.date(2000, 1, 1)).days, 9648).select("package_name")
    a = rebuilt.join(early, "package_name", "left_anti")
    w = window.join(early, "package_name", "left_anti")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, w.collect()))
    assert rebuilt.count() == rebuilt.select("package_name").distinct().count()
    assert rebuilt.count() >= window.count()


def test_publication_dates_come_from_the_catalog(spark):
    from tagscope.operators import enrichment

    tags = b.tags(spark, [dict(server_day=1, package_name="a", publication_date=None),
                          dict(server_day=1, package_name="b", publication_date=dt.date(2020, 1, 1)),
                          dict(server_day=1, package_name="c", publication_date=dt.date(2021, 1, 1))])
    apps = b.apps(spark, [dict(id=1, packagename="a", publication_date=dt.date(2026, 5, 20)),
                          dict(id=2, packagename="b", publication_date=None)])
    got = {r["package_name"]: r["publication_date"] for r in enrichment.publication_dates(tags, apps).collect()}
    assert got == {"a": dt.date(2026, 5, 20), "b": dt.date(2020, 1, 1), "c": dt.date(2021, 1, 1)}


def test_hot_flags_brute_force(spark, small_dir):
    from tagscope.functions import download_lower_bound  # parse with the same rule, then brute force in Python

    out = {r["package_name"]: r for r in download_reports.hot_app_flags(spark, small_dir).collect()}
    inputs = Inputs(spark, small_dir)
    admitted = {r["package_name"]: r["server_day"] for r in admissions(inputs, 9648, 9732).collect()}
    assert {name: r["server_day"] for name, r in out.items()} == admitted
    milestones = (500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000, 10000000)
    first = {}
    for day, name, value in inputs.app_crawls.filter(F.col("status").isNotNull() & (F.col("status") != 2)).select(
            "crawl_day", "packagename", download_lower_bound("downloadcounttext")).collect():
        if value in milestones:
            first[name, value] = min(day, first.get((name, value), day))
    hot = {name for (name, _), day in first.items() if 9725 <= day <= 9731}
    assert {name for name, r in out.items() if r["hot"] == 1} == hot & set(admitted)


def test_editor_tags_schema_of_refresh(spark, small_dir):
    schema = tag_reports.editor_tags_admission(spark, small_dir).schema
    assert [(f.name, f.dataType) for f in schema] == [(f.name, f.dataType) for f in EDITOR_TAGS]
