"""Jobs on stored tables: measured days, late deliveries, enrichment, corrected links and the weekly report."""

from __future__ import annotations

import datetime as dt

import pytest

from tagscope.operators import downloads, segments
from tagscope.plans import refresh, stored_jobs
from tagscope.schemas import EDITOR_TAG_REPORT, EDITOR_TAGS, MEASURED_DAYS, SEGMENT_METRICS
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tests import builders as b
from tests.conftest import rows_of

START, TODAY = 9650, 9675


def _links(spark, shift=0):
    """Three tags for each of four apps; app 1 qualifies at once, and app 4 only if its links are not shifted."""
    rows = [(app, tag, day + shift, "ed_a") for app, day in ((1, 9650), (2, 9652), (3, 9655)) for tag in (1, 2, 3)]
    return b.tlink(spark, rows + [(4, 1, 9656, "ed_b"), (4, 2, 9656, "ed_b"), (4, 3, 9656 + shift, "ed_b")])


def _inputs(spark, usage, links=None):
    return Inputs(spark, tables={
        "apps": b.apps(spark, [dict(id=k, packagename=f"p{k}") for k in range(1, 6)]), "tlink": links or _links(spark),
        "tracking": b.tracking(spark, usage), "editor_tag_queue": b.queue(spark, ["p2"])})


USAGE = [("p1", 9651, 5, 0, 0, 1, 0), ("p3", 9656, 7, 0, 0, 2, 0), ("p3", 9660, 7, 0, 0, 2, 0), ("p4", 9657, 3, 0, 0, 3, 0)]


def test_a_silent_cohort_is_measured_once(spark, scratch):
    store, inputs = TableStore(spark, scratch), _inputs(spark, USAGE)
    refresh.daily_refresh(spark, inputs, store, TODAY, START)
    record = {r.server_day: (r.first_measured, r.last_measured, r.apps, r.impression_7d) for r in store.read("measured_days", MEASURED_DAYS).collect()}
    assert record == {9650: (TODAY, TODAY, 1, 5), 9652: (TODAY, TODAY, 1, 0), 9655: (TODAY, TODAY, 1, 14), 9656: (TODAY, TODAY, 1, 3)}
    again = refresh.refresh_editor_tags(inputs, store, START, TODAY + 5)
    assert min(again.measured) > 9656  # the cohort of 9652 had no traffic, and its days are not read again
    assert 9652 in refresh.refresh_editor_tags(inputs, store, START, TODAY, arrived=[9659]).measured


def test_late_tracking_is_caught_up(spark, scratch):
    store, inputs = TableStore(spark, f"{scratch}/a"), _inputs(spark, [])
    refresh.daily_refresh(spark, inputs, store, TODAY, START, delivery=b.tracking(spark, [USAGE[0], USAGE[1], USAGE[3]]))
    late = refresh.daily_refresh(spark, inputs, store, TODAY + 1, START, delivery=b.tracking(spark, [USAGE[2]]))
    once = refresh.daily_refresh(spark, _inputs(spark, USAGE), TableStore(spark, f"{scratch}/b"), TODAY + 1, START)
    assert rows_of(late) == rows_of(once)
    record = rows_of(store.read("measured_days", MEASURED_DAYS))
    assert [(r[0], r[2]) for r in record] == [(9650, TODAY), (9652, TODAY), (9655, TODAY + 1), (9656, TODAY + 1)]
    refresh.daily_refresh(spark, inputs, store, TODAY + 1, START)
    assert rows_of(store.read("measured_days", MEASURED_DAYS)) == record


def test_corrected_links_restate_every_table(spark, scratch):
    wrong, right = (TableStore(spark, f"{scratch}/{name}") for name in ("wrong", "right"))
    refresh.daily_refresh(spark, _inputs(spark, USAGE, _links(spark, shift=1)), wrong, TODAY, START)
    inputs = _inputs(spark, USAGE)
    changes = stored_jobs.correct_tag_links(spark, inputs, wrong, inputs.tlink, TODAY, START)
    assert {r.package_name: (r.old_day, r.new_day, r.old_tags, r.new_tags) for r in changes.collect()} == {
        "p1": (9651, 9650, 3, 3), "p2": (9653, 9652, 3, 3), "p3": (9656, 9655, 3, 3), "p4": (None, 9656, None, 3)}
    refresh.daily_refresh(spark, inputs, right, TODAY, START)
    for name, schema in (("editor_tags", EDITOR_TAGS), ("editor_tag_report", EDITOR_TAG_REPORT), ("segment_metrics", SEGMENT_METRICS),
                         ("measured_days", MEASURED_DAYS)):
        assert rows_of(wrong.read(name, schema)) == rows_of(right.read(name, schema)), name
    assert stored_jobs.correct_tag_links(spark, inputs, wrong, inputs.tlink, TODAY, START).count() == 0


def test_stored_tags_are_filled_once(spark, scratch):
    store, inputs = TableStore(spark, scratch), _inputs(spark, [])
    kept = dt.date(2026, 1, 1)
    with store.transaction():
        store.stage("editor_tags", b.tags(spark, [
            dict(package_name="p1", server_day=9650, publication_date=None), dict(package_name="p2", server_day=9650, publication_date=kept),
            dict(package_name="gone", server_day=9651, publication_date=None, hot=1)]))
    trends = downloads.download_milestones(downloads.crawl_snapshots(b.crawls(spark, [(9670, "p1", "500+", 1), (9660, "p2", "500+", 1)])))
    first = rows_of(stored_jobs.enrich_stored_tags(spark, inputs, store, trends, TODAY, START, START + 2))
    found = {r.package_name: (r.publication_date, r.hot) for r in store.read("editor_tags", EDITOR_TAGS).collect()}
    assert found == {"p1": (dt.date(2026, 5, 1), 1), "p2": (kept, 0), "gone": (None, 0)}
    assert len(first) == 12 and first == rows_of(stored_jobs.enrich_stored_tags(spark, inputs, store, trends, TODAY, START, START + 2))


def test_weeks_run_from_monday(spark):
    tags = b.tags(spark, [dict(package_name="a", server_day=9648, impression_7d=10, install_7d=4),  # a Monday
                          dict(package_name="b", server_day=9654, impression_7d=10, install_7d=0, pie=1),
                          dict(package_name="c", server_day=9655, impression_7d=0, install_7d=2)])
    got = {(str(r.week_start), r.tag_segment): tuple(r)[2:] for r in segments.weekly_segments(spark, tags, 9648, 9656).collect()}
    assert len(got) == 12
    assert got[("2026-06-01", "Total")] == (2, 8.0, 20, 4, 0.2, None)
    assert got[("2026-06-08", "Total")] == (1, 8.0, 0, 2, None, 0.5)
    assert got[("2026-06-08", "PIE")] == (0, None, None, None, None, None)


@pytest.mark.parametrize("name", ["weekly", *stored_jobs.TABLES, *stored_jobs.REPORTS])
def test_reports_need_no_raw_table(spark, scratch, name):
    store = TableStore(spark, scratch)
    with store.transaction():
        store.stage("editor_tags", b.tags(spark, [dict(package_name="a", server_day=9650)]))
    assert stored_jobs.stored_report(spark, store, name, TODAY).columns[0] in ("server_day", "week_start")
