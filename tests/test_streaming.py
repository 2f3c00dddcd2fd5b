"""Streaming jobs: multi-file arrival, late rows, and restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagscope.operators import downloads as dl
from tagscope.operators import performance, tagging
from tagscope.plans import refresh
from tagscope.plans.refresh import admissions
from tagscope.schemas import SEGMENT_METRICS
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.streaming import jobs
from tests import builders as b
from tests.conftest import rows_of


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files that arrive in the given order; back-dated rows land in later files."""
    staged = df.withColumn("_part", (F.abs(F.hash(*order)) % parts).cast("int"))
    for p in range(parts):
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/file-{p:02d}")
    return [f"{folder}/file-{p:02d}" for p in range(parts)]


def _arrive(spark, files, landing, upto):
    """Copy the first ``upto`` files into the landing folder the stream watches."""
    for i, path in enumerate(files[:upto]):
        target = f"{landing}/{i:02d}.parquet"
        if not os.path.exists(target):
            data = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.makedirs(landing, exist_ok=True)
            with open(os.path.join(path, data), "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def test_tag_counts_survive_restart(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    files = _split(inputs.tlink, f"{scratch}/parts", 4, ["target_id", "node_id"])
    landing = f"{scratch}/landing"
    store = TableStore(spark, f"{scratch}/tables")
    checkpoint = f"{scratch}/checkpoint"
    _arrive(spark, files, landing, 2)
    jobs.stream_human_tag_counts(spark, landing, store, checkpoint, files_per_trigger=1)
    _arrive(spark, files, landing, 4)
    restarted = TableStore(spark, f"{scratch}/tables")
    got = jobs.stream_human_tag_counts(spark, landing, restarted, checkpoint, files_per_trigger=1)
    assert rows_of(got) == rows_of(tagging.human_tag_counts(inputs.tlink))


def test_admission_and_report_follow_late_links(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    files = _split(inputs.tlink, f"{scratch}/parts", 3, ["node_id"])
    landing = f"{scratch}/landing"
    _arrive(spark, files, landing, 3)
    store = TableStore(spark, f"{scratch}/tables")
    tags = jobs.stream_tag_admission(spark, landing, inputs.apps, store, f"{scratch}/cp", 9648, 9732,
                                     files_per_trigger=1)
    expected = admissions(inputs, 9648, 9732)
    assert rows_of(tags) == rows_of(expected)
    report = store.read("editor_tag_report", jobs.EDITOR_TAG_REPORT)
    assert rows_of(report) == rows_of(tagging.editor_tag_report(expected))


def test_funnel_and_milestones_streams(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    tfiles = _split(inputs.tracking, f"{scratch}/tparts", 3, ["app", "day"])
    _arrive(spark, tfiles, f"{scratch}/tracking", 3)
    funnel = jobs.stream_app_day_funnel(spark, f"{scratch}/tracking", TableStore(spark, f"{scratch}/t1"),
                                        f"{scratch}/cp1", files_per_trigger=1)
    assert rows_of(funnel) == rows_of(performance.app_day_funnel(inputs.tracking))
    cfiles = _split(inputs.app_crawls, f"{scratch}/cparts", 3, ["packagename"])
    _arrive(spark, cfiles, f"{scratch}/crawls", 3)
    trends = jobs.stream_download_milestones(spark, f"{scratch}/crawls", TableStore(spark, f"{scratch}/t2"),
                                             f"{scratch}/cp2", files_per_trigger=1)
    assert rows_of(trends) == rows_of(dl.download_milestones(dl.crawl_snapshots(inputs.app_crawls)))


def _tracking_files(spark, folder, parts):
    for number, rows in enumerate(parts):
        b.tracking(spark, rows).coalesce(1).write.parquet(f"{folder}/parts/{number}")
    return [f"{folder}/parts/{number}" for number in range(len(parts))]


def test_a_replayed_batch_counts_once(spark, scratch, monkeypatch):
    """The job stops after its results are committed, but before Spark notes the batch as done."""
    files = _tracking_files(spark, scratch, [[("a", 9650, 1, 0, 0, 2, 0), ("a", 9650, 1, None, 0, 2, 0)], [("a", 9650, 5, 0, 0, 0, 0)]])
    _arrive(spark, files, f"{scratch}/landing", 1)
    store, commit = TableStore(spark, f"{scratch}/tables"), TableStore.commit

    def stopped(self):
        commit(self)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", stopped)
        with pytest.raises(Exception):
            jobs.stream_app_day_funnel(spark, f"{scratch}/landing", store, f"{scratch}/cp")
    assert [r.impression for r in TableStore(spark, f"{scratch}/tables").read_days("app_day_funnel", jobs.APP_DAY_FUNNEL).collect()] == [2]
    _arrive(spark, files, f"{scratch}/landing", 2)
    again = jobs.stream_app_day_funnel(spark, f"{scratch}/landing", TableStore(spark, f"{scratch}/tables"), f"{scratch}/cp")
    assert [tuple(r) for r in again.collect()] == [("a", 9650, 3, 7, 0, 0, 4, 0)]


def test_seven_day_sums_survive_a_restart(spark, scratch):
    parts = [[("a", 9651, 1, 2, 3, 4, 5), ("a", 9658, 9, 9, 9, 9, 9)], [("a", 9657, 1, None, 0, -1, 0), ("b", 9661, 1, 1, 1, 1, 1)]]
    files, cohorts = _tracking_files(spark, scratch, parts), b.tags(spark, [
        dict(package_name="a", server_day=9650), dict(package_name="b", server_day=9660), dict(package_name="c", server_day=9650)])
    for arrived in (1, 2):
        _arrive(spark, files, f"{scratch}/landing", arrived)
        got = jobs.stream_seven_day_performance(spark, f"{scratch}/landing", cohorts, TableStore(spark, f"{scratch}/tables"),
                                                f"{scratch}/cp", 9655)
    expected = performance.seven_day_performance(cohorts, b.tracking(spark, parts[0] + parts[1]), None, 9655)
    assert rows_of(got) == rows_of(expected) == [(9650, "a", 2, 2, 3, 3, 5), (9650, "c", 0, 0, 0, 0, 0)]


def test_streams_keep_no_state_of_their_own(spark, scratch):
    _arrive(spark, _tracking_files(spark, scratch, [[("a", 9650, 1, 0, 0, 2, 0)]]), f"{scratch}/landing", 1)
    jobs.stream_app_day_funnel(spark, f"{scratch}/landing", TableStore(spark, f"{scratch}/tables"), f"{scratch}/cp")
    assert os.path.exists(f"{scratch}/cp/commits") and not os.path.exists(f"{scratch}/cp/state")


def test_live_tables_equal_a_nightly_run_over_all_rows(spark, scratch):
    """Late links move one admission to an earlier day and admit another app; late traffic reaches measured cohorts."""
    links = [(1, tag, 9655, "ed_a") for tag in (1, 2, 3)] + [(2, tag, 9656, "ed_a") for tag in (1, 2, 3)] + [(3, 1, 9657, "ed_a")]
    late = [[(1, tag, 9651, "ed_b") for tag in (1, 2)], [(1, 3, 9651, "ed_b"), (3, 2, 9657, "ed_c"), (3, 3, 9657, "ALGO")]]  # the bare handle ALGO is a person
    usage = [("p1", 9652, 1, 0, 0, 1, 0), ("p1", 9660, 10, 0, 0, 10, 0), ("p2", 9657, 2, 0, 0, 2, 0)]
    later = [[("p3", 9658, 5, 0, 0, 5, 0)], [("p2", 9658, 7, 0, 0, 7, 0), ("p1", 9658, 1, 0, 0, 1, 0)]]
    tables = {"apps": b.apps(spark, [dict(id=k, packagename=f"p{k}") for k in (1, 2, 3)]), "editor_tag_queue": b.queue(spark, ["p3"])}
    inputs = lambda links, usage: Inputs(spark, tables=tables | {"tlink": b.tlink(spark, links), "tracking": b.tracking(spark, usage)})
    refresh.daily_refresh(spark, inputs(links, usage), TableStore(spark, f"{scratch}/live"), 9660, 9650)
    for number in (0, 1):
        b.tlink(spark, late[number]).coalesce(1).write.parquet(f"{scratch}/links/{number}")
        _arrive(spark, [f"{scratch}/links/{k}" for k in (0, 1)], f"{scratch}/new-links", number + 1)
    for upto in (1, 2):  # the second start resumes from the checkpoint; usage lags behind
        _arrive(spark, [f"{scratch}/usage/parts/{k}" for k in (0, 1)] if upto > 1 else _tracking_files(spark, f"{scratch}/usage", later),
                f"{scratch}/new-usage", upto)
        store = TableStore(spark, f"{scratch}/live")
        live = jobs.keep_tables_live(inputs(links, usage), f"{scratch}/new-links", f"{scratch}/new-usage", store, f"{scratch}/cp",
                                     9650, 9680, files_per_trigger=1)
    whole = TableStore(spark, f"{scratch}/nightly")
    nightly = refresh.daily_refresh(spark, inputs(links + late[0] + late[1], usage + later[0] + later[1]), whole, 9680, 9650)
    assert rows_of(live) == rows_of(nightly)
    assert {r.package_name: r.server_day for r in live.collect()} == {"p1": 9651, "p2": 9656, "p3": 9657}
    for name, schema in (("editor_tag_report", jobs.EDITOR_TAG_REPORT), ("segment_metrics", SEGMENT_METRICS)):
        assert rows_of(store.read(name, schema)) == rows_of(whole.read(name, schema))
