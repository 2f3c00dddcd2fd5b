"""Seven-day funnel: window edges, zero fill, merge and pending days."""

from __future__ import annotations

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.operators import performance
from tests import builders as b

D = 9700


def test_window_excludes_tag_day_and_day_eight(spark):
    tags = b.tags(spark, [dict(server_day=D, package_name="p"), dict(server_day=D, package_name="quiet")])
    tracking = b.tracking(spark, [
        ("p", D, 1, None, None, None, None), ("p", D + 1, 10, None, None, 2, None),
        ("p", D + 7, 100, 1, None, -1, None), ("p", D + 8, 1000, None, None, None, None),
        ("P", D + 2, 5, None, None, None, None), ("quiet", D + 3, None, None, None, None, None),
    ])
    sums = {r["package_name"]: r for r in performance.seven_day_performance(tags, tracking, D, D).collect()}
    assert sums["p"]["impression"] == 110 and sums["p"]["install"] == 1 and sums["p"]["detail"] == 1
    assert [sums["quiet"][c] for c in ("impression", "detail", "market", "install", "uninstall")] == [0] * 5
    daily = performance.daily_app_performance(tags, tracking).collect()
    assert sorted((r["package_name"], r["day"], r["impression"]) for r in daily) == [
        ("p", D + 1, 10), ("p", D + 7, 100), ("quiet", D + 3, None)]


def test_merge_overwrites_matches_and_never_inserts(spark):
    tags = b.tags(spark, [dict(server_day=D, package_name="a", impression_7d=5), dict(server_day=D, package_name="b")])
    sums = spark.createDataFrame(
        [(D, "a", 1, 2, 3, 4, 5), (D, "zzz", 9, 9, 9, 9, 9), (D + 1, "b", 7, 7, 7, 7, 7)],
        "server_day INT, package_name STRING, impression BIGINT, detail BIGINT, market BIGINT, install BIGINT, uninstall BIGINT",
    )
    merged = performance.merge_performance(tags, sums)
    got = {r["package_name"]: (r["impression_7d"], r["uninstall_7d"]) for r in merged.collect()}
    assert got == {"a": (1, 5), "b": (0, 0)}
    twice = performance.merge_performance(merged, sums).collect()
    assert sorted(tuple(r) for r in twice) == sorted(tuple(r) for r in merged.collect())


def test_pending_days_example(spark):
    cfg = TagConfig()
    tags = b.tags(spark, [dict(server_day=5284, package_name="a"), dict(server_day=5285, package_name="b", impression_7d=9),
                          dict(server_day=5286, package_name="c"), dict(server_day=5287, package_name="d", impression_7d=4)])
    got = [r[0] for r in performance.pending_days(spark, tags, 5297, cfg).collect()]
    assert got == [5286, 5287, 5288]


def test_pending_days_empty_when_nothing_is_zero(spark):
    tags = b.tags(spark, [dict(server_day=9700, package_name="a", impression_7d=3)])
    assert performance.pending_days(spark, tags, 9732, DEFAULT_CONFIG).collect() == []


def test_untracked_apps(spark):
    tags = b.tags(spark, [dict(server_day=D, package_name="seen"), dict(server_day=D, package_name="zeros"),
                          dict(server_day=D, package_name="late"), dict(server_day=D + 20, package_name="young")])
    tracking = b.tracking(spark, [("seen", D + 1, 1, 1, 1, 1, 1), ("zeros", D + 7, 0, None, None, None, None),
                                  ("late", D + 8, 5, None, None, None, None)])
    got = sorted(r["package_name"] for r in performance.untracked_cohort_apps(tags, tracking, D, D + 10).collect())
    assert got == ["late"]
