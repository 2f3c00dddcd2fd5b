"""Milestone trends: equality matching, set-once stamps, and replay equivalence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagscope.operators import downloads as dl
from tests import builders as b
from tests.conftest import rows_of

LADDER = ["100 - 500", "500 - 1,000", "1,000 - 5,000", "5,000 - 10,000", "10,000 - 50,000",
          "50,000 - 100,000", "100,000 - 500,000", "500,000 - 1,000,000", "1,000,000 - 5,000,000",
          "5,000,000 - 10,000,000", "10,000,000+", "50,000,000 - 100,000,000", "n/a", None]


def test_first_day_per_milestone(spark):
    crawls = b.crawls(spark, [(1, "p", "500 - 1,000", 1), (2, "p", "500 - 1,000", 1), (3, "p", "5,000 - 10,000", 1),
                              (1, "small", "100 - 500", 1), (1, "huge", "50,000,000+", 1),
                              (1, "gone", "500 - 1,000", 2), (1, "unknown", "500", None)])
    trends = {r["package_name"]: r for r in dl.download_milestones(dl.crawl_snapshots(crawls)).collect()}
    assert set(trends) == {"p", "small", "huge"}
    assert (trends["p"]["m_500"], trends["p"]["m_1000"], trends["p"]["m_5000"]) == (1, 0, 3)
    assert all(trends["huge"][f"m_{m}"] == 0 for m in dl.DEFAULT_CONFIG.milestones)


def test_stamps_never_move_and_rerun_is_noop(spark):
    prior = spark.createDataFrame([("p", 7) + (0,) * 9, (None,) + (0,) * 10], dl.DOWNLOAD_TRENDS)
    snap = spark.createDataFrame([(9, "p", 500), (9, "new", 1000)], "server_day INT, package_name STRING, downloads BIGINT")
    once = dl.apply_snapshots(prior, snap)
    got = {r["package_name"]: r for r in once.collect()}
    assert got["p"]["m_500"] == 7 and got["new"]["m_1000"] == 9 and None in got
    assert rows_of(dl.apply_snapshots(once, snap)) == rows_of(once)


def test_register_and_prune(spark):
    prior = spark.createDataFrame([("a",) + (3,) * 10, (None,) + (0,) * 10], dl.DOWNLOAD_TRENDS)
    snap = spark.createDataFrame([(9, "a", 500), (9, "b", 10), (9, "b", 10)], "server_day INT, package_name STRING, downloads BIGINT")
    registered = {r["package_name"]: r["m_500"] for r in dl.register_apps(prior, snap).collect()}
    assert registered == {"a": 3, None: 0, "b": 0}
    apps = b.apps(spark, [dict(id=1, packagename="a", status=2)])
    assert sorted(str(r[0]) for r in dl.prune_delisted(prior, apps).collect()) == ["None"]


def test_all_at_once_equals_day_by_day_replay(spark):
    rng = random.Random(7)
    rows = [(day, f"p{p}", rng.choice(LADDER), rng.choice([1, 1, 1, 2, None, 3]))
            for day in range(1, 9) for p in range(12) for _ in range(rng.choice([0, 1, 2]))]
    snapshots = dl.crawl_snapshots(b.crawls(spark, rows))
    at_once = dl.apply_snapshots(dl.empty_trends(spark), snapshots)
    trends = dl.empty_trends(spark)
    for day in sorted({r[0] for r in rows}):
        today = snapshots.filter(F.col("server_day") == day)
        trends = dl.register_apps(trends, today)
        for m in dl.DEFAULT_CONFIG.milestones:
            hit = today.filter(F.col("downloads") == m).select("package_name").distinct().withColumn("_hit", F.lit(day))
            col = f"m_{m}"
            trends = trends.join(hit, "package_name", "left").withColumn(
                col, F.when(F.col("_hit").isNotNull() & (F.col(col) == 0), F.col("_hit")).otherwise(F.col(col))
            ).drop("_hit")
        trends = spark.createDataFrame(trends.collect(), dl.DOWNLOAD_TRENDS)
    assert rows_of(at_once) == rows_of(trends.select(*dl.DOWNLOAD_TRENDS.fieldNames()))
    assert rows_of(at_once) == rows_of(dl.download_milestones(snapshots))


def test_milestone_day_counts(spark):
    trends = spark.createDataFrame([("a", 5, 0) + (0,) * 8, ("b", 5, 6) + (0,) * 8], dl.DOWNLOAD_TRENDS)
    got = sorted(tuple(r) for r in dl.milestone_day_counts(trends).collect())
    assert got == [(500, 5, 2), (1000, 6, 1)]
