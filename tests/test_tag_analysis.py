"""Tag relations, lift, history and review audits on hand-worked rows, and their laws on the test tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagscope.operators import audits, history, lift, tag_relations
from tagscope.plans import performance_reports, tag_analysis, tag_reports
from tagscope.schemas import EDITOR_TAG_QA
from tests.builders import apps, crawls, tags, tlink, tracking


def _pairs(spark, sets):
    return spark.createDataFrame([(app, tag) for app, found in sets.items() for tag in found], "target_id long, node_id long")


def test_every_pair_of_tags_is_counted(spark, monkeypatch):
    monkeypatch.setattr(tag_relations, "BLOCK_TAGS", 4)  # the third app is dealt over ten tasks
    dice = random.Random(2)
    sets = {1: {1, 2}, 2: {2}, 3: set(range(40))} | {k: set(dice.sample(range(30), 5)) for k in range(4, 20)}
    got = {(r.tag_a, r.tag_b): (r.apps_both, r.apps_a, r.apps_b, r.similarity) for r in tag_relations.related_tags(_pairs(spark, sets)).collect()}
    both = Counter(pair for found in sets.values() for pair in combinations(sorted(found), 2))
    one = Counter(tag for found in sets.values() for tag in found)
    assert got == {(a, b): (n, one[a], one[b], n / (one[a] + one[b] - n)) for (a, b), n in both.items()}


@pytest.mark.parametrize("block", [512, 16])
def test_similar_apps_come_close_to_the_exact_answer(spark, monkeypatch, block):
    monkeypatch.setattr(tag_relations, "BLOCK_APPS", block)
    dice = random.Random(5)
    sets = {k: {0, *dice.sample(range(10 * (k % 12), 10 * (k % 12) + 14), 6)} for k in range(240)}  # tag 0 is on every app
    sets |= {300: {999}, 301: set(range(60)), 302: set(range(60))}
    found = tag_relations.similar_apps(_pairs(spark, sets), 3).collect()
    similarity = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    exact = sum(sum(sorted((similarity(a, b) for b in sets if b != a), reverse=True)[:3]) for a in sets)
    assert sum(r.similarity for r in found) >= (0.9999 if block == 512 else 0.9) * exact
    assert all(r.target_id != r.similar_id and r.shared_tags == len(sets[r.target_id] & sets[r.similar_id])
               and r.similarity == pytest.approx(similarity(r.target_id, r.similar_id)) for r in found)
    ranks = Counter((r.target_id, r["rank"]) for r in found)
    assert set(ranks) == {(k, rank) for k in sets if k != 300 for rank in (1, 2, 3)} and set(ranks.values()) == {1}
    assert {r.similar_id for r in found if r.target_id == 301 and r["rank"] == 1} == {302}


def test_more_apps_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tag_relations, "LISTED_APPS", 100)
    dice = random.Random(8)
    sets = {k: set(dice.sample(range(40), 5)) for k in range(240)}  # 1,200 rows of app and tag
    found = tag_relations.similar_apps(_pairs(spark, sets), 3).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 8
    assert all(r.similarity == pytest.approx(len(sets[r.target_id] & sets[r.similar_id]) / len(sets[r.target_id] | sets[r.similar_id])) for r in found)
    assert Counter((r.target_id, r["rank"]) for r in found) == Counter((k, rank) for k in sets for rank in (1, 2, 3))


def test_taggers_are_judged_by_the_editors(spark):
    links = tlink(spark, [
        (1, 10, 9650, "ed_a"), (1, 10, 9660, "ed_b"), (1, 11, 9650, "ed_a"), (1, 12, 9650, "ALGO"),  # editors: 10, 11, 12
        (1, 10, 9650, "ALGO_v2"), (1, 10, 9651, "ALGO_v2"), (1, 13, 9650, "ALGO_v2"),
        (2, 10, 9650, "ALGO_v2"),  # no editor tagged this app
        (2, 10, 9650, "algo_x"), (3, 10, 9650, None), (3, 11, 9650, "ed_a")])
    got = {r.updated_by: tuple(r)[1:] for r in tag_relations.auto_tagger_accuracy(links).collect()}
    assert got == {"ALGO_v2": (3, 2, 1, 3, 0.5, pytest.approx(1 / 3)), "algo_x": (1, 0, 0, 0, None, None)}


def test_history_joins_equal_states_into_periods(spark):
    rows = [(1, "a", "500+", 1), (3, "a", "500+", 1), (4, "a", "1,000+", 1), (6, "a", "500+", 1), (6, "a", "500+", 1),
            (2, "b", None, None), (5, "b", None, None), (7, "b", None, 2)]
    found = history.catalog_history(crawls(spark, rows))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 3, 1, 500, 2), ("a", 4, 5, 1, 1000, 1), ("a", 6, None, 1, 500, 1), ("b", 2, 6, None, None, 2), ("b", 7, None, 2, None, 1)]
    assert sorted(map(tuple, history.state_on(found, 5).collect())) == [("a", 1, 1000), ("b", None, None)]
    assert history.state_on(found, 1).count() == 1


def test_the_latest_crawl_of_a_day_counts(spark):
    table = crawls(spark, [(1, "a", "500+", 1), (1, "a", "1,000+", 0), (1, "a", "1,000+", None)])
    later = crawls(spark, [(1, "a", "10+", 2)]).withColumn("crawled_at", F.expr("crawled_at + interval 1 hour"))
    assert [(r.downloads, r.status) for r in history.catalog_history(table).collect()] == [(1000, 0)]
    assert [(r.downloads, r.status) for r in history.catalog_history(table.union(later)).collect()] == [(10, 2)]


def test_lift_compares_the_weeks_around_an_admission(spark):
    admitted = tags(spark, [dict(package_name="a", server_day=9660), dict(package_name="b", server_day=9660),
                            dict(package_name="c", server_day=9690)]).select("package_name", "server_day")
    catalog = spark.createDataFrame([(p,) for p in ("a", "b", "c", "x", "y")], "package_name string")
    usage = tracking(spark, [
        ("a", 9652, 100, 0, 0, 100, 0), ("a", 9653, 1, 0, 0, 2, 0), ("a", 9660, 100, 0, 0, 100, 0), ("a", 9667, 4, 0, 0, 3, 0),
        ("a", 9668, 100, 0, 0, 100, 0), ("x", 9659, 10, 0, 0, None, 0), ("x", 9661, 20, 0, 0, 5, 0), ("x", 9661, 20, 0, 0, 5, 0),
        ("c", 9661, 100, 0, 0, 100, 0), ("z", 9661, 100, 0, 0, 100, 0)])
    got = {(r.server_day, r.app_group): tuple(r)[2:] for r in lift.tagging_lift(admitted, catalog, usage, 9655, 9689).collect()}
    assert got == {(9660, "admitted"): (2, 1, 4, 2, 3, 1.5), (9660, "control"): (2, 10, 40, 0, 10, None)}


def test_lift_agrees_with_the_seven_day_sums(spark, small_dir):
    after = {r.server_day: (r.impression_after, r.install_after)
             for r in tag_analysis.tagging_lift(spark, small_dir).filter("app_group = 'admitted'").collect()}
    sums = performance_reports.seven_day_performance(spark, small_dir).filter("server_day >= 9655").groupBy("server_day").agg(
        F.sum("impression"), F.sum("install")).collect()
    assert after == {r[0]: (r[1], r[2]) for r in sums}


def test_tags_of_admission_days_add_up(spark, small_dir):
    carried = tag_analysis.tag_install_performance(spark, small_dir).agg(F.sum("apps")).first()[0]
    admitted = tag_reports.editor_tags_admission(spark, small_dir).filter("server_day <= 9723")
    assert carried == admitted.agg(F.sum("number_of_tags")).first()[0]


def test_reviews_meet_admissions_once(spark):
    admitted = tags(spark, [dict(package_name=p, server_day=d, tagged_by=e) for p, d, e in
                            [("a", 9650, "ed_a"), ("b", 9650, "ed_a"), ("c", 9650, "ed_b")]])
    # Reviews made up for this test.
    rows = [("a", "ed_a", "pass"), ("a", "ed_a", "PASS "), ("a", "ed_b", "fail"), ("b", None, None), ("a", "ed_a", "pass"),
            (" a", "ed_a", "pass"), (None, "ed_a", "pass"), ("other", "ed_a", "redo")]
    qa = spark.createDataFrame([("s", p, by, "rev", verdict, None, None) for p, by, verdict in rows], EDITOR_TAG_QA)
    got = {r.tagged_by: tuple(r)[2:] for r in audits.editor_qa_agreement(admitted, qa).collect()}
    assert got == {"ed_a": (2, 2, 5, 3, 3, 1, 0, 1, 0.75), "ed_b": (1, 0, 0, 0, 0, 0, 0, 0, None)}


def test_names_are_repaired_only_if_one_package_fits(spark):
    catalog = apps(spark, [dict(id=k, packagename=p) for k, p in enumerate(["com.a", "com.b", "COM.B", "com.é"])])
    names = spark.createDataFrame([(n,) for n in ["COM.A", " com.a ", "com.a", "Com.B", "com.É", "  ", None, "COM.A"]], "app string")
    got = {r.name: tuple(r)[2:] for r in audits.unmatched_names({"tracking": names}, catalog).collect()}
    assert got == {"COM.A": (2, 1, "com.a"), " com.a ": (1, 1, "com.a"), "Com.B": (1, 2, None), "com.É": (1, 0, None)}
