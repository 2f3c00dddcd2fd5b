"""Tag suggestions, the threshold study and the forecast of new apps' traffic."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagscope.operators import studies, tag_relations
from tagscope.operators.catalog import app_catalog
from tagscope.plans import performance_reports, tag_analysis
from tests import builders as b


def test_suggestions_are_scored_exactly(spark):
    dice = random.Random(9)
    sets = {k: set(dice.sample(range(6 * (k % 4), 6 * (k % 4) + 9), 4)) for k in range(60)} | {90: {777}}
    pairs = spark.createDataFrame([(app, tag) for app, found in sets.items() for tag in found], "target_id long, node_id long")
    apps = {tag: {app for app in sets if tag in sets[app]} for tag in set().union(*sets.values())}
    similarity = {frozenset(p): len(apps[p[0]] & apps[p[1]]) / len(apps[p[0]] | apps[p[1]]) for p in combinations(apps, 2)}
    found = tag_relations.suggested_tags(pairs.filter("target_id % 10 = 0"), pairs, 3, partners=6).collect()
    score = lambda app, tag: sum(similarity[frozenset((tag, t))] for t in sets[app])
    assert all(r.node_id not in sets[r.target_id] and r.score == pytest.approx(score(r.target_id, r.node_id)) for r in found)
    exact = sum(sum(sorted((score(app, tag) for tag in apps if tag not in sets[app]), reverse=True)[:3]) for app in range(0, 60, 10))
    assert sum(r.score for r in found) >= 0.9 * exact
    assert {(r.target_id, r["rank"]) for r in found} == {(app, rank) for app in range(0, 60, 10) for rank in (1, 2, 3)}


def test_suggestions_are_whole_when_the_table_of_tags_is_cut(spark, monkeypatch):
    monkeypatch.setattr(tag_relations, "TABLE_CELLS", 150)  # six strips of about five tags
    monkeypatch.setattr(tag_relations, "SUMMED_TAGS", 7)
    dice = random.Random(4)
    sets = {k: set(dice.sample(range(30), 2 + k % 9)) for k in range(80)} | {90: {777}, 91: set(range(30))}
    pairs = spark.createDataFrame([(app, tag) for app, found in sets.items() for tag in found], "target_id long, node_id long")
    apps = {tag: {app for app in sets if tag in sets[app]} for tag in set().union(*sets.values())}
    score = lambda app, tag: sum(len(apps[tag] & apps[t]) / len(apps[tag] | apps[t]) for t in sets[app])
    got = {(r.target_id, r["rank"]): r.score for r in tag_relations.suggested_tags(pairs, pairs, 4).collect()}
    best = {app: sorted((score(app, tag) for tag in apps if tag not in sets[app]), reverse=True)[:4] for app in sets}
    assert got == pytest.approx({(app, rank): x for app, found in best.items() for rank, x in enumerate(found, 1) if x > 0})


def test_thresholds_admit_on_the_first_day_with_enough_tags(spark):
    catalog = app_catalog(b.apps(spark, [dict(id=1, packagename="a"), dict(id=2, packagename="g", apptype="Game"), dict(id=3, packagename="w", apptype="WIDGET")]))
    counts = spark.createDataFrame([(1, 9650, 2), (1, 9652, 1), (1, 9655, 4), (2, 9651, 1), (3, 9650, 9)],
                                   "target_id long, server_day int, number_of_tags long")
    usage = b.tracking(spark, [("a", 9651, 10, 0, 0, 1, 0), ("a", 9656, 100, 0, 0, 5, 0), ("g", 9652, 7, 0, 0, 0, 0)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in studies.admission_threshold_study(counts, catalog, usage, 9654).collect()}
    assert got == {("APPLICATION", 1): (1, 1, 110, 6), ("APPLICATION", 2): (1, 1, 110, 6), ("APPLICATION", 3): (1, 0, 0, 0),
                   ("APPLICATION", 4): (1, 0, 0, 0), ("GAME", 1): (1, 1, 7, 0)}


def test_thresholds_in_force_give_the_known_sums(spark, small_dir):
    study = tag_analysis.admission_threshold_study(spark, small_dir).filter(
        "(app_type = 'APPLICATION' and min_tags = 3) or (app_type = 'GAME' and min_tags = 12)")
    known = performance_reports.seven_day_performance(spark, small_dir).agg(F.count("*"), F.sum("impression"), F.sum("install")).first()
    assert tuple(study.agg(F.sum("measured_apps"), F.sum("impression_7d"), F.sum("install_7d")).first()) == tuple(known)


def test_forecast_carries_on_the_daily_mean(spark):
    tags = b.tags(spark, [dict(package_name=p, server_day=d) for p, d in (("a", 9698), ("b", 9692), ("c", 9699), ("old", 9691))])
    usage = b.tracking(spark, [("a", 9690, 28, 0, 0, 0, 0), ("a", 9699, 28, 0, 0, None, 0), ("a", 9700, 999, 0, 0, 999, 0), ("b", 9693, 28, 0, 0, 14, 0)])
    got = {r.package_name: tuple(r)[2:] for r in studies.early_forecast(tags, usage, 9700).collect()}
    assert got == {"a": (28, 0, 28 + 6 * 2.0, 0.0), "b": (28, 14, 28.0, 14.0), "c": (0, 0, 0.0, 0.0)}


def test_forecasts_come_close_to_the_outcome(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    forecast = tag_analysis.early_performance_forecast(spark, folder)
    truth = performance_reports.seven_day_performance(spark, folder).select("package_name", "impression", "install")
    rows = forecast.join(truth, "package_name").collect()
    assert len(rows) >= 500
    for name in ("impression", "install"):
        pairs = [(r[f"{name}_forecast"], r[name]) for r in rows]
        assert sum(f for f, _ in pairs) == pytest.approx(sum(t for _, t in pairs), rel=0.25)
        assert sum((f - t) ** 2 for f, t in pairs) <= 0.25 * sum(t * t for _, t in pairs)
