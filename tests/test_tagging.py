"""Admission rules on hand-worked cases."""

from __future__ import annotations

from decimal import Decimal

from tagscope.operators import tagging
from tagscope.operators.catalog import app_catalog
from tests import builders as b

D = 9700


def _admit(spark, links, catalog_rows, start=D, end=D + 10, prior=None):
    counts = tagging.human_tag_counts(b.tlink(spark, links))
    rows = tagging.qualifying_rows(counts, app_catalog(b.apps(spark, catalog_rows)))
    return tagging.admit(rows, start, end, prior)


def test_counts_skip_automatic_authors_and_credit_smallest_handle(spark):
    links = [
        (1, 10, D, "ALGO_v1"), (1, 11, D, "ALGOX"), (1, 12, D, "algo_v1"), (1, 13, D, None),
        (1, 14, D, "ALGO"), (1, 15, D, "ann"),
        (2, 1, D, "bob"), (2, 2, D, "bob"), (2, 2, D, "ann"), (2, 3, D, "ann"), (2, 3, D, "ann"),
    ]
    got = {r["target_id"]: r for r in tagging.human_tag_counts(b.tlink(spark, links)).collect()}
    assert got[1]["number_of_tags"] == 2 and got[1]["tagged_by"] == "ALGO"
    assert got[2]["number_of_tags"] == 3 and got[2]["tagged_by"] == "ann"
    assert got[2]["server_day"] == D


def test_thresholds_by_type(spark):
    catalog = [
        dict(id=1, packagename="app2"), dict(id=2, packagename="app3"),
        dict(id=3, packagename="game11", apptype="GAME"), dict(id=4, packagename="game12", apptype="Game"),
        dict(id=5, packagename="widget20", apptype="WIDGET"), dict(id=6, packagename="pad12", apptype="GAME "),
    ]
    links = ([(1, n, D, "ed") for n in range(2)] + [(2, n, D, "ed") for n in range(3)]
             + [(3, n, D, "ed") for n in range(11)] + [(4, n, D, "ed") for n in range(12)]
             + [(5, n, D, "ed") for n in range(20)] + [(6, n, D, "ed") for n in range(12)])
    got = sorted(r["package_name"] for r in _admit(spark, links, catalog).collect())
    assert got == ["app3", "game12"]


def test_rating_must_round_above_zero(spark):
    catalog = [dict(id=i, packagename=f"p{i}", internalrating=v)
               for i, v in enumerate([None, Decimal("0"), Decimal("0.04"), Decimal("0.05")])]
    links = [(i, n, D, "ed") for i in range(4) for n in range(3)]
    got = [r["package_name"] for r in _admit(spark, links, catalog).collect()]
    assert got == ["p3"]


def test_counts_never_add_up_across_days(spark):
    catalog = [dict(id=1, packagename="a"), dict(id=2, packagename="b")]
    links = ([(1, 1, D, "ed"), (1, 2, D, "ed"), (1, 3, D + 1, "ed")]
             + [(2, n, D, "ed") for n in range(2)] + [(2, n, D + 1, "ed") for n in range(3)]
             + [(2, n, D + 2, "ed") for n in range(5)])
    got = [(r["package_name"], r["server_day"], r["number_of_tags"]) for r in _admit(spark, links, catalog).collect()]
    assert got == [("b", D + 1, 3)]


def test_prior_and_day_range_exclude(spark):
    catalog = [dict(id=1, packagename="old"), dict(id=2, packagename="today")]
    links = [(1, n, D, "ed") for n in range(3)] + [(2, n, D + 5, "ed") for n in range(3)]
    prior = b.tags(spark, [dict(server_day=D - 3, package_name="old")])
    got = _admit(spark, links, catalog, start=D, end=D + 5, prior=prior).collect()
    assert got == []


def test_admitted_row_carries_catalog_values(spark):
    catalog = [dict(id=1, packagename="p", category="Puzzle", internalrating=Decimal("7.25"),
                    rating=Decimal("4.37"), downloadcounttext="10,000,000+", hot=None)]
    row = _admit(spark, [(1, n, D, "ed") for n in range(3)], catalog).collect()[0]
    assert (row["play_category"], row["internal_rating"], row["play_rating"]) == ("PUZZLE", Decimal("7.3"), Decimal("8.7"))
    assert (row["min_downloads"], row["hot"], row["pie"], row["in_playstore"]) == (10000000, 0, 0, 1)
    assert row["day"] == row["date"].strftime("%A") and row["impression_7d"] == 0


def test_report_bands(spark):
    ratings = ["6.9", "7.0", "8.0", "8.5", "9.0"]
    tags = b.tags(spark, [dict(server_day=D, package_name=f"p{i}", internal_rating=Decimal(r),
                               app_type="GAME" if i == 0 else "APPLICATION") for i, r in enumerate(ratings)])
    row = tagging.editor_tag_report(tags).collect()[0]
    assert (row["total_tags"], row["apps_tagged"], row["games_tagged"]) == (5, 4, 1)
    assert (row["rating_1to6"], row["rating_7to8"], row["rating_9to10"]) == (1, 2, 1)


def test_resume_day(spark):
    empty = b.tags(spark, [])
    assert tagging.resume_day(empty, 9648).collect()[0][0] == 9648
    stored = b.tags(spark, [dict(server_day=9670, package_name="a"), dict(server_day=9677, package_name="b")])
    assert tagging.resume_day(stored, 9648).collect()[0][0] == 9678


def test_admission_from_links_credits_the_admission_day(spark):
    catalog = app_catalog(b.apps(spark, [dict(id=1, packagename="a"), dict(id=2, packagename="g", apptype="GAME"),
                                        dict(id=3, packagename="late")]))
    links = b.tlink(spark, [
        (1, 1, D, "zed"), (1, 2, D, "bob"), (1, 3, D, "ann"), (1, 3, D, "ALGO_bulk"),
        (1, 4, D + 1, "aaa"), (1, 5, D + 1, "aaa"), (1, 6, D + 1, "aaa"),
        *[(2, n, D + 2, "ed_g") for n in range(12)], (2, 99, D + 2, None),
        *[(3, n, D + 3, "Ed") for n in range(3)], (3, 1, D + 3, "ed"),
    ])
    human = tagging.human_links(links, D, D + 10)
    via_links = tagging.admit_from_links(human, catalog, D, D + 10)
    via_counts = tagging.admit(tagging.qualifying_rows(tagging.human_tag_counts(links, D, D + 10), catalog), D, D + 10)
    assert sorted(map(tuple, via_links.collect())) == sorted(map(tuple, via_counts.collect()))
    credited = {r["package_name"]: (r["server_day"], r["tagged_by"]) for r in via_links.collect()}
    assert credited == {"a": (D, "ann"), "g": (D + 2, "ed_g"), "late": (D + 3, "Ed")}
