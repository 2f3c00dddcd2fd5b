"""Segment membership and empty segments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tagscope.operators import segments
from tests import builders as b

D = 9700
DATE = dt.date(2000, 1, 1) + dt.timedelta(days=D)


def test_age_boundaries_and_empty_day(spark):
    ages = {"minus1": -1, "zero": 0, "fourteen": 14, "fifteen": 15, "unknown": None}
    rows = [dict(server_day=D, package_name=name, min_downloads=500, pie=1 if name == "zero" else 0,
                 hot=1 if name == "fifteen" else 0,
                 publication_date=None if age is None else DATE - dt.timedelta(days=age),
                 play_rating=None if name == "unknown" else Decimal("8.0"), impression_7d=1, install_7d=2)
            for name, age in ages.items()]
    rows.append(dict(server_day=D, package_name="big", min_downloads=1000, publication_date=DATE - dt.timedelta(days=30)))
    out = segments.segment_metrics(spark, b.tags(spark, rows), D, D + 2)
    got = {(r["server_day"], r["tag_segment"]): r for r in out.collect()}
    assert len(got) == 12
    assert got[(D, "New")]["tag_count"] == 2 and got[(D, "Hidden")]["tag_count"] == 1
    assert got[(D, "Total")]["tag_count"] == 6 and got[(D, "PIE")]["tag_count"] == 1
    assert got[(D, "Editor")]["tag_count"] == 5 and got[(D, "Hot")]["tag_count"] == 1
    assert got[(D, "Total")]["avg_rating"] == 8.0 and got[(D, "Total")]["impression_7d"] == 5
    for label in ("Total", "Editor", "PIE", "New", "Hidden", "Hot"):
        empty = got[(D + 1, label)]
        assert (empty["avg_rating"], empty["tag_count"], empty["impression_7d"], empty["install_7d"]) == (None, 0, None, None)
