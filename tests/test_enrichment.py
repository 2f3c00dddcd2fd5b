"""Queue and delisting flags."""

from __future__ import annotations

from tagscope.operators import enrichment
from tests import builders as b


def test_pie_flags_from_since_and_queue_duplicates(spark):
    tags = b.tags(spark, [dict(server_day=10, package_name="twice"), dict(server_day=5, package_name="early"),
                          dict(server_day=12, package_name="never"), dict(server_day=12, package_name=" twice")])
    queue = b.queue(spark, ["twice", "twice", "early", None, "", "TWICE"])
    got = {r["package_name"]: r["pie"] for r in enrichment.pie_flags(tags, queue, 10).collect()}
    assert got == {"twice": 1, "early": 0, "never": 0, " twice": 0}
    again = enrichment.pie_flags(enrichment.pie_flags(tags, queue, 10), queue, 10)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in enrichment.pie_flags(tags, queue, 10).collect())


def test_store_status(spark):
    tags = b.tags(spark, [dict(server_day=1, package_name="gone"), dict(server_day=1, package_name="nostatus"),
                          dict(server_day=1, package_name="back", in_playstore=0)])
    apps = b.apps(spark, [dict(id=1, packagename="gone", status=2), dict(id=2, packagename="nostatus", status=None),
                          dict(id=3, packagename="back", status=1)])
    got = {r["package_name"]: r["in_playstore"] for r in enrichment.store_status(tags, apps).collect()}
    assert got == {"gone": 0, "nostatus": 1, "back": 0}
