"""Small input tables built in the tests, with defaults for the columns a test does not care about."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tagscope.schemas import APP_CRAWLS, APPS, EDITOR_TAG_QUEUE, EDITOR_TAGS, TLINK, TRACKING

EPOCH = dt.date(2000, 1, 1)


def day_ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(EPOCH + dt.timedelta(days=day), dt.time(hour))


def apps(spark, rows: list[dict]):
    defaults = dict(title="t", apptype="APPLICATION", category="tools", internalrating=Decimal("5.00"),
                    rating=Decimal("4.00"), size=1, price=Decimal("0.00"), downloadcounttext="1,000 - 5,000",
                    status=1, publication_date=dt.date(2026, 5, 1), hot=0)
    full = [{**defaults, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in APPS.fieldNames()) for r in full], APPS)


def tlink(spark, rows: list[tuple]):
    """Rows of (target_id, node_id, server_day, updated_by)."""
    return spark.createDataFrame([(t, n, day_ts(d), by) for t, n, d, by in rows], TLINK)


def tracking(spark, rows: list[tuple]):
    """Rows of (app, day, impression, detail, market, install, samedayuninstall)."""
    return spark.createDataFrame(rows, TRACKING)


def queue(spark, names: list[str | None]):
    return spark.createDataFrame([("s1", n, "ed", "1/2/2026", "high") for n in names], EDITOR_TAG_QUEUE)


def crawls(spark, rows: list[tuple]):
    """Rows of (crawl_day, packagename, downloadcounttext, status)."""
    return spark.createDataFrame([(d, p, t, s, day_ts(d)) for d, p, t, s in rows], APP_CRAWLS)


def tags(spark, rows: list[dict]):
    defaults = dict(in_playstore=1, app_type="APPLICATION", play_category="TOOLS",
                    internal_rating=Decimal("5.0"), play_rating=Decimal("8.0"), size=1,
                    price=Decimal("0.00"), min_downloads=1000, number_of_tags=3, tagged_by="ed",
                    pie=0, hot=0, publication_date=dt.date(2026, 5, 1), impression_7d=0, detail_7d=0,
                    market_7d=0, install_7d=0, uninstall_7d=0)
    full = []
    for r in rows:
        row = {**defaults, **r}
        row.setdefault("date", EPOCH + dt.timedelta(days=row["server_day"]))
        row.setdefault("day", row["date"].strftime("%A"))
        full.append(tuple(row[f] for f in EDITOR_TAGS.fieldNames()))
    return spark.createDataFrame(full, EDITOR_TAGS)
