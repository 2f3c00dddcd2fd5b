"""Seven-day funnel of each admitted app after its admission day.

Tracking is the largest table.  It is always summed per (app, day) first, with
map-side partial aggregation, and only then joined to the cohorts: a hot app's
millions of rows collapse to one row per day before they meet the join, so the
join key carries no skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.schemas import COUNTERS, EDITOR_TAGS
from tagscope.sources.workspace import cut_lineage

# Tracking counter feeding each funnel counter.
TRACKING_COUNTER = {
    "impression": "impression",
    "detail": "detail",
    "market": "market",
    "install": "install",
    "uninstall": "samedayuninstall",
}


def app_day_funnel(tracking: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Per (app, day): row count and NULL-skipping sums of the five counters.

    Optional inclusive day bounds reach the scan as pushed (or partition) filters.
    """
    rows = tracking
    if first_day is not None:
        rows = rows.filter(F.col("day") >= first_day)
    if last_day is not None:
        rows = rows.filter(F.col("day") <= last_day)
    return rows.groupBy("app", "day").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(src).alias(dst) for dst, src in TRACKING_COUNTER.items()],
    )


def _windowed(cohorts: DataFrame, funnel: DataFrame, window: int, how: str) -> DataFrame:
    """Join cohort rows to their funnel days ``D + 1 .. D + window`` (package equality kept)."""
    f = funnel.withColumnRenamed("day", "_day")
    cond = (
        (f["app"] == cohorts["package_name"])
        & (f["_day"] >= cohorts["server_day"] + 1)
        & (f["_day"] <= cohorts["server_day"] + window)
    )
    return cohorts.join(f, cond, how)


def daily_app_performance(tags: DataFrame, tracking: DataFrame, first_cohort: int | None = None,
                          last_cohort: int | None = None, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per admitted app and each tracked day of its seven-day window: the day's sums.

    Cohort day bounds, when known, limit the tracking scan to
    ``[first_cohort + 1, last_cohort + window]``.
    """
    cohorts = tags.select("server_day", "package_name")
    if first_cohort is not None:
        cohorts = cohorts.filter(F.col("server_day") >= first_cohort)
    if last_cohort is not None:
        cohorts = cohorts.filter(F.col("server_day") <= last_cohort)
    funnel = app_day_funnel(
        tracking,
        None if first_cohort is None else first_cohort + 1,
        None if last_cohort is None else last_cohort + cfg.window_days,
    )
    joined = _windowed(cohorts, funnel, cfg.window_days, "inner")
    return joined.select(
        F.col("server_day").cast("int").alias("server_day"),
        "package_name",
        F.col("_day").cast("int").alias("day"),
        *COUNTERS,
    )


def seven_day_performance(tags: DataFrame, tracking: DataFrame, first_cohort: int | None,
                          last_cohort: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seven-day totals per admitted app of the cohort days in ``[first_cohort, last_cohort]``."""
    funnel = app_day_funnel(
        tracking,
        None if first_cohort is None else first_cohort + 1,
        last_cohort + cfg.window_days,
    )
    return seven_day_totals(tags, funnel, first_cohort, last_cohort, cfg)


def seven_day_totals(tags: DataFrame, funnel: DataFrame, first_cohort: int | None, last_cohort: int,
                     cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """``seven_day_performance`` from counters already summed per app and day.

    Apps without traffic get zeros: the cohorts are the preserved side of an
    outer join and missing sums read as 0.
    """
    cohorts = tags.select("server_day", "package_name").filter(F.col("server_day") <= last_cohort)
    if first_cohort is not None:
        cohorts = cohorts.filter(F.col("server_day") >= first_cohort)
    joined = _windowed(cohorts, funnel, cfg.window_days, "left")
    sums = joined.groupBy("package_name", "server_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS]
    )
    return sums.select(F.col("server_day").cast("int").alias("server_day"), "package_name", *COUNTERS)


def window_days(cohort_days: Iterable[int], cfg: TagConfig = DEFAULT_CONFIG) -> list[int]:
    """The days whose traffic counts for the cohorts of ``cohort_days``."""
    return sorted({day + k for day in cohort_days for k in range(1, cfg.window_days + 1)})


def record_measured(record: DataFrame, tags: DataFrame, days: Iterable[int], today: int) -> DataFrame:
    """``record`` (one row per measured cohort) after the cohorts of ``days`` were measured on ``today``."""
    days = sorted(days)
    found = tags.filter(F.col("server_day").isin(days)).groupBy("server_day").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("impression_7d").alias("impression_7d"), F.sum("install_7d").alias("install_7d"))
    first = record.select("server_day", "first_measured")
    new = found.join(first, "server_day", "left").select(
        "server_day", F.coalesce("first_measured", F.lit(today)).alias("first_measured"), F.lit(today).alias("last_measured"),
        "apps", "impression_7d", "install_7d")
    return record.filter(~F.col("server_day").isin(days)).unionByName(new)


def merge_performance(tags: DataFrame, sums: DataFrame) -> DataFrame:
    """Overwrite the five counters of rows matching a sums row on (server_day, package_name).

    Rows of ``sums`` without a matching tag row are not inserted, and unmatched
    tag rows keep their values, so applying the same sums twice is a no-op.
    """
    incoming = sums.select(
        "server_day", "package_name", F.lit(True).alias("_measured"),
        *[F.col(c).alias(f"_new_{c}") for c in COUNTERS],
    )
    joined = tags.join(incoming, ["server_day", "package_name"], "left")
    updated = {
        f"{c}_7d": F.when(F.col("_measured"), F.col(f"_new_{c}")).otherwise(F.col(f"{c}_7d"))
        for c in COUNTERS
    }
    return joined.select(
        *[(updated[f.name].cast(f.dataType).alias(f.name) if f.name in updated else F.col(f.name))
          for f in EDITOR_TAGS.fields]
    )


def keep_counters(tags: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tags`` with the counters that apps had in ``old`` on the same admission day, and the apps without any.

    Counters depend on the admission day only, so just the second result has to be measured.
    """
    counted = old.select("server_day", "package_name", F.lit(True).alias("_kept"), *[F.col(f"{c}_7d").alias(f"_{c}_7d") for c in COUNTERS])
    joined = cut_lineage(tags.join(counted, ["server_day", "package_name"], "left"))
    counters = [f"{c}_7d" for c in COUNTERS]
    return (joined.select(*[F.coalesce(f"_{c}", c).alias(c) if c in counters else c for c in EDITOR_TAGS.fieldNames()]),
            joined.filter("_kept is null").select("server_day", "package_name"))


def pending_days(spark: SparkSession, tags: DataFrame, today: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort days to (re-)measure, one ``server_day`` per row.

    From the earliest day at or after the floor whose cohort sums to zero
    seven-day impressions, through ``today - lag``, every day in between
    included.  Zero doubles as "not measured yet", so a truly silent cohort
    stays pending; measuring it again is harmless.  The first day is a scalar
    subquery, so nothing is collected to the driver.
    """
    last = cfg.last_mature_day(today)
    first = (
        tags.filter(F.col("server_day") >= cfg.measure_floor)
        .groupBy("server_day")
        .agg(F.sum("impression_7d").alias("_impressions"))
        .filter(F.col("_impressions") == 0)
        .agg(F.min("server_day"))
    )
    days = spark.range(cfg.measure_floor, max(cfg.measure_floor, last + 1)).select(
        F.col("id").cast("int").alias("server_day")
    )
    return days.filter(F.col("server_day") >= first.scalar())


def untracked_cohort_apps(tags: DataFrame, tracking: DataFrame, first_cohort: int, last_cohort: int,
                          cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Admitted apps of the cohorts of ``[first_cohort, last_cohort]`` with no tracking row in their window."""
    cohorts = tags.filter(F.col("server_day").between(first_cohort, last_cohort)).select(
        "package_name", "server_day", "app_type", "tagged_by"
    )
    seen = (
        tracking.filter(F.col("day").between(first_cohort + 1, last_cohort + cfg.window_days))
        .select("app", "day").distinct()
    )
    return _windowed(cohorts, seen, cfg.window_days, "left_anti").select(
        "package_name", F.col("server_day").cast("int").alias("server_day"), "app_type", "tagged_by"
    )


__all__ = [
    "app_day_funnel",
    "daily_app_performance",
    "keep_counters",
    "merge_performance",
    "pending_days",
    "record_measured",
    "seven_day_performance",
    "seven_day_totals",
    "untracked_cohort_apps",
    "window_days",
]
