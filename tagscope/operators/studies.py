"""What-if and outlook: other admission thresholds, and the traffic that new apps can expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import type_is
from tagscope.operators.performance import app_day_funnel, seven_day_performance
from tagscope.sources.workspace import cut_lineage


def admission_threshold_study(counts: DataFrame, catalog: DataFrame, tracking: DataFrame, last_cohort: int,
                              cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per type and threshold: the apps it would admit, those measured by now, and their seven-day traffic.

    ``counts`` has the tags per app and day of the days that can admit.  An app is admitted under a threshold
    on its first day with that many tags, so only days that beat all earlier ones matter, and such a day
    stands for all thresholds between the old best and its own.  Traffic is summed once for each such day.
    """
    kind = F.when(type_is("app_type", "APPLICATION"), "APPLICATION").when(type_is("app_type", "GAME"), "GAME")
    apps = catalog.filter((F.col("internal_rating") > 0) & kind.isNotNull()).select("id", "package_name", kind.alias("app_type"))
    earlier = Window.partitionBy("package_name").orderBy("server_day").rowsBetween(Window.unboundedPreceding, -1)
    best = cut_lineage(counts.join(apps, counts["target_id"] == apps["id"]).withColumn(
        "before", F.coalesce(F.max("number_of_tags").over(earlier), F.lit(0))).filter("number_of_tags > before").select(
        "app_type", "package_name", "server_day", "before", "number_of_tags"))
    first = best.agg(F.min("server_day")).first()[0]
    sums = seven_day_performance(best, tracking, last_cohort if first is None else first, last_cohort, cfg)
    measured = best.join(sums.select("package_name", "server_day", "impression", "install"), ["package_name", "server_day"], "left")
    return measured.select("app_type", "impression", "install", F.explode(F.sequence(F.col("before") + 1, F.col("number_of_tags"))).alias(
        "min_tags")).groupBy("app_type", "min_tags").agg(
        F.count(F.lit(1)).alias("apps"), F.count("impression").alias("measured_apps"),
        F.coalesce(F.sum("impression"), F.lit(0)).alias("impression_7d"), F.coalesce(F.sum("install"), F.lit(0)).alias("install_7d"))


def early_forecast(admitted: DataFrame, tracking: DataFrame, today: int, history_days: int = 28,
                   cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seven-day impressions and installs that apps of cohorts not measured yet have so far, and can expect.

    ``admitted`` has server_day and package_name; only tracking before ``today`` is read.  Days still to come
    are taken to bring what the app had on average in the last ``history_days`` days, before its admission or
    after.  A window that is over is what it is.
    """
    cohorts = admitted.filter(F.col("server_day") > cfg.last_mature_day(today)).select("server_day", "package_name")
    funnel = app_day_funnel(tracking, today - max(history_days, cfg.maturity_lag), today - 1)
    joined = cohorts.join(funnel, F.col("package_name") == F.col("app"), "left")
    counted = F.col("day").between(F.col("server_day") + 1, F.col("server_day") + cfg.window_days)
    recent, zero = F.col("day") >= today - history_days, F.lit(0)
    sums = joined.groupBy("server_day", "package_name").agg(
        *[F.coalesce(F.sum(F.when(counted, F.col(c))), zero).cast("bigint").alias(f"{c}_so_far") for c in ("impression", "install")],
        *[(F.coalesce(F.sum(F.when(recent, F.col(c))), zero) / history_days).alias(f"_{c}") for c in ("impression", "install")])
    missing = F.greatest(F.col("server_day") + cfg.window_days + 1 - today, zero)
    return sums.select(
        "server_day", "package_name", "impression_so_far", "install_so_far",
        *[(F.col(f"{c}_so_far") + missing * F.col(f"_{c}")).cast("double").alias(f"{c}_forecast") for c in ("impression", "install")])
