"""Download snapshots and the milestone trends table.

A trends row holds, per package, the first snapshot day on which its parsed
download count equalled each milestone (0 while never seen there).  Stamps are
set once and never move, so applying a set of snapshots at once, taking the
smallest matching day per milestone, equals replaying them day by day in
ascending order -- one aggregation instead of one update per day and milestone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import download_lower_bound
from tagscope.schemas import DOWNLOAD_TRENDS


def milestone_column(milestone: int) -> str:
    return f"m_{milestone}"


def _listed(status: str = "status"):
    """Listed means a known status other than 2 (delisted); NULL is not listed."""
    return F.col(status).isNotNull() & (F.col(status) != 2)


def download_snapshot(apps: DataFrame, day: int) -> DataFrame:
    """Download lower bound of every listed catalog app, stamped with ``day``."""
    return apps.filter(_listed()).select(
        F.lit(day).cast("int").alias("server_day"),
        F.col("packagename").alias("package_name"),
        download_lower_bound("downloadcounttext").alias("downloads"),
    )


def listed_crawls(crawls: DataFrame) -> DataFrame:
    """(day, package, downloads) of every listed crawl, repeats kept.

    Enough for milestone stamping, whose smallest-day rule ignores repeats,
    and cheaper than distinct snapshots: no shuffle before the aggregation.
    """
    return crawls.filter(_listed()).select(
        F.col("crawl_day").cast("int").alias("server_day"),
        F.col("packagename").alias("package_name"),
        download_lower_bound("downloadcounttext").alias("downloads"),
    )


def crawl_snapshots(crawls: DataFrame) -> DataFrame:
    """Dated snapshots from catalog crawls: distinct (day, package, downloads) of listed crawls."""
    return listed_crawls(crawls).distinct()


def first_milestone_days(snapshots: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per snapshot package, the smallest day its downloads equalled each milestone (NULL if never).

    A single hash aggregation with map-side partial aggregation: a package
    crawled every day collapses to one partial row per task before the shuffle.
    """
    return snapshots.groupBy("package_name").agg(
        *[F.min(F.when(F.col("downloads") == m, F.col("server_day"))).alias(milestone_column(m))
          for m in cfg.milestones]
    )


def empty_trends(spark) -> DataFrame:
    return spark.createDataFrame([], DOWNLOAD_TRENDS)


def download_milestones(snapshots: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trends built from snapshots alone: every snapshot package, unseen milestones 0."""
    firsts = first_milestone_days(snapshots, cfg)
    return firsts.select(
        "package_name",
        *[F.coalesce(F.col(milestone_column(m)), F.lit(0)).cast("int").alias(milestone_column(m))
          for m in cfg.milestones],
    )


def apply_snapshots(trends: DataFrame, snapshots: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Register unseen snapshot packages and stamp milestones still at 0.

    A stamped (non-zero) milestone keeps its day; an unset one takes the
    smallest snapshot day whose downloads equal it.  Equivalent to replaying the
    snapshots in ascending day order; rerunning with the same snapshots is a no-op.
    """
    firsts = first_milestone_days(snapshots, cfg)
    t = trends.alias("t")
    s = firsts.alias("s")
    joined = t.join(s, F.col("t.package_name") == F.col("s.package_name"), "full_outer")
    stamped = []
    for m in cfg.milestones:
        name = milestone_column(m)
        prior = F.coalesce(F.col(f"t.{name}"), F.lit(0))
        stamped.append(
            F.when(prior != 0, prior).otherwise(F.coalesce(F.col(f"s.{name}"), F.lit(0))).cast("int").alias(name)
        )
    return joined.select(
        F.when(F.col("t.package_name").isNotNull() | F.col("s.package_name").isNull(), F.col("t.package_name"))
        .otherwise(F.col("s.package_name")).alias("package_name"),
        *stamped,
    )


def register_apps(trends: DataFrame, snapshot: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add snapshot packages missing from the trends, with every milestone 0.

    An anti join, not ``NOT IN``: a NULL package in the trends blocks nothing.
    """
    new = (
        snapshot.select("package_name").filter(F.col("package_name").isNotNull()).distinct()
        .join(trends.select("package_name").filter(F.col("package_name").isNotNull()), "package_name", "left_anti")
        .select("package_name", *[F.lit(0).alias(milestone_column(m)) for m in cfg.milestones])
    )
    return trends.select(*DOWNLOAD_TRENDS.fieldNames()).unionByName(new)


def prune_delisted(trends: DataFrame, apps: DataFrame) -> DataFrame:
    """Drop trends rows of packages the catalog lists as delisted (status 2)."""
    delisted = apps.filter(F.col("status") == 2).select(F.col("packagename").alias("package_name"))
    return trends.join(delisted, "package_name", "left_anti")


def milestone_day_counts(trends: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Packages that first reached each milestone on each day (unset milestones excluded)."""
    stacked = trends.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).cast("bigint").alias("milestone"), F.col(milestone_column(m)).alias("server_day"))
                for m in cfg.milestones
            ])
        ).alias("_stamp")
    ).select("_stamp.milestone", "_stamp.server_day")
    return (
        stacked.filter(F.col("server_day") != 0)
        .groupBy("milestone", "server_day")
        .agg(F.count(F.lit(1)).alias("packages"))
        .select("milestone", F.col("server_day").cast("int").alias("server_day"), "packages")
    )
