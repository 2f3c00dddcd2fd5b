"""Updates of ``editor_tags`` from the editors' queue and the catalog status.

Each update returns a new DataFrame with the same rows; flags are only ever
set, never cleared, so applying an update twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.schemas import EDITOR_TAGS


def _with(tags: DataFrame, name: str, value) -> DataFrame:
    return tags.select(*[(value.alias(name) if f.name == name else F.col(f.name)) for f in EDITOR_TAGS.fields])


def queued_packages(queue: DataFrame) -> DataFrame:
    """Distinct package names of the work queue; NULL and empty names match nothing."""
    name = F.col("package_name")
    return queue.select(name).filter(name.isNotNull() & (name != "")).distinct()


def pie_flags(tags: DataFrame, queue: DataFrame, since: int) -> DataFrame:
    """Set ``pie = 1`` on rows from ``since`` on whose package is in the queue.

    The queue is reduced to distinct names first, so a package queued on
    several sheets still gives exactly one row.
    """
    queued = queued_packages(queue).withColumn("_queued", F.lit(True))
    joined = tags.join(queued, "package_name", "left")
    flag = F.when(F.col("_queued") & (F.col("server_day") >= since), F.lit(1)).otherwise(F.col("pie"))
    return _with(joined, "pie", flag.cast("int"))


def delisted_packages(apps: DataFrame) -> DataFrame:
    """Distinct package names the catalog lists with status 2."""
    return apps.filter(F.col("status") == 2).select(F.col("packagename").alias("package_name")).distinct()


def store_status(tags: DataFrame, apps: DataFrame) -> DataFrame:
    """Set ``in_playstore = 0`` on every row whose package the catalog lists as delisted."""
    delisted = delisted_packages(apps).withColumn("_delisted", F.lit(True))
    joined = tags.join(delisted, "package_name", "left")
    flag = F.when(F.col("_delisted"), F.lit(0)).otherwise(F.col("in_playstore"))
    return _with(joined, "in_playstore", flag.cast("int"))


def publication_dates(tags: DataFrame, apps: DataFrame, only_missing: bool = False) -> DataFrame:
    """Fill ``publication_date`` from the catalog where the catalog has one.

    A date the catalog no longer knows keeps the stored value; with ``only_missing`` every stored date stays.
    """
    dates = (
        apps.filter(F.col("publication_date").isNotNull())
        .groupBy(F.col("packagename").alias("package_name"))
        .agg(F.min("publication_date").alias("_published"))
    )
    joined = tags.join(dates, "package_name", "left")
    both = [F.col("publication_date"), F.col("_published")]
    return _with(joined, "publication_date", F.coalesce(*both if only_missing else reversed(both)))


def hot_flags(tags: DataFrame, trends: DataFrame, today: int, window_days: int = 7,
              cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Set ``hot`` to 1 for apps first seen at some download milestone in the ``window_days`` before ``today``, else to 0."""
    recent = F.lit(False)
    for milestone in cfg.milestones:
        recent = recent | F.col(f"m_{milestone}").between(today - window_days, today - 1)
    hot = trends.filter(recent).select("package_name", F.lit(1).alias("_hot"))
    return _with(tags.join(hot, "package_name", "left"), "hot", F.coalesce("_hot", F.lit(0)))
