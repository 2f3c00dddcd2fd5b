"""The catalog's past, as periods in which an app's state did not change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagscope.functions import download_lower_bound


def catalog_history(crawls: DataFrame) -> DataFrame:
    """package_name, valid_from, valid_to, status, downloads and crawl_days for each period of one state.

    The state of a day is that of its latest crawl; of several at one time, the one with the larger downloads,
    then the larger status (NULL is least).  A period lasts until the day before another state is seen, days
    without a crawl included; ``valid_to`` is NULL for an app's last one.  NULL equals NULL.
    """
    daily = crawls.groupBy(F.col("packagename").alias("package_name"), F.col("crawl_day").cast("int").alias("day")).agg(
        F.max(F.struct("crawled_at", download_lower_bound("downloadcounttext").alias("downloads"), "status")).alias("seen"))
    days = Window.partitionBy("package_name").orderBy("day")
    state = F.struct("seen.status", "seen.downloads")
    numbered = daily.withColumns({
        "state": state, "number": F.row_number().over(days), "before": F.lag(state).over(days),
        "crawls": F.count(F.lit(1)).over(Window.partitionBy("package_name"))})
    # An app's first row has no state before it; a NULL state differs from that, as it is a struct of NULLs.
    starts = numbered.filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "package_name", F.col("day").alias("valid_from"), (F.lead("day").over(days) - 1).alias("valid_to"),
        "state.status", "state.downloads",
        (F.coalesce(F.lead("number").over(days), F.col("crawls") + 1) - F.col("number")).cast("bigint").alias("crawl_days"))


def state_on(history: DataFrame, day: int) -> DataFrame:
    """package_name, status and downloads of every app as they were on ``day``; none before its first crawl."""
    return history.filter((F.col("valid_from") <= day) & (F.coalesce("valid_to", F.lit(day)) >= day)).select(
        "package_name", "status", "downloads")
