"""Segment metrics: six overlapping views of each day's admitted cohort.

All six segments come out of one pass: every ``editor_tags`` row is tagged
with the labels of the segments it belongs to, exploded, and aggregated once
by (day, label).  A days x labels spine, whose size is fixed by the day range,
then gives empty segments their row (NULL average and sums, count 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import week_start
from tagscope.operators.calendar import day_calendar


def segment_predicates(cfg: TagConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Membership test of each segment on an ``editor_tags`` row.

    Age is the admission date minus the publication date, in days; a NULL or
    negative age is neither New nor Hidden.
    """
    age = F.datediff(F.col("date"), F.col("publication_date"))
    return {
        "Total": F.lit(True),
        "Editor": F.col("pie") == 0,
        "PIE": F.col("pie") == 1,
        "New": age.between(0, cfg.new_max_age),
        "Hidden": (age > cfg.new_max_age) & (F.col("min_downloads") < cfg.hidden_max_downloads),
        "Hot": F.col("hot") == 1,
    }


def segment_metrics(spark: SparkSession, tags: DataFrame, start: int, end: int,
                    segments: tuple[str, ...] | None = None, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day in ``[start, end)`` and segment label.

    ``avg_rating`` is the exact decimal sum of the non-NULL store ratings,
    as a double, divided by their count.  ``tag_count`` counts distinct
    packages; the seven-day sums stay NULL for an empty segment.
    """
    labels = tuple(segments or cfg.segments)
    predicates = segment_predicates(cfg)
    membership = F.array_compact(
        F.array(*[F.when(predicates[label], F.lit(label)) for label in labels])
    )
    members = (
        tags.filter((F.col("server_day") >= start) & (F.col("server_day") < end))
        .select(
            "server_day", "package_name", "play_rating", "impression_7d", "install_7d",
            F.explode(membership).alias("tag_segment"),
        )
    )
    metrics = members.groupBy("server_day", "tag_segment").agg(
        F.sum("play_rating").alias("_rating_sum"),
        F.count("play_rating").alias("_rating_n"),
        F.count_distinct("package_name").alias("_packages"),
        F.sum("impression_7d").alias("_impressions"),
        F.sum("install_7d").alias("_installs"),
    )
    spine = day_calendar(spark, start, end, cfg).select(
        "server_day", "date", F.explode(F.array(*[F.lit(label) for label in labels])).alias("tag_segment")
    )
    # Grouped by (day in range, label): at most (end - start) x labels rows, whatever the data size.
    joined = spine.join(F.broadcast(metrics), ["server_day", "tag_segment"], "left")
    return joined.select(
        F.col("server_day").cast("int").alias("server_day"),
        "date",
        "tag_segment",
        F.when(F.col("_rating_n") > 0, F.col("_rating_sum").cast("double") / F.col("_rating_n"))
        .alias("avg_rating"),
        F.coalesce(F.col("_packages"), F.lit(0)).cast("bigint").alias("tag_count"),
        F.col("_impressions").cast("bigint").alias("impression_7d"),
        F.col("_installs").cast("bigint").alias("install_7d"),
    )


def weekly_segments(spark: SparkSession, tags: DataFrame, first_day: int, last_day: int,
                    cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The segments by week (Monday to Sunday), with install rates and the change against the week before.

    Covers admissions of ``[first_day, last_day]`` and every week with a day in that range.  Ratings are
    averaged over apps, not over days.  An empty segment has count 0 and NULL sums; ``install_change`` is NULL
    unless the week before had installs.
    """
    predicates = segment_predicates(cfg)
    membership = F.array_compact(F.array(*[F.when(predicates[label], F.lit(label)) for label in cfg.segments]))
    week = week_start("date").alias("week_start")
    found = tags.filter(F.col("server_day").between(first_day, last_day)).select(
        week, "play_rating", "impression_7d", "install_7d", F.explode(membership).alias("tag_segment")).groupBy(
        "week_start", "tag_segment").agg(
        F.count(F.lit(1)).alias("tag_count"), (F.sum("play_rating").cast("double") / F.count("play_rating")).alias("avg_rating"),
        F.sum("impression_7d").alias("impression_7d"), F.sum("install_7d").alias("install_7d"))
    spine = day_calendar(spark, first_day, last_day + 1, cfg).select("week_start").distinct().select(
        "week_start", F.explode(F.array(*[F.lit(label) for label in cfg.segments])).alias("tag_segment"))
    weeks = spine.join(found, ["week_start", "tag_segment"], "left")
    before = F.lag("install_7d").over(Window.partitionBy("tag_segment").orderBy("week_start"))
    return weeks.select(
        "week_start", "tag_segment", F.coalesce("tag_count", F.lit(0)).alias("tag_count"), "avg_rating", "impression_7d", "install_7d",
        F.when(F.col("impression_7d") != 0, F.col("install_7d") / F.col("impression_7d")).alias("install_rate"),
        F.when(before > 0, F.col("install_7d") / before).alias("install_change"))
