"""Reports over measured cohorts of ``editor_tags``.

All of them read only matured cohorts (``server_day <= today - lag``): later
cohorts still carry unmeasured zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig


def _matured(tags: DataFrame, today: int, cfg: TagConfig) -> DataFrame:
    return tags.filter(F.col("server_day") <= cfg.last_mature_day(today))


def cohort_funnel_summary(tags: DataFrame, today: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per matured cohort day: apps, summed seven-day counters and installs per impression."""
    sums = _matured(tags, today, cfg).groupBy("server_day").agg(
        F.count(F.lit(1)).alias("apps"),
        *[F.sum(f"{c}_7d").cast("bigint").alias(f"{c}_7d")
          for c in ("impression", "detail", "market", "install", "uninstall")],
    )
    return sums.withColumn(
        "install_rate",
        F.when(F.col("impression_7d") != 0, F.col("install_7d").cast("double") / F.col("impression_7d")),
    )


def editor_cohort_performance(tags: DataFrame, today: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per matured cohort day and credited editor: apps and summed impressions, installs, uninstalls."""
    return _matured(tags, today, cfg).groupBy("server_day", "tagged_by").agg(
        F.count(F.lit(1)).alias("apps"),
        *[F.sum(f"{c}_7d").cast("bigint").alias(f"{c}_7d") for c in ("impression", "install", "uninstall")],
    )


def category_cohort_performance(tags: DataFrame, today: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per matured cohort day and (upper-cased) store category: apps, impressions and installs."""
    return _matured(tags, today, cfg).groupBy("server_day", "play_category").agg(
        F.count(F.lit(1)).alias("apps"),
        *[F.sum(f"{c}_7d").cast("bigint").alias(f"{c}_7d") for c in ("impression", "install")],
    )


def approx_cohort_install_quantiles(tags: DataFrame, today: int, accuracy: int = 10000,
                                    cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per matured cohort day: apps and the approximate median and 90th percentile of installs.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    ``n / accuracy``), so a day with a huge cohort never needs its values sorted in one task.
    """
    q = F.percentile_approx("install_7d", [0.5, 0.9], accuracy)
    return _matured(tags, today, cfg).groupBy("server_day").agg(
        F.count(F.lit(1)).alias("apps"), q.alias("_q")
    ).select(
        "server_day", "apps",
        F.col("_q")[0].cast("bigint").alias("install_p50"),
        F.col("_q")[1].cast("bigint").alias("install_p90"),
    )
