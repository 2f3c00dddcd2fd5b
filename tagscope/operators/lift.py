"""Traffic of admitted apps in the week before and the week after, beside that of apps never admitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.operators.performance import app_day_funnel
from tagscope.sources.workspace import cut_lineage

ADMITTED, CONTROL = "admitted", "control"


def tagging_lift(admitted: DataFrame, packages: DataFrame, tracking: DataFrame, first_day: int, last_day: int,
                 cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two rows for every admission day in ``[first_day, last_day]``: its admitted apps and the control group.

    ``admitted`` has package_name and server_day of all admissions, ``packages`` the package_name of every
    catalog app.  The control group holds the apps that were never admitted, and sees the same days.

    Tracking is summed by app and day, then by admission day and day.  What is left has a row for each pair
    of days, so the weeks around each admission day are summed over a few rows and never over apps.
    """
    window = cfg.window_days
    catalog = cut_lineage(packages.select("package_name").distinct().join(
        admitted.select("package_name", F.col("server_day").alias("cohort")), "package_name", "left"))
    funnel = app_day_funnel(tracking, first_day - window, last_day + window)
    near = F.col("cohort").isNull() | (F.col("day").between(F.col("cohort") - window, F.col("cohort") + window))
    days = cut_lineage(funnel.join(catalog, F.col("app") == F.col("package_name")).filter(near).groupBy("cohort", "day").agg(
        F.sum("impression").alias("impression"), F.sum("install").alias("install")))
    sizes = cut_lineage(catalog.groupBy("cohort").agg(F.count(F.lit(1)).alias("apps")))
    cohorts = sizes.filter(F.col("cohort").between(first_day, last_day))
    groups = cohorts.select(F.col("cohort").alias("server_day"), F.lit(ADMITTED).alias("app_group"), "apps").union(
        cohorts.select("cohort", F.lit(CONTROL), F.coalesce(sizes.filter("cohort is null").agg(F.max("apps")).scalar(), F.lit(0))))
    # Each day of traffic counts for the admission days around it: its own cohort's, or all for the control group.
    seen = days.select(
        F.when(F.col("cohort").isNull(), F.lit(CONTROL)).otherwise(F.lit(ADMITTED)).alias("app_group"), "day", "impression", "install",
        F.explode(F.when(F.col("cohort").isNull(), F.sequence(F.col("day") - window, F.col("day") + window))
                  .otherwise(F.array("cohort"))).alias("server_day"))
    before, after = F.col("day") < F.col("server_day"), F.col("day") > F.col("server_day")
    sums = seen.groupBy("server_day", "app_group").agg(
        *[F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in ("impression", "install")
          for name, side in (("before", before), ("after", after))])
    columns = [f"{c}_{side}" for c in ("impression", "install") for side in ("before", "after")]
    return groups.join(sums, ["server_day", "app_group"], "left").select(
        F.col("server_day").cast("int").alias("server_day"), "app_group", "apps",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns]).withColumn(
        "install_change", F.when(F.col("install_before") > 0, F.col("install_after") / F.col("install_before")))
