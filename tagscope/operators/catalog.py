"""Normalised view of the app catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.functions import download_lower_bound, one_decimal


def app_catalog(apps: DataFrame) -> DataFrame:
    """One row per catalog row with the values the tag tables store.

    Category is upper-cased, the editor rating rounded to one decimal, the
    store rating doubled then rounded, the download text read as its bracket's
    lower bound, and a missing ``hot`` read as 0.
    """
    return apps.select(
        "id",
        F.col("packagename").alias("package_name"),
        F.col("apptype").alias("app_type"),
        F.upper("category").alias("play_category"),
        one_decimal("internalrating").alias("internal_rating"),
        one_decimal(F.col("rating") * 2).alias("play_rating"),
        "size",
        "price",
        download_lower_bound("downloadcounttext").alias("min_downloads"),
        "status",
        "publication_date",
        F.coalesce(F.col("hot"), F.lit(0)).cast("int").alias("hot"),
    )
