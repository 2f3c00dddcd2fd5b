"""Day dimension: server days with their date, weekday and tracking week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import date_of_server_day, week_start, weekday_name


def day_calendar(spark: SparkSession, start: int, end: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per server day in ``[start, end)``.

    The table has exactly ``end - start`` rows whatever the data size, so it is
    safe to broadcast.
    """
    days = spark.range(start, max(start, end), numPartitions=1).select(F.col("id").cast("int").alias("server_day"))
    date = date_of_server_day("server_day", cfg)
    return days.select(
        "server_day",
        date.alias("date"),
        weekday_name(date).alias("day"),
        week_start(date).alias("week_start"),
    )
