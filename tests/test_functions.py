"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tagscope.functions import (
    date_of_server_day,
    download_lower_bound,
    is_human_author,
    one_decimal,
    server_day_of_date,
    type_is,
    week_start,
    weekday_name,
)


def test_download_lower_bound(spark):
    texts = ["1,000 - 5,000", "10,000,000+", "n/a", "", None, "1,000+", " 5,000 - 10,000",
             "Varies with device", "500", "  ,7", "12a34"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(download_lower_bound("t")).collect()]
    assert got == [1000, 10000000, 0, 0, None, 1000, 5000, 0, 500, 7, 12]


def test_one_decimal_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("7.25"), Decimal("4.37")), (Decimal("0.04"), Decimal("0.00")), (Decimal("0.05"), None)],
        "ir DECIMAL(4,2), r DECIMAL(3,2)",
    )
    got = df.select(one_decimal("ir"), one_decimal(F.col("r") * 2)).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("7.3"), Decimal("8.7")), (Decimal("0.0"), Decimal("0.0")), (Decimal("0.1"), None)
    ]


def test_human_authors(spark):
    handles = ["ALGO_v1", "ALGOX", "algo_v1", None, "ALGO", "ann", "Algo_sim", "ALGO_bulk", "ed_amber "]
    df = spark.createDataFrame([(h,) for h in handles], "h STRING")
    got = [r[0] for r in df.select(is_human_author("h")).collect()]
    assert got == [False, False, False, False, True, True, False, False, True]


def test_days_and_weeks(spark):
    df = spark.createDataFrame([(9648,), (9650,), (9654,), (0,)], "d INT")
    got = df.select(
        date_of_server_day("d").alias("date"),
        weekday_name(date_of_server_day("d")),
        week_start(date_of_server_day("d")),
        server_day_of_date(date_of_server_day("d")),
    ).collect()
    assert got[0][0] == dt.date(2026, 6, 1) and got[0][1] == "Monday" and got[0][2] == dt.date(2026, 6, 1)
    assert got[1][2] == dt.date(2026, 6, 1)
    assert got[2][1] == "Sunday" and got[2][2] == dt.date(2026, 6, 1)
    assert got[3][0] == dt.date(2000, 1, 1) and got[3][2] == dt.date(1999, 12, 27)
    assert [r[3] for r in got] == [9648, 9650, 9654, 0]


def test_type_is_does_not_trim(spark):
    df = spark.createDataFrame([("Game",), ("GAME ",), ("game",), (None,), ("WIDGET",)], "t STRING")
    assert [r[0] for r in df.select(type_is("t", "GAME")).collect()] == [True, False, True, None, False]
