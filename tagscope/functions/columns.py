"""Scalar column expressions.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from tagscope.config import DEFAULT_CONFIG, TagConfig

# Authors whose handle matches this pattern, ignoring case, are automatic taggers.
# As a LIKE pattern the underscore stands for any one character, so 'ALGOX' and
# 'algo_nightly' are automatic while the bare handle 'ALGO' is not.
AUTOMATIC_AUTHOR_PATTERN = "ALGO_%"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of_server_day(day: str | Column, cfg: TagConfig = DEFAULT_CONFIG) -> Column:
    """Calendar date of a server day number."""
    return F.date_add(F.lit(cfg.epoch), _col(day))


def server_day_of_date(date: str | Column, cfg: TagConfig = DEFAULT_CONFIG) -> Column:
    """Server day number of a date (or of the calendar date of a timestamp)."""
    return F.datediff(F.to_date(_col(date)), F.lit(cfg.epoch)).cast("int")


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(date), "EEEE")


def week_start(date: str | Column) -> Column:
    """The Monday on or before ``date``, by date arithmetic (no time zone involved)."""
    d = _col(date)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0 days back.
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def is_human_author(author: str | Column) -> Column:
    """True for a non-NULL handle that is not an automatic tagger."""
    a = _col(author)
    return a.isNotNull() & ~a.ilike(AUTOMATIC_AUTHOR_PATTERN)


def one_decimal(value: str | Column) -> Column:
    """Round a decimal to one place, halves away from zero, as DECIMAL(3,1).

    Decimal rounding is exact, so 7.25 gives 7.3 (a double would give 7.2).
    """
    return F.round(_col(value), 1).cast(DecimalType(3, 1))


def download_lower_bound(text: str | Column) -> Column:
    """Lower bound of a download bracket text such as '1,000 - 5,000' or '10,000,000+'.

    The text before the first '-', with every ',' removed and leading spaces
    skipped, is read for its leading decimal digits.  No digits gives 0 (so
    'n/a', '' and 'Varies with device' give 0); NULL stays NULL.
    """
    t = _col(text)
    head = F.ltrim(F.replace(F.substring_index(t, "-", 1), F.lit(","), F.lit("")))
    digits = F.regexp_extract(head, r"^([0-9]+)", 1)
    return (
        F.when(t.isNull(), F.lit(None).cast("bigint"))
        .when(digits == "", F.lit(0).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def type_is(app_type: str | Column, name: str) -> Column:
    """Case-insensitive, untrimmed type test: 'Game' is a GAME, 'GAME ' is not."""
    return F.upper(_col(app_type)) == F.lit(name)
