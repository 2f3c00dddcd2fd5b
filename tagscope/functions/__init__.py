"""Column expressions shared by the operators; all built-in, JVM-side functions."""

from tagscope.functions.columns import (
    date_of_server_day,
    download_lower_bound,
    is_human_author,
    one_decimal,
    server_day_of_date,
    type_is,
    week_start,
    weekday_name,
)

__all__ = [
    "date_of_server_day",
    "download_lower_bound",
    "is_human_author",
    "one_decimal",
    "server_day_of_date",
    "type_is",
    "week_start",
    "weekday_name",
]
