"""Explicit schemas of every input and stored table.

Inputs are always read with these schemas, never inferred, so that a drifting
extract fails loudly instead of silently changing types.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

from tagscope.config import MILESTONES

_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+([A-Z_]+)(?:\((\d+),(\d+)\))?\s*(?:,|$)")


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``name TYPE, ...`` text without needing a session."""
    fields = []
    for name, type_name, precision, scale in _FIELD.findall(spec):
        if type_name == "DECIMAL":
            data_type = T.DecimalType(int(precision), int(scale))
        else:
            data_type = _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


APPS = struct(
    "id BIGINT, packagename STRING, title STRING, apptype STRING, category STRING, "
    "internalrating DECIMAL(4,2), rating DECIMAL(3,2), size BIGINT, price DECIMAL(10,2), "
    "downloadcounttext STRING, status INT, publication_date DATE, hot INT"
)

TLINK = struct("target_id BIGINT, node_id BIGINT, update_date TIMESTAMP_NTZ, updated_by STRING")

TRACKING = struct(
    "app STRING, day INT, impression BIGINT, detail BIGINT, market BIGINT, "
    "install BIGINT, samedayuninstall BIGINT"
)

APP_CRAWLS = struct(
    "crawl_day INT, packagename STRING, downloadcounttext STRING, status INT, crawled_at TIMESTAMP_NTZ"
)

EDITOR_TAG_QUEUE = struct(
    "sheet STRING, package_name STRING, queued_by STRING, queued_on STRING, priority STRING"
)

EDITOR_TAG_QA = struct(
    "sheet STRING, package_name STRING, tagged_by STRING, reviewed_by STRING, "
    "verdict STRING, reviewed_on STRING, comment STRING"
)

INPUTS: dict[str, T.StructType] = {
    "apps": APPS,
    "tlink": TLINK,
    "tracking": TRACKING,
    "app_crawls": APP_CRAWLS,
    "editor_tag_queue": EDITOR_TAG_QUEUE,
    "editor_tag_qa": EDITOR_TAG_QA,
}

APP_CATALOG = struct(
    "id BIGINT, package_name STRING, app_type STRING, play_category STRING, "
    "internal_rating DECIMAL(3,1), play_rating DECIMAL(3,1), size BIGINT, price DECIMAL(10,2), "
    "min_downloads BIGINT, status INT, publication_date DATE, hot INT"
)

COUNTERS = ("impression", "detail", "market", "install", "uninstall")
COUNTERS_7D = tuple(f"{c}_7d" for c in COUNTERS)

EDITOR_TAGS = struct(
    "server_day INT, date DATE, day STRING, in_playstore INT, app_type STRING, package_name STRING, "
    "play_category STRING, internal_rating DECIMAL(3,1), play_rating DECIMAL(3,1), size BIGINT, "
    "price DECIMAL(10,2), min_downloads BIGINT, number_of_tags BIGINT, tagged_by STRING, pie INT, "
    "hot INT, publication_date DATE, impression_7d BIGINT, detail_7d BIGINT, market_7d BIGINT, "
    "install_7d BIGINT, uninstall_7d BIGINT"
)

EDITOR_TAG_REPORT = struct(
    "server_day INT, date DATE, day STRING, tagged_by STRING, total_tags BIGINT, apps_tagged BIGINT, "
    "games_tagged BIGINT, rating_1to6 BIGINT, rating_7to8 BIGINT, rating_9to10 BIGINT"
)

PERFORMANCE_SUMS = struct(
    "server_day INT, package_name STRING, impression BIGINT, detail BIGINT, market BIGINT, "
    "install BIGINT, uninstall BIGINT"
)

SEGMENT_METRICS = struct(
    "server_day INT, date DATE, tag_segment STRING, avg_rating DOUBLE, tag_count BIGINT, "
    "impression_7d BIGINT, install_7d BIGINT"
)

DOWNLOAD_SNAPSHOT = struct("server_day INT, package_name STRING, downloads BIGINT")

MILESTONE_COLUMNS = tuple(f"m_{m}" for m in MILESTONES)

DOWNLOAD_TRENDS = struct(
    "package_name STRING, " + ", ".join(f"{c} INT" for c in MILESTONE_COLUMNS)
)

MEASURED_DAYS = struct(
    "server_day INT, first_measured INT, last_measured INT, apps BIGINT, impression_7d BIGINT, install_7d BIGINT"
)

WEEKLY_REPORT = struct(
    "week_start DATE, tag_segment STRING, tag_count BIGINT, avg_rating DOUBLE, impression_7d BIGINT, install_7d BIGINT, "
    "install_rate DOUBLE, install_change DOUBLE"
)

CATALOG_HISTORY = struct(
    "package_name STRING, valid_from INT, valid_to INT, status INT, downloads BIGINT, crawl_days BIGINT"
)

STATE_TABLES: dict[str, T.StructType] = {
    "editor_tags": EDITOR_TAGS,
    "editor_tag_report": EDITOR_TAG_REPORT,
    "segment_metrics": SEGMENT_METRICS,
    "download_trends": DOWNLOAD_TRENDS,
    "measured_days": MEASURED_DAYS,
}
