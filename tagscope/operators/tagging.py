"""Tag counting, admission into ``editor_tags`` and the per-editor report.

Admission rule: an app qualifies on a day when human editors linked enough
distinct tags to it on that calendar day (3 for applications, 12 for games)
and its rounded editor rating is positive.  Each package is admitted once, on
its earliest qualifying day, and never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import (
    date_of_server_day,
    is_human_author,
    server_day_of_date,
    type_is,
    weekday_name,
)
from tagscope.schemas import COUNTERS_7D, EDITOR_TAGS


def _day_start(day: int, cfg: TagConfig):
    """Timestamp literal of midnight starting a server day (no time zone)."""
    return F.lit(cfg.date_of(day)).cast("timestamp_ntz")


def human_links(tlink: DataFrame, start: int | None = None, end: int | None = None,
                cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links made by human editors, optionally limited to server days ``[start, end)``.

    The day bounds are stated on the raw ``update_date`` so that they reach the
    Parquet scan as pushed filters, and on the ``server_day`` partition column
    when the links come from the ingested, day-partitioned table.
    """
    links = tlink.filter(is_human_author("updated_by"))
    partitioned = "server_day" in tlink.columns
    if start is not None:
        links = links.filter(F.col("update_date") >= _day_start(start, cfg))
        if partitioned:
            links = links.filter(F.col("server_day") >= start)
    if end is not None:
        links = links.filter(F.col("update_date") < _day_start(end, cfg))
        if partitioned:
            links = links.filter(F.col("server_day") < end)
    return links


def human_tag_counts(tlink: DataFrame, start: int | None = None, end: int | None = None,
                     cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct human tags per (app, calendar day), credited to the smallest handle.

    Counts of different days never add up.  Repeated rows and the same tag from
    several editors count once.  Tags are counted by hash; the smallest handle, which needs sorted rows, is
    taken from the few distinct editors of each app-day.
    """
    links = human_links(tlink, start, end, cfg)
    day = server_day_of_date("update_date", cfg).alias("server_day")
    editors = links.select("target_id", day, "updated_by").distinct().groupBy("target_id", "server_day").agg(
        F.min("updated_by").alias("tagged_by"))
    return day_tag_counts(links, cfg).join(editors, ["target_id", "server_day"]).select(
        "target_id",
        "server_day",
        date_of_server_day("server_day", cfg).alias("date"),
        "number_of_tags",
        "tagged_by",
    )


def day_tag_counts(links: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct tags per (app, day) of already filtered human links, without the credited editor.

    Only hash aggregation: the string minimum behind ``tagged_by`` would turn
    both levels into sort-based aggregates over every link.
    """
    return links.groupBy("target_id", server_day_of_date("update_date", cfg).alias("server_day")).agg(
        F.count_distinct("node_id").alias("number_of_tags")
    )


def credited_editors(links: DataFrame, keys: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The smallest human handle per (app, day) of ``keys``, aggregating only those app-days' links."""
    days = links.select("target_id", server_day_of_date("update_date", cfg).alias("_day"), "updated_by")
    wanted = keys.select("target_id", F.col("server_day").alias("_day"))
    return (
        days.join(wanted, ["target_id", "_day"], "left_semi")
        .groupBy("target_id", "_day")
        .agg(F.min("updated_by").alias("tagged_by"))
        .withColumnRenamed("_day", "server_day")
    )


def meets_threshold(cfg: TagConfig = DEFAULT_CONFIG) -> Column:
    """The admission rule on a row with app_type, internal_rating and number_of_tags."""
    tags = F.col("number_of_tags")
    return (F.col("internal_rating") > 0) & (
        (type_is("app_type", "APPLICATION") & (tags >= cfg.app_threshold)) | (type_is("app_type", "GAME") & (tags >= cfg.game_threshold)))


def qualifying_rows(counts: DataFrame, catalog: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """App-days meeting the admission thresholds, with every catalog column.

    Both sides are cut down before the join: app-days below the smaller
    threshold and catalog rows that can never qualify (type, rating) are
    dropped first, so the join only sees candidates.
    """
    candidates = counts.filter(F.col("number_of_tags") >= min(cfg.app_threshold, cfg.game_threshold))
    is_app = type_is("app_type", "APPLICATION")
    is_game = type_is("app_type", "GAME")
    eligible = catalog.filter((F.col("internal_rating") > 0) & (is_app | is_game))
    joined = candidates.join(eligible, candidates["target_id"] == eligible["id"], "inner")
    return joined.filter(meets_threshold(cfg))


def qualified_tags(counts: DataFrame, catalog: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Qualifying (package, day) rows with the day's count and credited editor."""
    return qualifying_rows(counts, catalog, cfg).select(
        "package_name", "server_day", "app_type", "internal_rating", "number_of_tags", "tagged_by"
    )


def editor_tags_rows(rows: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shape qualifying rows as ``editor_tags`` rows with default flags and zero counters."""
    date = date_of_server_day("server_day", cfg)
    defaults = {c: F.lit(0).cast("bigint") for c in COUNTERS_7D}
    columns = {
        "server_day": F.col("server_day").cast("int"),
        "date": date,
        "day": weekday_name(date),
        "in_playstore": F.lit(1),
        "pie": F.lit(0),
        **defaults,
    }
    return rows.select(
        *[(columns[f.name] if f.name in columns else F.col(f.name)).cast(f.dataType).alias(f.name)
          for f in EDITOR_TAGS.fields]
    )


def earliest_rows(qualifying: DataFrame, start: int, end: int, prior: DataFrame | None = None) -> DataFrame:
    """Each package's earliest qualifying row in ``[start, end)``, packages of ``prior`` removed.

    The earliest day is picked *after* the thresholds, per package, and only
    then are packages already in ``prior`` removed; both orders give the same
    rows, but anti-joining one row per package is cheaper than all app-days.
    """
    in_range = qualifying.filter((F.col("server_day") >= start) & (F.col("server_day") < end))
    first = Window.partitionBy("package_name").orderBy("server_day")
    earliest = in_range.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1)
    if prior is not None:
        earliest = earliest.join(
            prior.select("package_name").filter(F.col("package_name").isNotNull()),
            "package_name",
            "left_anti",
        )
    return earliest


def admit(qualifying: DataFrame, start: int, end: int, prior: DataFrame | None = None,
          cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """New ``editor_tags`` rows: each package once, on its earliest qualifying day in ``[start, end)``.

    ``qualifying`` carries each app-day's ``tagged_by``.
    """
    return editor_tags_rows(earliest_rows(qualifying, start, end, prior), cfg)


def admit_from_links(links: DataFrame, catalog: DataFrame, start: int, end: int, prior: DataFrame | None = None,
                     cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """``admit`` from human links: counts by hash aggregation, editors credited only on admission days."""
    earliest = earliest_rows(qualifying_rows(day_tag_counts(links, cfg), catalog, cfg), start, end, prior)
    credited = credited_editors(links, earliest, cfg)
    return editor_tags_rows(earliest.join(credited, ["target_id", "server_day"]), cfg)


def editor_tag_report(tags: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and credited editor: admitted apps, by type and editor-rating band.

    ``total_tags`` counts apps, not tags.  Ratings 8.1 to 8.9 fall in no band.
    """
    rating = F.col("internal_rating")
    report = tags.groupBy("server_day", "tagged_by").agg(
        F.count(F.lit(1)).alias("total_tags"),
        F.count_if(type_is("app_type", "APPLICATION")).alias("apps_tagged"),
        F.count_if(type_is("app_type", "GAME")).alias("games_tagged"),
        F.count_if(rating < 7).alias("rating_1to6"),
        F.count_if((rating >= 7) & (rating <= 8)).alias("rating_7to8"),
        F.count_if(rating >= 9).alias("rating_9to10"),
    )
    date = date_of_server_day("server_day", cfg)
    return report.select(
        F.col("server_day").cast("int").alias("server_day"),
        date.alias("date"),
        weekday_name(date).alias("day"),
        "tagged_by",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("total_tags", "apps_tagged", "games_tagged", "rating_1to6", "rating_7to8", "rating_9to10")],
    )


def resume_day(tags: DataFrame, start: int) -> DataFrame:
    """One row: the day after the last stored admission day, or ``start`` when empty."""
    return tags.agg(
        F.coalesce(F.max("server_day") + 1, F.lit(start)).cast("int").alias("resume_day")
    )
