"""The daily refresh of the four maintained tables, and its halves.

One run, for a given ``today``:

1. tagging   -- admit packages that first qualified on a day in
                ``[resume, today)``, where resume is the day after the last
                stored admission day (or ``start`` for an empty table);
2. enrichment -- flag queued packages from the resume day on, and delisted apps;
3. measuring -- measure each matured cohort (through ``today - lag``) once and
                keep a record of it; late tracking rows make it pending again;
4. reports   -- rebuild the editor report and segment metrics of every day
                that changed or is missing;
5. trends    -- snapshot yesterday's catalog downloads into the trends.

Everything is set-based: the number of Spark jobs does not grow with the
number of days caught up, packages or milestones.  The report and segment
metrics stay small at any data size (days x editors, days x 6), so they are
stored unpartitioned and overwritten by day logically (``rebuild_by_day``).  Only day numbers and
one sum for each day reach the driver, and they become literal filters that prune the tag-link and tracking scans.  Every table is
written as a new version and all four become visible together, after the
consistency checks pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.operators import downloads as dl
from tagscope.operators import enrichment, performance, segments, tagging
from tagscope.operators.catalog import app_catalog
from tagscope.schemas import (
    DOWNLOAD_TRENDS,
    EDITOR_TAG_REPORT,
    EDITOR_TAGS,
    MEASURED_DAYS,
    SEGMENT_METRICS,
    TRACKING,
)
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs
from tagscope.sources.workspace import cut_lineage, run_folder


class ConsistencyError(RuntimeError):
    """A refresh produced tables that break their laws; nothing was committed."""


def admissions(inputs: Inputs, start: int, end: int, prior: DataFrame | None = None,
               cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """New ``editor_tags`` rows for qualifying days in ``[start, end)``, excluding ``prior`` packages."""
    links = tagging.human_links(inputs.tlink, start, end, cfg)
    return tagging.admit_from_links(links, app_catalog(inputs.apps), start, end, prior, cfg)


def stored_day_span(tags: DataFrame, start: int) -> tuple[int, int]:
    """(resume day, first day of the stored and future rows) as Python ints, in one small job."""
    row = tags.agg(F.max("server_day").alias("last"), F.min("server_day").alias("first")).first()
    if row["last"] is None:
        return start, start
    return row["last"] + 1, min(start, row["first"])


def catch_up(inputs: Inputs, prior: DataFrame, start: int, today: int,
             cfg: TagConfig = DEFAULT_CONFIG) -> tuple[DataFrame, int]:
    """Prior rows plus admissions from the resume day through yesterday; returns (tags, resume)."""
    resume, _ = stored_day_span(prior, start)
    return prior.unionByName(admissions(inputs, resume, today, prior, cfg)), resume


def measure(spark: SparkSession, tags: DataFrame, tracking: DataFrame, today: int,
            cfg: TagConfig = DEFAULT_CONFIG) -> tuple[DataFrame, tuple[int, int] | None]:
    """Re-measure the pending cohorts; returns the updated tags and the measured day range."""
    pending = performance.pending_days(spark, tags, today, cfg)
    bounds = pending.agg(F.min("server_day").alias("lo"), F.max("server_day").alias("hi")).first()
    if bounds["lo"] is None:
        return tags, None
    lo, hi = bounds["lo"], bounds["hi"]
    sums = performance.seven_day_performance(tags, tracking, lo, hi, cfg)
    return performance.merge_performance(tags, sums), (lo, hi)


def current_tags(inputs: Inputs, start: int, today: int, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``editor_tags`` that a first daily run would store, as one lazy plan that writes nothing."""
    tags = enrichment.pie_flags(admissions(inputs, start, today, cfg=cfg), inputs.editor_tag_queue, start)
    tags = enrichment.store_status(tags, inputs.apps)
    sums = performance.seven_day_performance(tags, inputs.tracking, start, cfg.last_mature_day(today), cfg)
    return performance.merge_performance(tags, sums)


@dataclass(frozen=True)
class PreparedDays:
    """What tag links and tracking say about a span of days, worked out once for many runs.

    qualifying  app-days that meet the admission rule, with catalog values and the credited editor
    funnel      usage counters summed per app and day
    """

    qualifying: DataFrame
    funnel: DataFrame


def prepare_days(inputs: Inputs, folder: str, start: int, end: int, cfg: TagConfig = DEFAULT_CONFIG) -> PreparedDays:
    """Work out days ``[start, end)`` and keep the result under ``folder``, which all executors share."""
    spark, links = inputs.spark, tagging.human_links(inputs.tlink, start, end, cfg)
    rows = tagging.qualifying_rows(tagging.day_tag_counts(links, cfg), app_catalog(inputs.apps), cfg)
    credited = tagging.credited_editors(links, rows, cfg)
    parts = {
        "qualifying": rows.join(credited, ["target_id", "server_day"]),
        "funnel": performance.app_day_funnel(inputs.tracking, start + 1, end - 1),
    }
    for name, part in parts.items():
        part.write.parquet(f"{folder}/{name}")
    return PreparedDays(**{name: spark.read.schema(part.schema).parquet(f"{folder}/{name}") for name, part in parts.items()})


@dataclass
class RefreshedTags:
    """``editor_tags`` after tagging, enrichment and measuring, with what changed."""

    tags: DataFrame
    first_changed: int
    first_day: int
    measured: list[int]
    stored_days: dict[str, set[int]]


def refresh_editor_tags(inputs: Inputs, store: TableStore, start: int, today: int, cfg: TagConfig = DEFAULT_CONFIG,
                        prepared: PreparedDays | None = None, tracking: DataFrame | None = None,
                        arrived: Iterable[int] = ()) -> RefreshedTags:
    """Steps 1-3 of the refresh as one lazy DataFrame.

    One small job finds the days of every stored table and the impressions of each cohort, a few
    numbers per day.  A matured cohort is measured if it is neither on record nor has impressions (from a
    state without a record), or if tracking rows of its seven days are among those that ``arrived``.  No
    other day of tracking is read, so a cohort without traffic costs nothing once it was measured.

    Joins with ``editor_tags`` are merge joins: a broadcast would bring the tables to the driver in every run.
    """
    prior = store.read("editor_tags", EDITOR_TAGS)
    tables = {"editor_tag_report": EDITOR_TAG_REPORT, "segment_metrics": SEGMENT_METRICS, "measured_days": MEASURED_DAYS}
    days = prior.select(F.lit("editor_tags").alias("table"), "server_day", "impression_7d")
    for name, schema in tables.items():
        days = days.unionByName(store.read(name, schema).select(
            F.lit(name).alias("table"), "server_day", F.lit(0).cast("bigint").alias("impression_7d")))
    impressions: dict[str, dict[int, int]] = {name: {} for name in ("editor_tags", *tables)}
    for table, day, total in days.groupBy("table", "server_day").agg(F.sum("impression_7d")).collect():
        impressions[table][day] = total
    cohorts_seen = impressions["editor_tags"]
    resume, last_mature = max(cohorts_seen) + 1 if cohorts_seen else start, cfg.last_mature_day(today)
    late = {day - k for day in arrived for k in range(1, cfg.window_days + 1)}
    pending = {day for day, total in cohorts_seen.items() if day in late or total == 0 and day not in impressions["measured_days"]}
    pending = sorted(day for day in pending | set(range(resume, last_mature + 1)) if cfg.measure_floor <= day <= last_mature)

    if prepared is None:
        new = admissions(inputs, resume, today, prior.hint("merge"), cfg)
    else:
        new = tagging.admit(prepared.qualifying, resume, today, prior.hint("merge"), cfg)
    cohorts = prior
    if resume <= last_mature:  # some new rows are measured at once, so they are read twice
        new = cut_lineage(new)
        cohorts = prior.unionByName(new)
    tags = enrichment.pie_flags(prior.unionByName(new).hint("merge"), inputs.editor_tag_queue, resume)
    tags = enrichment.store_status(tags.hint("merge"), inputs.apps)
    if pending:
        cohorts, needed = cohorts.filter(F.col("server_day").isin(pending)).hint("merge"), F.col("day").isin(performance.window_days(pending, cfg))
        if prepared is None:
            rows = (inputs.tracking if tracking is None else tracking).filter(needed)
            sums = performance.seven_day_performance(cohorts, rows, pending[0], pending[-1], cfg)
        else:
            sums = performance.seven_day_totals(cohorts, prepared.funnel.filter(needed), pending[0], pending[-1], cfg)
        tags = performance.merge_performance(tags.hint("merge"), sums)
    return RefreshedTags(tags, min([resume, *pending]), min([start, *cohorts_seen]), pending,
                         {name: set(found) for name, found in impressions.items()})


def rebuild_by_day(stored: DataFrame, rebuilt: DataFrame, first: int, end: int, also: set[int] = frozenset()) -> DataFrame:
    """Stored rows with those of days ``[first, end)`` and of the days ``also`` replaced by the rebuilt ones."""
    day = F.col("server_day")
    changed = (day >= first) & (day < end)
    if also:
        changed |= day.isin(sorted(also))
    return stored.filter(~changed).unionByName(rebuilt.filter(changed))


def consistency_checks(tags: DataFrame, report: DataFrame, metrics: DataFrame) -> DataFrame:
    """Violations of the laws of the stored tables, one row per check (0 on a correct refresh).

    duplicate_package  editor_tags rows whose package occurs more than once (rows minus distinct)
    type_split         report rows where applications plus games differ from the total
    report_total       days whose report total differs from their editor_tags row count
    segment_split      days whose Editor plus PIE counts differ from Total
    """
    table = F.col("_table")
    facts = (
        tags.select(F.lit("tags").alias("_table"), "server_day", F.lit(1).alias("_total"), F.lit(0).alias("_parts"))
        .unionByName(report.select(F.lit("report").alias("_table"), "server_day", F.col("total_tags").alias("_total"),
                                   (F.col("apps_tagged") + F.col("games_tagged")).alias("_parts")))
        .unionByName(metrics.select(
            F.lit("metrics").alias("_table"), "server_day",
            F.when(F.col("tag_segment") == "Total", F.col("tag_count")).alias("_total"),
            F.when(F.col("tag_segment").isin("Editor", "PIE"), F.col("tag_count")).alias("_parts")))
    )

    def total(name: str, column: str) -> Column:
        return F.sum(F.when(table == name, F.col(column)))

    by_day = facts.groupBy("server_day").agg(
        F.count_if((table == "report") & (F.col("_total") != F.col("_parts"))).alias("type_split"),
        (F.coalesce(total("tags", "_total"), F.lit(0)) != F.coalesce(total("report", "_total"), F.lit(0)))
        .cast("bigint").alias("report_total"),
        (~total("metrics", "_total").eqNullSafe(total("metrics", "_parts"))).cast("bigint").alias("segment_split"),
    )
    packages = tags.groupBy("package_name").agg(
        (F.count(F.lit(1)) - F.count(F.col("package_name")).cast("boolean").cast("bigint")).alias("duplicate_package"))
    none = F.lit(0).cast("bigint")
    names = ("duplicate_package", "type_split", "report_total", "segment_split")
    found = packages.select("duplicate_package", *[none.alias(c) for c in names[1:]]).unionByName(
        by_day.select(none.alias("duplicate_package"), *names[1:]))
    return found.agg(*[F.coalesce(F.sum(c), none).alias(c) for c in names]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations")) for c in names])))


def _require_consistent(checks: DataFrame) -> None:
    failed = checks.filter(F.col("violations") != 0).collect()
    if failed:
        raise ConsistencyError(
            "refresh not committed, checks failed: "
            + ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        )


def _deliver(store: TableStore, delivery: DataFrame) -> tuple[DataFrame, list[int]]:
    """Add tracking rows to those in the store; returns all of them and the days of the new ones."""
    name = f"tracking/{uuid.uuid4().hex}"
    store.stage(name, delivery.select(*TRACKING.fieldNames()).repartitionByRange("day", "app").sortWithinPartitions("day"))
    new = store.staged(name, TRACKING)
    return store.read_days("tracking", TRACKING).unionByName(new), [row[0] for row in new.select("day").distinct().collect()]


def daily_refresh(spark: SparkSession, inputs: Inputs, store: TableStore, today: int,
                  start: int | None = None, cfg: TagConfig = DEFAULT_CONFIG,
                  prune_delisted: bool = False, prepared: PreparedDays | None = None,
                  delivery: DataFrame | None = None) -> DataFrame:
    """Run the daily job for ``today`` against ``store``; returns the committed ``editor_tags``.

    ``start`` is used only when the stored ``editor_tags`` is empty.  Rerunning
    with the same inputs and ``today`` changes no table; a run resumed from the
    state of an earlier ``today`` gives the same ``editor_tags`` as one run.
    ``prepared`` days, if they cover the run, stand in for the tag links and tracking.

    Tracking that comes in deliveries is kept in the store: ``delivery`` has the new rows, and cohorts that
    were measured without them are measured again.  Once there are any, they replace the tracking of ``inputs``.

    Independent writes are submitted as concurrent Spark jobs: the download
    trends do not depend on the tag tables, and the report, segment metrics and record of measured days
    only depend on the staged ``editor_tags``.
    """
    start = cfg.start_day if start is None else start
    with store.transaction():
        with ThreadPoolExecutor(max_workers=4, thread_name_prefix="tagscope-refresh") as pool:
            trends_written = pool.submit(_stage_trends, store, inputs, today, cfg, prune_delisted)

            tracking, arrived = None, []
            if delivery is not None:
                tracking, arrived = _deliver(store, delivery)
            elif any(name.startswith("tracking/") for name in store.versions()):
                tracking = store.read_days("tracking", TRACKING)
            refreshed = refresh_editor_tags(inputs, store, start, today, cfg, prepared, tracking, arrived)
            store.stage("editor_tags", refreshed.tags)
            tags = store.staged("editor_tags", EDITOR_TAGS)
            report_written = pool.submit(_stage_report, store, tags, refreshed, today, cfg)
            metrics_written = pool.submit(_stage_metrics, spark, store, tags, refreshed, today, cfg)
            days_written = pool.submit(_stage_measured, store, tags, refreshed, today)
            for written in (trends_written, report_written, metrics_written, days_written):
                written.result()

        checks = consistency_checks(
            tags,
            store.staged("editor_tag_report", EDITOR_TAG_REPORT),
            store.staged("segment_metrics", SEGMENT_METRICS),
        )
        _require_consistent(checks)
    return store.read("editor_tags", EDITOR_TAGS)


def _stage_measured(store: TableStore, tags: DataFrame, refreshed: RefreshedTags, today: int) -> None:
    """The record of measured cohorts, if this run measured any."""
    if refreshed.measured:
        record = store.read("measured_days", MEASURED_DAYS)
        store.stage("measured_days", performance.record_measured(record, tags, refreshed.measured, today).coalesce(1))


def _stage_trends(store: TableStore, inputs: Inputs, today: int, cfg: TagConfig, prune: bool) -> None:
    """Yesterday's catalog snapshot applied to the stored trends."""
    trends = dl.apply_snapshots(
        store.read("download_trends", DOWNLOAD_TRENDS), dl.download_snapshot(inputs.apps, today - 1), cfg
    )
    if prune:
        trends = dl.prune_delisted(trends, inputs.apps)
    store.stage("download_trends", trends)


def _stage_report(store: TableStore, tags: DataFrame, refreshed: RefreshedTags, today: int, cfg: TagConfig) -> None:
    """Report rows of changed or missing days rebuilt; other days kept."""
    stored, days = store.read("editor_tag_report", EDITOR_TAG_REPORT), refreshed.stored_days
    missing = {day for day in days["editor_tags"] - days["editor_tag_report"] if day < refreshed.first_changed or day >= today}
    report = tagging.editor_tag_report(tags, cfg)
    store.stage("editor_tag_report", rebuild_by_day(stored, report, refreshed.first_changed, today, missing))


def _stage_metrics(spark: SparkSession, store: TableStore, tags: DataFrame, refreshed: RefreshedTags, today: int,
                   cfg: TagConfig) -> None:
    """Segment rows of changed or missing days up to ``today`` rebuilt; other days kept."""
    stored, first = store.read("segment_metrics", SEGMENT_METRICS), refreshed.first_changed
    missing = set(range(refreshed.first_day, min(first, today))) - refreshed.stored_days["segment_metrics"]
    rebuilt = segments.segment_metrics(spark, tags, min([first, *missing]), today, cfg=cfg)
    store.stage("segment_metrics", rebuild_by_day(stored, rebuilt, first, today, missing))


def daily_refresh_series(spark: SparkSession, inputs: Inputs, store: TableStore, first_today: int,
                         last_today: int, start: int | None = None,
                         cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the daily job for each ``today`` in ``[first_today, last_today]``, in order.

    Each run resumes from the tables the previous run committed, as a
    scheduler backfilling missed days would.  Links and tracking of the whole span are reduced to
    app-days once, so that a run reads only the few rows of its own days.
    """
    stored = store.read("editor_tags", EDITOR_TAGS).agg(F.min("server_day")).first()[0]
    first = min(day for day in (cfg.start_day if start is None else start, stored) if day is not None)
    prepared = prepare_days(inputs, run_folder(spark, "days"), first, last_today, cfg)
    for today in range(first_today, last_today + 1):
        daily_refresh(spark, inputs, store, today, start, cfg, prepared=prepared)
    return store.read("editor_tags", EDITOR_TAGS)


def tag_ingest_catchup(spark: SparkSession, inputs: Inputs, store: TableStore, today: int,
                       start: int | None = None, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tagging half: append new admissions and write the report of each caught-up day.

    Returns the report rows of days ``[resume, today)``; stored rows of earlier
    days are untouched.
    """
    start = cfg.start_day if start is None else start
    prior = store.read("editor_tags", EDITOR_TAGS)
    tags, resume = catch_up(inputs, prior, start, today, cfg)
    with store.transaction():
        store.stage("editor_tags", tags)
        tags = store.staged("editor_tags", EDITOR_TAGS)
        stored_report = store.read("editor_tag_report", EDITOR_TAG_REPORT)
        report = rebuild_by_day(stored_report, tagging.editor_tag_report(tags, cfg), resume, today)
        store.stage("editor_tag_report", report)
    return store.read("editor_tag_report", EDITOR_TAG_REPORT).filter(
        (F.col("server_day") >= resume) & (F.col("server_day") < today)
    )


def tag_performance_backfill(spark: SparkSession, inputs: Inputs, store: TableStore, today: int,
                             cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """The measuring half: measure the pending cohorts and upsert the counters into ``editor_tags``."""
    tags = store.read("editor_tags", EDITOR_TAGS)
    measured, _ = measure(spark, tags, inputs.tracking, today, cfg)
    with store.transaction():
        store.stage("editor_tags", measured)
    return store.read("editor_tags", EDITOR_TAGS)


def download_trends_refresh(spark: SparkSession, inputs: Inputs, store: TableStore, today: int,
                            cfg: TagConfig = DEFAULT_CONFIG, prune_delisted: bool = False) -> DataFrame:
    """The trends half: keep yesterday's catalog snapshot, register new packages and stamp milestones."""
    snapshot = dl.download_snapshot(inputs.apps, today - 1)
    with store.transaction():
        store.stage_days("download_snapshots", snapshot)
        trends = dl.apply_snapshots(store.read("download_trends", DOWNLOAD_TRENDS), snapshot, cfg)
        if prune_delisted:
            trends = dl.prune_delisted(trends, inputs.apps)
        store.stage("download_trends", trends)
    return store.read("download_trends", DOWNLOAD_TRENDS)


def segment_metrics_report(spark: SparkSession, store: TableStore, start: int, today: int,
                           cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild the six segment metrics of ``[start, today)`` from the stored ``editor_tags``."""
    tags = store.read("editor_tags", EDITOR_TAGS)
    stored = store.read("segment_metrics", SEGMENT_METRICS)
    metrics = rebuild_by_day(stored, segments.segment_metrics(spark, tags, start, today, cfg=cfg), start, today)
    with store.transaction():
        store.stage("segment_metrics", metrics)
    return store.read("segment_metrics", SEGMENT_METRICS).filter(
        (F.col("server_day") >= start) & (F.col("server_day") < today)
    )


def editor_tags_incremental(spark: SparkSession, inputs: Inputs, store: TableStore, today: int,
                            start: int | None = None, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append admissions from the resume day through yesterday to the stored ``editor_tags``."""
    start = cfg.start_day if start is None else start
    tags, _ = catch_up(inputs, store.read("editor_tags", EDITOR_TAGS), start, today, cfg)
    with store.transaction():
        store.stage("editor_tags", tags)
    return store.read("editor_tags", EDITOR_TAGS)
