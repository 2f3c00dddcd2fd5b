"""Streaming jobs: tag links, tracking rows and catalog crawls arriving as files.

Each job reads its source as a file stream with the input's explicit schema and merges every micro-batch
into the stored tables (no watermark: late and back-dated rows are never dropped).
``trigger(availableNow=True)`` processes what has arrived and stops, so a scheduler can run the jobs as a
catch-up; a restart resumes from the checkpoint.

The ``(spark, tables_dir)`` functions replay an input table as a stream into
a fresh store and return the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import date_of_server_day, is_human_author, server_day_of_date
from tagscope.operators import downloads as dl
from tagscope.operators import enrichment, performance, segments, tagging
from tagscope.operators.catalog import app_catalog
from tagscope.plans.refresh import admissions
from tagscope.schemas import (
    DOWNLOAD_TRENDS,
    EDITOR_TAG_REPORT,
    EDITOR_TAGS,
    INPUTS,
    struct,
)
from tagscope.sources.store import TableStore
from tagscope.sources.tables import Inputs, stream_glob, table_path
from tagscope.sources.workspace import cut_lineage, run_folder
from tagscope.streaming.sinks import merge_days, run_until_caught_up

START = DEFAULT_CONFIG.start_day
TODAY = DEFAULT_CONFIG.as_of_day

HUMAN_LINKS = struct("target_id BIGINT, server_day INT, node_id BIGINT, tagged_by STRING")
HUMAN_TAG_COUNTS = struct("target_id BIGINT, server_day INT, date DATE, number_of_tags BIGINT, tagged_by STRING")
APP_DAY_FUNNEL = struct(
    "app STRING, day INT, row_count BIGINT, impression BIGINT, detail BIGINT, market BIGINT, "
    "install BIGINT, uninstall BIGINT"
)


def read_stream(spark: SparkSession, source: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of input table ``name`` at ``source`` (a folder or glob), with its schema."""
    reader = spark.readStream.schema(INPUTS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# --- what a batch adds to the stored days -------------------------------------------------------

def merge_links(store: TableStore, links: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage the human links of a batch and the tag counts of their days; returns the apps that got links."""
    new = cut_lineage(links.filter(is_human_author("updated_by")).groupBy(
        "target_id", server_day_of_date("update_date", cfg).alias("server_day"), "node_id").agg(F.min("updated_by").alias("tagged_by")))
    days = merge_days(store, "human_links", new, HUMAN_LINKS, "server_day", ["target_id", "server_day", "node_id"], F.min)
    if days:
        counts = store.read_days("human_links", HUMAN_LINKS, days, staged=True).groupBy("target_id", "server_day").agg(
            F.count(F.lit(1)).alias("number_of_tags"), F.min("tagged_by").alias("tagged_by"))
        store.stage_days("human_tag_counts", counts.select(
            "target_id", "server_day", date_of_server_day("server_day", cfg).alias("date"), "number_of_tags", "tagged_by"))
    return new.select("target_id").distinct()


def merge_usage(store: TableStore, rows: DataFrame) -> tuple[DataFrame, list[int]]:
    """Stage the counters of a batch of tracking rows; returns its (app, day) sums and its days."""
    new = cut_lineage(performance.app_day_funnel(rows))
    return new, merge_days(store, "app_day_funnel", new, APP_DAY_FUNNEL, "day", ["app", "day"], F.sum)


def admitted_again(store: TableStore, touched: DataFrame, catalog: DataFrame, stored: DataFrame, start: int, end: int,
                   cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """``stored`` admissions with those of the ``touched`` apps decided anew from all their counts.

    A late link can make an earlier day qualify, which moves the admission.
    """
    counts = store.read_days("human_tag_counts", HUMAN_TAG_COUNTS, range(start, end), staged=True).join(touched, "target_id", "left_semi")
    decided = tagging.admit(tagging.qualifying_rows(counts, catalog, cfg), start, end, None, cfg)
    packages = catalog.join(touched, catalog["id"] == touched["target_id"], "left_semi").select("package_name")
    return stored.join(packages, "package_name", "left_anti").select(*EDITOR_TAGS.fieldNames()).unionByName(decided)


# --- jobs -----------------------------------------------------------------------------------------

def stream_human_tag_counts(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                            cfg: TagConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``human_tag_counts`` current from a tag-link stream; returns the stored counts."""
    links = read_stream(spark, source, "tlink", files_per_trigger)
    run_until_caught_up(links, store, checkpoint, "human_tag_counts", lambda batch: merge_links(store, batch, cfg))
    return store.read_days("human_tag_counts", HUMAN_TAG_COUNTS)


def stream_tag_admission(spark: SparkSession, source: str, apps: DataFrame, store: TableStore, checkpoint: str,
                         start: int, end: int, cfg: TagConfig = DEFAULT_CONFIG,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``editor_tags`` and ``editor_tag_report`` current as tag links stream in.

    Only apps that a micro-batch touches are decided anew.  Both tables are committed together, so
    ``package_name`` is unique at every point the tables are read.
    """
    catalog = app_catalog(apps)

    def apply(batch: DataFrame) -> None:
        touched = merge_links(store, batch, cfg)
        store.stage("editor_tags", admitted_again(store, touched, catalog, store.read("editor_tags", EDITOR_TAGS), start, end, cfg))
        store.stage("editor_tag_report", tagging.editor_tag_report(store.staged("editor_tags", EDITOR_TAGS), cfg))

    run_until_caught_up(read_stream(spark, source, "tlink", files_per_trigger), store, checkpoint, "tag_admission", apply)
    return store.read("editor_tags", EDITOR_TAGS)


def stream_app_day_funnel(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``app_day_funnel`` current from a tracking stream; returns the stored table."""
    rows = read_stream(spark, source, "tracking", files_per_trigger)
    run_until_caught_up(rows, store, checkpoint, "app_day_funnel", lambda batch: merge_usage(store, batch))
    return store.read_days("app_day_funnel", APP_DAY_FUNNEL)


def stream_seven_day_performance(spark: SparkSession, source: str, cohorts: DataFrame, store: TableStore,
                                 checkpoint: str, last_cohort: int, cfg: TagConfig = DEFAULT_CONFIG,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Seven-day sums of the admitted apps, filled from a tracking stream as windows complete.

    Each micro-batch restates the apps that it has traffic of, from the stored daily sums, and writes them
    into the stored ``editor_tags``, which start as ``cohorts``.  Returns the sums of the cohorts up to ``last_cohort``.
    """
    if not store.has("editor_tags"):
        with store.transaction():
            store.stage("editor_tags", cohorts)

    def apply(batch: DataFrame) -> None:
        new, _ = merge_usage(store, batch)
        tags = store.read("editor_tags", EDITOR_TAGS)
        store.stage("editor_tags", measured_again(store, tags, new.select(F.col("app").alias("package_name")), last_cohort, cfg))

    run_until_caught_up(read_stream(spark, source, "tracking", files_per_trigger), store, checkpoint, "seven_day_performance", apply)
    return store.read("editor_tags", EDITOR_TAGS).filter(F.col("server_day") <= last_cohort).select(
        "server_day", "package_name", *[F.col(f"{c}_7d").alias(c) for c in performance.TRACKING_COUNTER])


def measured_again(store: TableStore, tags: DataFrame, packages: DataFrame, last_cohort: int,
                   cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """``tags`` with the counters of some ``packages`` summed anew from the stored daily sums of their seven days."""
    due = cut_lineage(tags.filter(F.col("server_day") <= last_cohort).join(packages.distinct(), "package_name", "left_semi")
                      .select("server_day", "package_name"))
    days = performance.window_days((row[0] for row in due.select("server_day").distinct().collect()), cfg)
    funnel = store.read_days("app_day_funnel", APP_DAY_FUNNEL, days, staged=True)
    return performance.merge_performance(tags, performance.seven_day_totals(due, funnel, None, last_cohort, cfg))


def stream_download_milestones(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                               cfg: TagConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``download_trends`` current from a crawl stream (earliest matching crawl day per milestone)."""
    names = [dl.milestone_column(m) for m in cfg.milestones]

    def apply(batch: DataFrame) -> None:
        stored = store.read("download_trends", DOWNLOAD_TRENDS).select("package_name", *[F.nullif(c, F.lit(0)).alias(c) for c in names])
        both = stored.unionByName(dl.first_milestone_days(dl.listed_crawls(batch), cfg)).groupBy("package_name").agg(
            *[F.coalesce(F.min(c), F.lit(0)).alias(c) for c in names])
        store.stage("download_trends", both)

    run_until_caught_up(read_stream(spark, source, "app_crawls", files_per_trigger), store, checkpoint, "download_milestones", apply)
    return store.read("download_trends", DOWNLOAD_TRENDS)


# --- the nightly tables, live -------------------------------------------------------------------

def keep_tables_live(inputs: Inputs, links: str, usage: str, store: TableStore, checkpoint: str, start: int, today: int,
                     cfg: TagConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None) -> DataFrame:
    """Carry on the tables of a nightly ``store`` from streams of tag links and tracking; returns ``editor_tags``.

    ``inputs`` has the rows that the stored tables were made of.  On the first start their links and tracking
    are reduced to days once; from then on only arriving files are read.  Both sources feed one stream, so
    each commit takes in both, and which one is ahead makes no difference.  Late links can admit an app or
    move its admission to an earlier day, and its counters follow.  The result equals a nightly run for
    ``today`` from empty state over all rows.
    """
    spark, catalog, last = inputs.spark, app_catalog(inputs.apps), cfg.last_mature_day(today)
    if not any(name.startswith(("human_links/", "app_day_funnel/")) for name in store.versions()):
        with store.transaction():
            touched = merge_links(store, inputs.tlink, cfg)
            merge_usage(store, inputs.tracking)
            _restate(store, inputs, catalog, touched, store.read("editor_tags", EDITOR_TAGS).select("package_name"), start, today, last, cfg)

    def apply(batch: DataFrame) -> None:
        touched = merge_links(store, batch.filter("link is not null").select("link.*"), cfg)
        new, _ = merge_usage(store, batch.filter("usage is not null").select("usage.*"))
        _restate(store, inputs, catalog, touched, new.select(F.col("app").alias("package_name")), start, today, last, cfg)

    sources = {"link": read_stream(spark, links, "tlink", files_per_trigger), "usage": read_stream(spark, usage, "tracking", files_per_trigger)}
    packed = [rows.select(F.struct(*rows.columns).alias(name)) for name, rows in sources.items()]
    run_until_caught_up(packed[0].unionByName(packed[1], allowMissingColumns=True), store, checkpoint, "live_tables", apply)
    return store.read("editor_tags", EDITOR_TAGS)


def _restate(store: TableStore, inputs: Inputs, catalog: DataFrame, touched: DataFrame, used: DataFrame, start: int, today: int,
             last: int, cfg: TagConfig) -> None:
    """Stage the tables after links of the ``touched`` apps and traffic of the ``used`` packages came in."""
    old = store.read("editor_tags", EDITOR_TAGS)
    tags, moved = performance.keep_counters(admitted_again(store, touched, catalog, old, start, today, cfg), old)
    tags = enrichment.store_status(enrichment.pie_flags(tags, inputs.editor_tag_queue, start), inputs.apps)
    store.stage("editor_tags", measured_again(store, tags, used.union(moved.select("package_name")), last, cfg))
    tags = store.staged("editor_tags", EDITOR_TAGS)
    store.stage("editor_tag_report", tagging.editor_tag_report(tags, cfg))
    store.stage("segment_metrics", segments.segment_metrics(inputs.spark, tags, start, today, cfg=cfg))


# --- entry points over a folder of tables -----------------------------------------------------

def _fresh(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    folder = run_folder(spark, label)
    return TableStore(spark, f"{folder}/tables"), f"{folder}/checkpoint"


def streaming_human_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human tag counts per app and day, maintained from the tag links replayed as a stream."""
    store, checkpoint = _fresh(spark, "stream-counts")
    return stream_human_tag_counts(spark, stream_glob(table_path(tables_dir, "tlink")), store, checkpoint)


def streaming_tag_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``editor_tags`` admissions maintained from the tag links replayed as a stream."""
    store, checkpoint = _fresh(spark, "stream-admission")
    apps = Inputs(spark, tables_dir).apps
    return stream_tag_admission(
        spark, stream_glob(table_path(tables_dir, "tlink")), apps, store, checkpoint, START, TODAY
    )


def streaming_editor_tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The editor report maintained alongside the streamed admissions."""
    store, checkpoint = _fresh(spark, "stream-report")
    apps = Inputs(spark, tables_dir).apps
    stream_tag_admission(spark, stream_glob(table_path(tables_dir, "tlink")), apps, store, checkpoint, START, TODAY)
    return store.read("editor_tag_report", EDITOR_TAG_REPORT)


def streaming_app_day_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel per app maintained from the tracking rows replayed as a stream."""
    store, checkpoint = _fresh(spark, "stream-funnel")
    return stream_app_day_funnel(spark, stream_glob(table_path(tables_dir, "tracking")), store, checkpoint)


def streaming_seven_day_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day sums of the window's admitted apps from the tracking rows replayed as a stream."""
    store, checkpoint = _fresh(spark, "stream-performance")
    cohorts = admissions(Inputs(spark, tables_dir), START, TODAY)
    return stream_seven_day_performance(
        spark, stream_glob(table_path(tables_dir, "tracking")), cohorts, store, checkpoint,
        DEFAULT_CONFIG.last_mature_day(TODAY),
    )


def streaming_download_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download trends maintained from the catalog crawls replayed as a stream."""
    store, checkpoint = _fresh(spark, "stream-milestones")
    return stream_download_milestones(spark, stream_glob(table_path(tables_dir, "app_crawls")), store, checkpoint)
