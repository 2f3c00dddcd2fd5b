"""Data-quality and coverage reports over the inputs and the maintained tables.

Each report aggregates the large side first (map-side partial aggregation)
and joins only the aggregated rows, so a join never sees raw link or
tracking rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import download_lower_bound, server_day_of_date
from tagscope.operators.tagging import human_links, meets_threshold


def orphan_tag_links(tlink: DataFrame, apps: DataFrame) -> DataFrame:
    """Per target id missing from the catalog: links, distinct tags, first and last link time."""
    per_target = tlink.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("node_id").alias("tags"),
        F.min("update_date").alias("first_update"),
        F.max("update_date").alias("last_update"),
    )
    known = apps.select(F.col("id").alias("target_id"))
    return per_target.join(known, "target_id", "left_anti")


def unmatched_tracking_apps(tracking: DataFrame, apps: DataFrame) -> DataFrame:
    """Tracking app names matching no catalog package exactly, with rows, day span and impressions."""
    per_app = tracking.groupBy("app").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("impression").alias("impression"),
    )
    known = apps.select(F.col("packagename").alias("app"))
    return per_app.join(known, "app", "left_anti")


def download_text_lower_bound(apps: DataFrame, crawls: DataFrame) -> DataFrame:
    """Each distinct download text of catalog and crawls, its parsed lower bound and row count."""
    texts = (
        apps.select("downloadcounttext")
        .unionAll(crawls.select("downloadcounttext"))
        .groupBy(F.col("downloadcounttext").alias("download_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return texts.select(
        "download_text", download_lower_bound("download_text").alias("min_downloads"), "row_count"
    )


def editor_daily_tag_volume(tlink: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and human handle: distinct (app, tag) links and distinct apps.

    Two single-distinct levels instead of two distinct aggregates in one
    query, which Spark would plan by duplicating every row (Expand).
    """
    links = human_links(tlink, cfg=cfg).select(
        server_day_of_date("update_date", cfg).alias("server_day"), "updated_by", "target_id", "node_id"
    )
    per_app = links.groupBy("server_day", "updated_by", "target_id").agg(
        F.count_distinct("node_id").alias("_tags")
    )
    return per_app.groupBy("server_day", "updated_by").agg(
        F.sum("_tags").cast("bigint").alias("links"),
        F.count(F.lit(1)).alias("apps"),
    )


def approx_editor_tag_volume(tlink: DataFrame, log2_size: int = 14, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Like ``editor_daily_tag_volume`` with HyperLogLog sketches: one shuffle, whose rows do not grow.

    Sketches with 2^14 places err by about 0.8 % (one standard deviation) and stay sparse, and near
    exact, while a group is small.
    """
    links = human_links(tlink, cfg=cfg)
    return links.groupBy(
        server_day_of_date("update_date", cfg).alias("server_day"), "updated_by"
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("target_id", "node_id"), log2_size)).alias("links"),
        F.hll_sketch_estimate(F.hll_sketch_agg("target_id", log2_size)).alias("apps"),
    )


def queue_backlog(queue: DataFrame, admitted: DataFrame, apps: DataFrame) -> DataFrame:
    """Queued package names not admitted yet, with times queued and catalog presence."""
    name = F.col("package_name")
    queued = (
        queue.filter(name.isNotNull() & (name != ""))
        .groupBy("package_name")
        .agg(F.count(F.lit(1)).alias("times_queued"))
    )
    open_items = queued.join(admitted.select("package_name"), "package_name", "left_anti")
    catalog = apps.select(F.col("packagename").alias("package_name")).distinct().withColumn("_known", F.lit(True))
    return open_items.join(catalog, "package_name", "left").select(
        "package_name", "times_queued", F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog")
    )


def never_admitted_tagged_apps(counts: DataFrame, catalog: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Catalog apps with human tags in the counted range that qualified on none of its days, with their best day.

    ``counts`` has target_id, server_day and number_of_tags.  Whether an app was admitted shows in the same
    rows, so the tag links are read once.
    """
    tagged = counts.join(catalog, counts["target_id"] == catalog["id"], "inner")
    return tagged.groupBy("package_name", "app_type", "internal_rating").agg(
        F.count(F.lit(1)).alias("tag_days"),
        F.max("number_of_tags").alias("best_day_tags"),
        F.sum("number_of_tags").cast("bigint").alias("total_day_tags"),
        F.bool_or(F.coalesce(meets_threshold(cfg), F.lit(False))).alias("_admitted"),
    ).filter("not _admitted").drop("_admitted")


def catalog_key_violations(apps: DataFrame) -> DataFrame:
    """Catalog rows breaking the keys, each with its reason; every row of a repeated key is listed."""
    flagged = flag_catalog_keys(apps)
    return flagged.filter(F.col("reason").isNotNull()).select("id", "packagename", "reason")


def flag_catalog_keys(apps: DataFrame) -> DataFrame:
    """The catalog with a ``reason`` column: NULL for valid rows.

    Repeats are found by counting each key with a grouped aggregate and
    joining the counts back (two shuffles, one per key), never by collecting.
    """
    id_counts = apps.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_ids"))
    name_counts = (
        apps.filter(F.col("packagename").isNotNull())
        .groupBy("packagename").agg(F.count(F.lit(1)).alias("_names"))
    )
    joined = apps.join(id_counts, "id", "left").join(name_counts, "packagename", "left")
    reason = (
        F.when(F.col("id").isNull() | F.col("packagename").isNull(), F.lit("null_key"))
        .when(F.col("_ids") > 1, F.lit("duplicate_id"))
        .when(F.col("_names") > 1, F.lit("duplicate_package"))
    )
    return joined.select(*apps.columns, reason.alias("reason"))


def sheet_date(text: str | F.Column) -> F.Column:
    """A spreadsheet date typed as ISO (``2026-06-21``) or ``M/D/YYYY``; anything else is NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
        F.try_to_timestamp(t, F.lit("M/d/yyyy")),
    ).cast("date")


def queue_to_admission_latency(queue: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per queued package name: times queued, first queue date, admission day and days in between.

    Names compare exactly; NULL and empty names are skipped.  ``latency_days``
    is the admission date minus the first parseable queue date (negative when
    the package was queued after it was admitted), NULL when either is missing.
    """
    name = F.col("package_name")
    queued = (
        queue.filter(name.isNotNull() & (name != ""))
        .groupBy("package_name")
        .agg(F.count(F.lit(1)).alias("times_queued"), F.min(sheet_date("queued_on")).alias("first_queued_on"))
    )
    admissions = admitted.select("package_name", F.col("server_day").alias("admitted_day"), F.col("date").alias("_admitted"))
    joined = queued.join(admissions, "package_name", "left")
    return joined.select(
        "package_name", "times_queued", "first_queued_on", "admitted_day",
        F.datediff(F.col("_admitted"), F.col("first_queued_on")).alias("latency_days"),
    )


def crawl_status_drift(crawls: DataFrame, apps: DataFrame) -> DataFrame:
    """Per crawl day: crawls, crawls of catalog packages, and status disagreements with the catalog.

    ``status_differs`` counts crawls whose status and the catalog's are both
    known and differ; the two delisted columns split the disagreements that
    matter for listing (status 2 on one side only).  Crawls are first reduced
    to (day, package, status) counts, so a package crawled many times a day
    meets the catalog once per day and status.
    """
    per_status = crawls.groupBy("crawl_day", "packagename", "status").agg(F.count(F.lit(1)).alias("_n"))
    catalog = apps.select("packagename", F.col("status").alias("_catalog_status"), F.lit(True).alias("_known"))
    joined = per_status.join(catalog, "packagename", "left")
    crawl, cat = F.col("status"), F.col("_catalog_status")
    both = crawl.isNotNull() & cat.isNotNull()

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("bigint")

    return joined.groupBy(F.col("crawl_day").cast("int").alias("server_day")).agg(
        F.sum("_n").cast("bigint").alias("crawls"),
        rows_where(F.col("_known").isNotNull()).alias("in_catalog"),
        rows_where(both & (crawl != cat)).alias("status_differs"),
        rows_where(both & (crawl == 2) & (cat != 2)).alias("delisted_in_crawl_only"),
        rows_where(both & (crawl != 2) & (cat == 2)).alias("delisted_in_catalog_only"),
    )


def verdict_counts() -> dict[str, F.Column]:
    """Aggregates over review rows: verdicts by kind, compared trimmed and in lower case; blank ones are unrated."""
    verdict = F.coalesce(F.lower(F.trim(F.col("verdict"))), F.lit(""))
    kinds = {"passes": "pass", "fails": "fail", "redos": "redo", "unrated": ""}
    return {name: F.count_if(verdict == kind) for name, kind in kinds.items()}


def editor_qa_agreement(admitted: DataFrame, qa: DataFrame) -> DataFrame:
    """Per admission day and credited editor: apps admitted, and the reviews of those apps with their verdicts.

    A review belongs to the app it names exactly, whatever its date and editor.  Reviews are counted per app
    before they meet the admissions, so neither side repeats the other's rows.  ``same_editor`` counts
    reviews that name the credited editor, and ``pass_rate`` is the share of passes among rated reviews.
    """
    apps = admitted.select("package_name", "server_day", F.col("tagged_by").alias("editor"))
    reviews = qa.join(apps.select("package_name", "editor"), "package_name").groupBy("package_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("tagged_by") == F.col("editor")).alias("same_editor"),
        *[count.alias(name) for name, count in verdict_counts().items()])
    columns = ["reviews", "same_editor", *verdict_counts()]
    rated = F.col("passes") + F.col("fails") + F.col("redos")
    return apps.join(reviews, "package_name", "left").groupBy("server_day", F.col("editor").alias("tagged_by")).agg(
        F.count(F.lit(1)).alias("admitted_apps"), F.count("reviews").alias("reviewed_apps"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns],
    ).withColumn("pass_rate", F.when(rated > 0, F.col("passes") / rated))


def unmatched_names(sources: dict[str, DataFrame], apps: DataFrame) -> DataFrame:
    """Names that equal no catalog package, with the package they mean if only case or padding differs.

    ``sources`` has a one-column table of names each; blank names are left out.  ``candidates`` counts the
    packages that equal the name without outer spaces and with A-Z folded; two or more are not guessed between.
    """
    def folded(name: str) -> F.Column:
        return F.translate(F.trim(F.col(name)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    counts = None
    for source, names in sources.items():
        found = names.toDF("name").filter(F.trim("name") != "").groupBy("name").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(source).alias("source"), "name", "row_count")
        counts = found if counts is None else counts.union(found)
    packages = apps.select("packagename").distinct()
    meant = packages.groupBy(folded("packagename").alias("_folded")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("packagename").alias("package_name"))
    unmatched = counts.join(packages, F.col("name") == F.col("packagename"), "left_anti").withColumn("_folded", folded("name"))
    return unmatched.join(meant, "_folded", "left").select(
        "source", "name", "row_count", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("package_name")).alias("package_name"))
