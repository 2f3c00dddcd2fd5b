"""How tags, apps and taggers relate: tags used together, apps tagged alike, tags worth their while.

All of them start from distinct (app, tag) pairs, so repeated links and several editors setting one tag
change nothing.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from tagscope.config import DEFAULT_CONFIG, TagConfig
from tagscope.functions import is_human_author, server_day_of_date
from tagscope.operators.tagging import human_links
from tagscope.schemas import COUNTERS
from tagscope.sources.workspace import cut_lineage

# The function that compares apps travels to the executors whole, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tags of one app that a task pairs with its other tags; a heavily tagged app is dealt over several tasks.
BLOCK_TAGS = 256
# Apps of one tag that are compared at once, the tags of an app under which it is looked for, and the rows of a task.
BLOCK_APPS = 512
INDEXED_TAGS = 32
LISTED_APPS = 1 << 15
# Cells of a table of tags by tags that a task holds, the tasks that share the table at least, and the rows summed at once.
TABLE_CELLS = 1 << 23
TABLE_TASKS = 32
SUMMED_TAGS = 2048


def app_tags(tlink: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (target_id, node_id) that human editors linked, on any day."""
    return human_links(tlink, cfg=cfg).select("target_id", "node_id").distinct()


def related_tags(pairs: DataFrame) -> DataFrame:
    """Each two tags that some app carries both of, with the apps that carry both, the one, and the other.

    ``pairs`` has distinct target_id and node_id.  ``similarity`` is the share of apps with both among those
    with either.  Tags of one app are dealt into blocks of BLOCK_TAGS on one side of the join and copied to
    every block on the other, so an app with thousands of tags is spread over many tasks.
    """
    pairs = cut_lineage(pairs)
    blocks = pairs.groupBy("target_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TAGS).alias("_blocks"))
    dealt = pairs.join(blocks.filter("_blocks > 1"), "target_id", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    one = dealt.select("target_id", F.col("node_id").alias("tag_a"), F.pmod(F.xxhash64("node_id"), "_blocks").alias("_block"))
    other = dealt.select("target_id", F.col("node_id").alias("tag_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    both = (one.join(other, ["target_id", "_block"]).filter("tag_a < tag_b")
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("apps_both")))
    apps = pairs.groupBy("node_id").agg(F.count(F.lit(1)).alias("_apps"))
    found = (both.join(apps.toDF("tag_a", "apps_a"), "tag_a").join(apps.toDF("tag_b", "apps_b"), "tag_b"))
    either = F.col("apps_a") + F.col("apps_b") - F.col("apps_both")
    return found.select("tag_a", "tag_b", "apps_both", "apps_a", "apps_b", (F.col("apps_both") / either).alias("similarity"))


def closest(tags: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each of some tag sets, its ``k`` most similar others: (row, other, tags shared, tags of either)."""
    sizes = np.diff(tags.offsets.to_numpy())
    names, every = np.unique(tags.flatten().to_numpy(), return_inverse=True)
    owner, shared = np.repeat(np.arange(len(tags)), sizes), np.zeros((len(tags), len(tags)), np.float32)
    for first in range(0, len(names), 4096):
        mine = (every >= first) & (every < first + 4096)
        held = np.zeros((len(tags), min(4096, len(names) - first)), np.float32)
        held[owner[mine], every[mine] - first] = 1
        shared += held @ held.T
    either = sizes[:, None] + sizes - shared
    similarity = shared / either
    np.fill_diagonal(similarity, 0)
    best = np.argpartition(-similarity, min(k, len(tags) - 1), axis=1)[:, :k]
    row, other = np.repeat(np.arange(len(tags)), best.shape[1]), best.ravel()
    found = similarity[row, other] > 0
    row, other = row[found], other[found]
    return row, other, shared[row, other].astype(np.int64), either[row, other].astype(np.int64)


def _blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Neighbouring rows of one tag in overlapping blocks of ``size``, from batches sorted by their first column."""
    held: pa.Table | None = None
    for batch in batches:
        values = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
        for first, last in zip(edges, edges[1:]):
            run = pa.Table.from_batches([batch.slice(first, last - first)])
            if held is not None and held.column(0)[0].as_py() != values[first]:
                yield held
                held = None
            held = run if held is None else pa.concat_tables([held, run])
            while len(held) > size:
                yield held.slice(0, size)
                held = held.slice(size // 2)
    if held is not None:
        yield held


def similar_apps(pairs: DataFrame, k: int = 10) -> DataFrame:
    """target_id, rank, similar_id, shared_tags and similarity: the ``k`` apps whose tags resemble an app's most.

    ``pairs`` has distinct target_id and node_id.  Similarity is the number of tags shared over that of tags
    that either has, and exact for every pair shown; close neighbours can be missed.  Each app stands in the
    lists of its tags (of INDEXED_TAGS, chosen alike for all apps, if it has more).  Lists are sorted so that
    apps with the same further tags stand together, and each app is compared with its neighbours there.  A
    tag with up to BLOCK_APPS apps compares them all, and the work for others grows with their length only.
    Lists are split wherever partitions end, so no tag weighs on one task, and the number of partitions grows
    with the lists, so that a task has about LISTED_APPS rows of them at any size.
    """
    sets = pairs.groupBy("target_id").agg(F.collect_set("node_id").alias("tags"))
    order = F.array_sort(F.transform("tags", lambda tag: F.struct(F.xxhash64(tag).alias("dice"), tag.alias("tag"))))
    listed = sets.withColumn("_order", F.slice(order, 1, INDEXED_TAGS)).select(
        F.explode("_order.tag").alias("tag"), F.slice("_order.dice", 1, 4).alias("near"), "target_id", "tags")
    listed = cut_lineage(listed)
    parts = max(1, math.ceil(listed.count() / LISTED_APPS))
    listed = listed.repartitionByRange(parts, "tag", "near", "target_id").sortWithinPartitions("tag", "near", "target_id")

    def run(batches):
        for block in _blocks_of(batches, BLOCK_APPS):
            apps = block.column("target_id").to_numpy()
            row, other, shared, either = closest(block.column("tags").combine_chunks(), k)
            yield pa.RecordBatch.from_arrays([pa.array(apps[row]), pa.array(apps[other]), pa.array(shared), pa.array(either)],
                                             ["target_id", "similar_id", "shared_tags", "either"])

    found = listed.select("tag", "target_id", "tags").mapInArrow(
        run, "target_id long, similar_id long, shared_tags long, either long").repartition(parts, "target_id").distinct()
    similarity = F.col("shared_tags") / F.col("either")
    best = Window.partitionBy("target_id").orderBy(similarity.desc(), "similar_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "target_id", "rank", "similar_id", "shared_tags", similarity.alias("similarity"))


def tag_install_performance(tlink: DataFrame, admitted: DataFrame, sums: DataFrame, cfg: TagConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tag, the admitted apps that got it on their admission day and their summed seven-day counters.

    ``admitted`` has target_id, server_day and package_name, ``sums`` the counters of seven_day_performance.
    An app counts in full for each of its tags.
    """
    cohort = admitted.select("target_id", "server_day", "package_name").join(sums, ["server_day", "package_name"])
    days = cohort.agg(F.min("server_day"), F.max("server_day")).first()
    if days[0] is None:
        days = (0, -1)
    links = human_links(tlink, days[0], days[1] + 1, cfg).select(
        "target_id", server_day_of_date("update_date", cfg).alias("server_day"), "node_id").distinct()
    totals = links.join(cohort, ["target_id", "server_day"]).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("apps"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    return totals.withColumn("install_rate", F.when(F.col("impression") != 0, F.col("install") / F.col("impression")))


def auto_tagger_accuracy(tlink: DataFrame) -> DataFrame:
    """Per automatic tagger: its tags, those that editors could confirm and did, and the editors' tags on its apps.

    Each (app, tag) is marked once with all who set it.  Editors stand for one more tagger without a name, so
    one pass over the marks gives both sides, and nothing is joined.
    """
    human = is_human_author("updated_by")
    marks = tlink.filter(F.col("updated_by").isNotNull()).groupBy("target_id", "node_id").agg(
        F.collect_set(F.when(~human, F.col("updated_by"))).alias("taggers"), F.bool_or(human).alias("editors"))
    per_app = marks.select("target_id", "editors", F.explode(F.array_append("taggers", F.lit(None))).alias("updated_by")).groupBy(
        "target_id", "updated_by").agg(F.count(F.lit(1)).alias("tags"), F.count_if("editors").alias("confirmed"))
    # A row for each tagger of an app; the one without a name has all its editor tags.
    editor_tags = F.max(F.when(F.col("updated_by").isNull(), F.col("confirmed"))).over(Window.partitionBy("target_id"))
    found = per_app.withColumn("of_editors", editor_tags).filter(F.col("updated_by").isNotNull()).groupBy("updated_by").agg(
        F.sum("tags").alias("tags"),
        F.sum(F.when(F.col("of_editors") > 0, F.col("tags")).otherwise(0)).alias("judged_tags"),
        F.sum("confirmed").alias("confirmed_tags"),
        F.sum("of_editors").alias("editor_tags"))
    return found.withColumns({
        "precision": F.when(F.col("judged_tags") > 0, F.col("confirmed_tags") / F.col("judged_tags")),
        "recall": F.when(F.col("editor_tags") > 0, F.col("confirmed_tags") / F.col("editor_tags"))})


def best_in_table(table: pa.RecordBatch, k: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that gives the ``k`` best columns of a table of similarities for each of some tag sets.

    A row of ``table`` has a tag, its related ``tags``, their ``similarity`` and whether each is ``near``.  The
    score of a column sums its similarity to the tags of a set; it must be near to one of them and none of them.
    """
    related = table.column("tags")
    names, columns = np.sort(table.column("key").to_numpy()), np.unique(related.flatten().to_numpy())
    cells = (np.repeat(np.searchsorted(names, table.column("key").to_numpy()), related.value_lengths().to_numpy()),
             np.searchsorted(columns, related.flatten().to_numpy()))
    similarity = np.zeros((len(names) + 1, len(columns)))  # the last row is for tags without any relation here
    near = np.zeros(similarity.shape, bool)
    similarity[cells] = table.column("similarity").flatten().to_numpy()
    near[cells] = table.column("near").flatten().to_numpy(zero_copy_only=False)

    def position(among: np.ndarray, tags: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(among, tags), len(among) - 1)
        return np.where(among[found] == tags, found, len(among))

    def best(apps: pa.RecordBatch) -> pa.RecordBatch:
        tags, sizes = apps.column("tags").flatten().to_numpy(), apps.column("tags").value_lengths().to_numpy()
        rows, own, ends = position(names, tags), position(columns, tags), np.cumsum(sizes)
        starts, found = ends - sizes, []
        edges = [*np.flatnonzero(np.diff(starts // SUMMED_TAGS, prepend=-1)), len(starts)]
        for first, last in zip(edges, edges[1:]):
            part, at = slice(starts[first], ends[last - 1]), starts[first:last] - starts[first]
            score = np.add.reduceat(similarity[rows[part]], at)
            score[~np.logical_or.reduceat(near[rows[part]], at)] = 0
            app, held = np.repeat(np.arange(last - first), sizes[first:last]), own[part] < len(columns)
            score[app[held], own[part][held]] = 0
            last_good = np.partition(score, -k, axis=1)[:, -k, None] if k < len(columns) else 0
            above, equal = score > last_good, (score == last_good) & (score > 0)
            equal &= np.cumsum(equal, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)  # the smaller tags
            app, column = np.nonzero(above | equal)
            found.append((app + first, column, score[app, column]))
        app, column, score = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(apps.column("key").to_numpy()[app]), pa.array(columns[column]), pa.array(score)],
                                          ["target_id", "node_id", "score"])

    return best


def suggested_tags(targets: DataFrame, pairs: DataFrame, k: int = 5, partners: int = 50) -> DataFrame:
    """target_id, rank, node_id and score: tags that an app of ``targets`` lacks and that go with those it has.

    A tag's score sums its similarity, as ``related_tags`` gives it, to each tag of the app, and is exact.
    Candidates are the ``partners`` closest tags of each tag that the app has, so a tag that is only faintly
    related to many of them can be missed.

    The similarities form a table of tags by tags, which is cut into strips of at most about TABLE_CELLS cells.
    An app's tags are sent to each strip once, and only its ``k`` best tags there come back: what is stored on
    the way grows with the apps and their tags, not with the candidates.
    """
    tags = pairs.select("node_id").distinct().count()
    strips = max(1, math.ceil(tags * tags / TABLE_CELLS))
    copies = math.ceil(TABLE_TASKS / strips)  # of each strip, which share the apps
    one, other = F.struct("tag_a", "tag_b", "similarity"), F.struct(F.col("tag_b").alias("tag_a"), F.col("tag_a").alias("tag_b"), "similarity")
    closest_first = Window.partitionBy("tag_a").orderBy(F.desc("similarity"), "tag_b")
    related = related_tags(pairs).select(F.inline(F.array(one, other))).withColumn("near", F.row_number().over(closest_first) <= partners)
    table = related.groupBy("tag_a", F.pmod(F.xxhash64("tag_b"), F.lit(strips)).alias("_strip")).agg(
        F.collect_list(F.struct("tag_b", "similarity", "near")).alias("_cells")).select(
        F.col("tag_a").alias("key"), F.col("_cells.tag_b").alias("tags"), "_cells.similarity", "_cells.near",
        "_strip", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
    apps = pairs.join(targets.select("target_id").distinct(), "target_id", "left_semi").groupBy("target_id").agg(
        F.collect_list("node_id").alias("tags")).select(
        F.col("target_id").alias("key"), "tags", F.lit(None).cast("array<double>").alias("similarity"), F.lit(None).cast("array<boolean>").alias("near"),
        F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("_strip"), F.pmod(F.xxhash64("target_id"), F.lit(copies)).alias("_copy"))
    task = (F.col("_strip") * copies + F.col("_copy")).cast("int")
    dealt = table.unionByName(apps).repartitionById(strips * copies, task).select("key", "tags", "similarity", "near").sortWithinPartitions(
        F.col("similarity").isNull())

    def run(batches):
        held, best = [], None
        for batch in batches:
            cells = len(batch) - batch.column("similarity").null_count
            if cells:
                held.append(batch.slice(0, cells))
            if cells < len(batch) and held:
                best = best_in_table(pa.Table.from_batches(held).combine_chunks().to_batches()[0], k)
                held = []
            if cells < len(batch) and best:
                yield best(batch.slice(cells))

    scores = dealt.mapInArrow(run, "target_id long, node_id long, score double")
    best = Window.partitionBy("target_id").orderBy(F.desc("score"), "node_id")
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("target_id", "rank", "node_id", "score")
