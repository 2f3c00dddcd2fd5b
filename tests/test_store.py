"""The table store: versions become visible only on commit."""

from __future__ import annotations

import pytest

from tagscope.schemas import struct
from tagscope.sources.store import TableStore

SCHEMA = struct("k INT, v STRING")


def test_commit_makes_versions_visible(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t", SCHEMA).count() == 0
    store.stage("t", spark.createDataFrame([(1, "a")], SCHEMA))
    assert TableStore(spark, scratch).read("t", SCHEMA).count() == 0
    store.commit()
    store.stage("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    store.discard()
    fresh = TableStore(spark, scratch)
    assert [tuple(r) for r in fresh.read("t", SCHEMA).collect()] == [(1, "a")]
    fresh.stage("u", spark.createDataFrame([(3, None)], SCHEMA), partition_by="k")
    fresh.commit()
    again = TableStore(spark, scratch)
    assert sorted(again.versions()) == ["t", "u"]
    assert [tuple(r) for r in again.read("u", SCHEMA).collect()] == [(3, None)]


def test_inputs_from_the_session_catalog(spark, small_dir):
    from tagscope.sources.tables import Inputs

    spark.read.parquet(f"{small_dir}/apps.parquet").createOrReplaceGlobalTempView("apps")
    from_catalog = Inputs(spark, database="global_temp").apps
    from_dir = Inputs(spark, small_dir).apps
    assert from_catalog.schema == from_dir.schema
    assert sorted(map(tuple, from_catalog.collect())) == sorted(map(tuple, from_dir.collect()))


def test_only_a_missing_log_means_an_empty_store(spark, scratch):
    store = TableStore(spark, scratch)
    with store.transaction():
        store.stage("t", spark.createDataFrame([(1, "a")], SCHEMA))
    with open(f"{scratch}/_commits/seq=1/part-made-up-for-the-test.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception):
        TableStore(spark, scratch).versions()


def test_a_failed_block_stages_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    try:
        with store.transaction():
            store.stage("t", spark.createDataFrame([(1, "half")], SCHEMA))
            raise RuntimeError("stopped")
    except RuntimeError:
        pass
    with store.transaction():
        store.stage("u", spark.createDataFrame([(2, "b")], SCHEMA))
    assert sorted(TableStore(spark, scratch).versions()) == ["u"]


def test_days_are_replaced_one_by_one(spark, scratch):
    store = TableStore(spark, scratch)
    for rows in ([(1, "a"), (1, "b"), (2, "c")], [(2, "d")], []):
        with store.transaction():
            store.stage_days("t", spark.createDataFrame(rows, SCHEMA), "k")
    again = TableStore(spark, scratch)
    assert sorted(map(tuple, again.read_days("t", SCHEMA).collect())) == [(1, "a"), (1, "b"), (2, "d")]
    assert [r["v"] for r in again.read_days("t", SCHEMA, [2]).collect()] == ["d"]
    assert again.read_days("other", SCHEMA).count() == 0
    with again.transaction():
        again.stage_days("t", spark.createDataFrame([(2, "e")], SCHEMA), "k", cleared=range(1, 4))
    assert sorted(map(tuple, TableStore(spark, scratch).read_days("t", SCHEMA).collect())) == [(2, "e")]


def test_quarantined_links_of_every_extract_stay(spark, scratch):
    """Made-up links: each of two extracts has one row without a tag."""
    from tagscope.sources.ingest import tag_link_ingest
    from tests import builders as b

    for name in ("one", "two", "one"):
        b.tlink(spark, [(1, 5, 9700, "ed_a"), (2, None, 9700, "ed_a")]).write.mode("overwrite").parquet(f"{scratch}/{name}")
        tag_link_ingest(spark, f"{scratch}/{name}", f"{scratch}/tables")
    assert spark.read.parquet(f"{scratch}/tables/tlink_quarantine").count() == 2
