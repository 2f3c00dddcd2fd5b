"""Search, sharding, mixing, URL and chat operators against brute-force versions, over rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.llm import chat_rotation, mixing, sharding, url_filter, vector_search


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 4)
    monkeypatch.setattr(vector_search, "TREE_ROWS", 60)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    dice = np.random.default_rng(5)
    rows = [(k, dice.normal(size=6).round(1).tolist()) for k in range(200)]
    rows += [(k, [0.5] * 6) for k in range(200, 260)]  # copies: ties everywhere
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", vector_search.scaled(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows[:260]}
    assert got == {q: sorted(((int(v @ whole[q]), k) for k, v in whole.items() if k != q), key=lambda x: (-x[0], x[1]))[:5]
                   for q in range(0, 260, 10)}


def test_empty_and_overlong_vectors(spark):
    rows = [(0, []), (1, []), (10, [3, 4]), (11, [1, 1]), (20, [2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 0), (10, 1, 11, 7)}
    with pytest.raises(OverflowError):
        vector_search.build_pages(np.arange(2), np.full((2, 3), 2**31))


def test_search_skips_pages():
    """Far clusters are never opened: the tree saves work where the data allow it."""
    dice = np.random.default_rng(1)
    centres = dice.integers(-1000, 1000, (40, 8))
    vectors = (centres[np.arange(4000) % 40] + dice.integers(-3, 4, (4000, 8))).astype(np.int64)
    longest, pages = vector_search.build_pages(np.arange(4000), vectors)

    class Counted(list):
        opened = 0

        def __getitem__(self, k):
            Counted.opened += 1
            return super().__getitem__(k)

    got = vector_search.search(vectors[7], 7, 3, longest, Counted(pages))
    best = sorted(((int(v @ vectors[7]), k) for k, v in enumerate(vectors) if k != 7), key=lambda x: (-x[0], x[1]))[:3]
    assert got == best and Counted.opened < len(pages) / 2


def test_shards_are_whole_and_equal(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 16)
    rows = [(k % 90 if k % 7 else None, "same" if k % 3 else None, 5) for k in range(203)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3).write.parquet(f"{scratch}/t")
    got = sharding.shuffle_into_shards(spark, f"{scratch}/t", 8, seed=3).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [25] * 5 + [26] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shuffle_is_uniform():
    """Every row reaches every shard, and every place in it, about equally often."""
    shards, places = Counter(), Counter()
    for seed in range(400):
        matrix = sharding.communication_matrix([5, 7, 4], 4, seed)
        assert matrix.sum(axis=0).tolist() == [4] * 4 and matrix.sum(axis=1).tolist() == [5, 7, 4]
        shards.update(np.repeat(np.arange(4), matrix[0]).tolist())
        places[int(sharding.permute(np.arange(10), np.array(10), seed)[0])] += 1
    assert all(400 < n < 600 for n in shards.values()) and len(places) == 10 and max(places.values()) < 80
    assert sorted(sharding.permute(np.arange(1000), np.array(1000), 1).tolist()) == list(range(1000))


def test_draws_are_the_same_for_any_number_of_rows(monkeypatch):
    dice = np.random.default_rng(1)
    mine = Counter(sharding.hypergeometric(dice, 7, 12, 8) for _ in range(20_000))
    theirs = Counter(dice.hypergeometric(7, 12, 8, 20_000).tolist())
    assert all(abs(mine[k] - theirs[k]) < 500 for k in range(9))
    large = np.array([sharding.hypergeometric(dice, 3 * 10**11, 10**11, 131_072) for _ in range(300)])
    assert abs(large.mean() - 98_304) < 60 and 120 < large.std() < 200
    assert sharding.hypergeometric(dice, 5, 0, 3) == 3 and sharding.hypergeometric(dice, 0, 5, 3) == 0
    assert sharding.hypergeometric(dice, 2, 3, 5) == 2
    monkeypatch.setattr(sharding, "LIBRARY_ROWS", 0)
    matrix = sharding.communication_matrix([7, 3, 9, 4, 8], 3, 0)
    assert matrix.sum(axis=0).tolist() == [11, 10, 10] and matrix.sum(axis=1).tolist() == [7, 3, 9, 4, 8]


def test_shortage_goes_to_siblings_before_ancestors():
    leaves = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.budgets(leaves, 100, {}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.budgets(leaves | {("a", "y"): 20.0}, 100, {}) == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 70}
    assert mixing.budgets(leaves, 100, {("a",): 3.0, ("a", "x"): 0.0}) == {("a", "x"): 0, ("a", "y"): 75, ("b", "z"): 25}


def test_mixture_meets_its_budgets(spark):
    dice = random.Random(2)
    rows = [(k, f"t{k}", ("en", "de", None)[k % 10 // 4], dice.randrange(1, 9)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies long")
    got = mixing.mix(docs, [F.col("lang")], F.col("copies"), {("en",): 2.0}, 0.8, epochs=2).toPandas()
    assert list(got.columns) == ["doc_id", "text", "lang", "copies"] and len(got) == 3000
    size = dict((r[0], r[3]) for r in rows)
    tokens, total = Counter(), sum(size.values())
    there = Counter()
    for r in got.itertuples():
        tokens[r.lang or ""] += size[r.doc_id] * r.copies
        there[r.lang or ""] += size[r.doc_id]
    want = mixing.budgets({(k,): 2.0 * n for k, n in there.items()}, 0.8 * total, {("en",): 2.0})
    assert all(0 <= want[(k,)] - n < 9 for k, n in tokens.items())
    assert mixing.mix(docs.limit(0), [F.col("lang")], F.lit(1), {}, 1.0).count() == 0


def test_cascade_is_exact_over_the_universe(spark):
    universe = spark.range(4000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.filter("key like '%7%'").union(spark.createDataFrame([("not there",), (None,)], "key string"))
    cascade = url_filter.build_cascade(universe, listed, false_positives=0.3)
    assert len(cascade.levels) > 3
    got = universe.select("key", url_filter._test(spark, cascade)(*url_filter._hashes(F.col("key"))).alias("has")).collect()
    assert all(r.has == ("7" in r.key) for r in got)


def test_hosts_are_listed_by_name_or_by_their_pages(spark):
    # Made-up pages: two thirds of those of junk.org are cluttered, half of those of half.org.
    pages = [("http://a.casino-x.org/1", "fine"), ("http://casinos.org", None), ("http://Junk.org/1", "a## b** c%%"), ("http://junk.org/2", "$$$"),
             ("http://junk.org/3", "fine"), ("http://half.org/1", "###"), ("http://half.org/2", "fine"), ("http://c++.org", ""),
             (None, "###"), ("no host", "###")]
    got = url_filter.spam_hosts(spark.createDataFrame(pages, "url string, html string"), ["casino", "c++"]).collect()
    assert sorted(r.key for r in got) == ["a.casino-x.org", "c++.org", "junk.org"]


def test_rules_come_before_the_list(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = ["http://A.net/en/1?x", "http://x.a.net/de", "https://ba.net", "http://bad.org/en/#y", "http://ok.org", None, "net/",
            "http://xa.net/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.org",), ("a.net",)], "key string")
    got = url_filter.filter_urls(pages, listed, rules, ["page_id"]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("a.net", "/en/1", "a.net/en/", "allow"), ("x.a.net", "/de", "net/", "block"), ("ba.net", "", None, "allow"),
        ("bad.org", "/en/", None, "block"), ("ok.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("xa.net", "/en/", "net/", "block")]


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up conversation.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|im_end|>"), (1, 2, "bob lee", "Hi"), (1, 3, "ann", None),
             (1, 3, "ann", None), (1, 70, "cy", "Late"), (2, None, None, "Who?"), (None, 1, "ann", "lost"), (3, 0, "system", "Alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.perspective, r.part): r for r in chat_rotation.rotate_perspectives(table).collect()}
    assert set(got) == {(1, who, part) for who in ("ann", "bob_lee", "cy") for part in (0, 1)} | {(2, "unknown", -1)}
    ann = got[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello <|im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob_lee\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[a:b] for a, b in ann.loss_spans] == ["Hello <|im_end|><|im_end|>", "<|im_end|>"]
    late = got[1, "cy", 1]  # the turns before are its context
    assert got[1, "ann", 1].loss_spans == [] and late.n_turns == 5 and "user name=ann\nHello" in late.text
    assert [late.text[a:b] for a, b in late.loss_spans] == ["Late<|im_end|>"]


def test_each_turn_is_learnt_once_in_a_long_conversation(spark):
    turns = [(1, k, "ab"[k % 2], f"turn {k}") for k in range(200)]  # made up
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    learnt, shown = Counter(), {}
    for r in chat_rotation.rotate_perspectives(table).collect():
        learnt.update(r.text[a:b] for a, b in r.loss_spans)
        shown[r.perspective, r.part] = r.text
    assert learnt == Counter(f"turn {k}<|im_end|>" for k in range(200))
    assert all(f"turn {64 * part - 1}<" in text and f"turn {64 * part}<" in text for (_, part), text in shown.items() if part)
