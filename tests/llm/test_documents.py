"""Operators on documents against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from pyspark.sql import functions as F

from tagscope.llm import components, language_id, near_dedup, packing, quality_rules, toxicity
from tagscope.llm.text import count_words, hash_words, letters_only, utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \t\n", "one", "One", "a b", "ä ß x", "x " * 3000, "w" * 5000, "%% ## 12"]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "src0", 0) for k, t in enumerate(texts)], SCHEMA)


def prose(seed, words, of="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"):
    dice, known = random.Random(seed), of.split()
    return " ".join(dice.choice(known) + str(dice.randrange(30)) for _ in range(words))


def test_words_hash_alike_wherever_they_stand():
    import pyarrow as pa

    data, offsets = utf8(pa.array(["  Ab c\td", None, "ab", "c ab "]))
    words, bounds = hash_words(data, offsets, lower=True)
    assert bounds.tolist() == [0, 3, 3, 4, 6]
    assert words[0] == words[3] == words[5] and words[1] == words[4] and len(set(words.tolist())) == 3


def test_counting_words(spark):
    docs = documents(spark, ODD)
    got = [r[0] for r in docs.orderBy("doc_id").select(count_words(docs["text"])).collect()]
    assert got == [len((t or "").encode().split()) for t in ODD]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return [(len(s), c) for s, c in zip(sets, least)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    dice, texts = random.Random(3), list(ODD) + ["one", "A B"]
    for seed in range(12):
        words = prose(seed, 120).split()
        for _ in range(seed):
            copy = list(words)
            for _ in range(dice.randrange(12)):
                copy[dice.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = near_dedup.near_duplicates(documents(spark, texts), size, 80).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_components(texts, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_nodes_and_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "EFFORT", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    words = prose(1, 150).split()
    texts = [" ".join([*words[:k], "new", *words[k + 1 :]]) for k in range(40)] + [prose(9, 100)]
    got = near_dedup.near_duplicates(documents(spark, texts), 2, 80).collect()
    assert {r.component_id for r in got} == {0, 40}


def test_candidates_reach_the_stated_recall(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "EFFORT", 0)  # so that every pair has to stay together at all levels
    dice, pairs = np.random.default_rng(5), 10_000
    one, other = dice.integers(0, 1 << 16, (2, pairs, near_dedup.PLACES), np.uint16)
    two = np.where(dice.random(one.shape) < 0.8, one, other)
    rows = [(2 * k + j, bytearray(s[k].tobytes())) for k in range(pairs) for j, s in enumerate((one, two))]
    reps = spark.createDataFrame(rows, "doc long, sketch binary")
    found = {r["node"]: r["component"] for r in near_dedup._candidate_groups(reps, 0.8, 0.999).collect()}
    assert sum(found.get(2 * k + 1) != 2 * k for k in range(pairs)) <= 1.5 * 0.001 * pairs


def test_a_large_group_of_near_copies_needs_no_branching():
    """A walk over copies looks at each a few times; unlike texts make it give up."""
    ids, looks = np.arange(3000), []

    def near(row, others):
        looks.append(len(others))
        return others < 2990 if row < 2990 else np.zeros(len(others), bool)

    links, open_ = near_dedup._walk(ids, near, ids, 64)
    assert not open_ and len(links) == 2989 and sum(looks) < 64 * 3000
    links, open_ = near_dedup._walk(ids, lambda row, others: np.zeros(len(others), bool), ids, 64)
    assert not links and open_ == list(range(3000 - len(open_), 3000)) and len(open_) > 2900


def test_members_of_a_large_group_are_looked_at_first():
    dice = np.random.default_rng(2)
    sketches = dice.integers(0, 1 << 16, (900, near_dedup.PLACES), np.uint16)
    sketches[600:] = np.where(dice.random((300, near_dedup.PLACES)) < 0.9, sketches[600], sketches[600:])
    assert set(near_dedup._densest_first(np.arange(900), sketches)[:300].tolist()) == set(range(600, 900))


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c", None, None, None), (5, "a b c", None, None, None), (None, "d e", None, None, None)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("5", "5", True), ("None", "5", False), ("None", "None", True)]
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def brute_parse(text, sample):
    ended = current = 0
    phrase = ""
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            ended, phrase = ended + 1, letter if letter in sample else ""
    return ended + current


def test_phrases_are_the_longest_known_substrings():
    import pyarrow as pa

    sample, texts = "the cat sat on the mat", ["the cat on the mat", "zzz", "tata", "a", ""]
    model = language_id.build_model({"en": sample})
    got = language_id.costs(pa.array(texts), model)[:, 0] / model.costs[0]
    assert np.allclose(got, [brute_parse(t, sample) + bool(t) for t in texts])


def test_phrases_go_on_across_windows(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(language_id, "WINDOW", 7)
    sample = prose(1, 60)
    texts = [sample[40:240], prose(2, 90), prose(3, 5), "", sample * 3]
    model = language_id.build_model({"en": sample})
    got = language_id.costs(pa.array(texts), model)[:, 0] / model.costs[0]
    assert np.allclose(got, [brute_parse(t, sample) + bool(t) for t in texts]) and got[0] == 1


def test_marks_alone_are_no_language(spark):
    model = language_id.build_model({"en": "the cat"})
    docs = documents(spark, ["\u2764\ufe0f 123", "9\ufe0f\u20e3", "a\u0301"])  # a heart, a keycap and a letter with an accent
    assert [r.lang_pred for r in language_id.identify_languages(docs, model).orderBy("doc_id").collect()] == ["und", "und", "en"]


def test_held_out_texts_get_their_language(spark):
    one, two = "ka lo mi ne pu ra", "tsch ungen heit keit lich"
    rows = [(k, prose(k, 80, of), lang, "s", 0) for k in range(60) for lang, of in [(("xx", one), ("yy", two))[k % 2]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_languages(docs.filter("doc_id < 40"), 5000)
    got = language_id.identify_languages(docs.filter("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == ("xx", "yy")[r.doc_id % 2] and 0 < r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language_id.identify_languages(documents(spark, ODD), model).collect()}
    assert [odd[k].lang_pred for k in (0, 1, 2, 9)] == ["und"] * 4 and odd[3].lang_pred != "und"
    nothing = language_id.learn_languages(docs.filter("doc_id < 0"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark):
    texts = [(prose(k, 400, "tsch ungen heit keit lich"), "yy", 1) for k in range(300)]
    texts += [(prose(999, 400, "tsch ungen heit"), "yy", 30_000), (prose(5, 2000, "ka lo mi ne pu ra"), "xx", 1)]
    rows = spark.createDataFrame(texts, "text string, lang string, copies int")
    labelled = rows.select("text", "lang", F.explode(F.sequence(F.lit(1), "copies")))
    model = language_id.learn_languages(labelled, 5000)
    assert model.languages == ["xx", "yy"] and model.costs[1] > np.log2(4900)


def test_severity_follows_ordered_grades(spark):
    bad = ["", "rude", "rude vile", "rude vile cruel"]  # made-up grades: one more word each
    rows = [(k, f"{prose(k, 30)} {bad[k % 4]}", "en", "s", 0) for k in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    grades = spark.createDataFrame([(k, k % 4) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, grade int")
    model = toxicity.fit_severity(docs, grades)
    assert (np.diff(model.thresholds) > 0).all()
    got = toxicity.predict_severity(docs.filter("doc_id >= 200"), model, ["doc_id"]).collect()
    assert all(r.grade == r.doc_id % 4 and abs(r.severity - r.doc_id % 4) < 0.5 for r in got)
    odd = toxicity.predict_severity(documents(spark, ODD), model, ["doc_id", "text"]).collect()
    assert len(odd) == len(ODD) and {r.severity for r in odd if not (r.text or "").strip()} == {0.0}


def test_severity_without_two_grades_is_zero(spark):
    model = toxicity.fit_severity(documents(spark, ["a", "b"]), spark.createDataFrame([(0, 1)], "doc_id long, grade int"))
    assert {r.severity for r in toxicity.predict_severity(documents(spark, ODD), model, ["doc_id"]).collect()} == {0.0}


def brute_counts(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.encode().split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_text_counts_equal_brute_force(spark):
    texts = [t for t in ODD if len(t or "") < 5900] + ["a b c a b c d", "x y\nx y\n\n z|#", "é è é è é è", "l\nl\nm\nl"]
    got = quality_rules.count_text(documents(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [tuple(r.counts)[:5] for r in got] == [brute_counts(t) for t in texts]


def test_binomial_tail_is_exact():
    from math import comb

    for k, n, p in ((0, 50, 0.1), (3, 80, 0.1), (7, 400, 0.05)):
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(
            sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_need_proof(spark):
    good = [prose(k, 80) for k in range(500)]
    bad = [prose(k, 80).replace(" ", " ## ") for k in range(60)]  # made-up junk
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < 500)) for k in range(560)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(docs, labels, max_false_rejection=0.08)
    judged = quality_rules.judge_quality(docs, rules, ["doc_id"]).collect()
    assert all(r.kept == (r.doc_id < 500) for r in judged)
    few = quality_rules.fit_quality_rules(docs, labels.filter("doc_id % 20 = 0"), max_false_rejection=0.08)
    assert not any(few.cutoffs.values())


def test_copies_prove_nothing(spark):
    texts = [prose(k % 5, 80) for k in range(2000)] + [prose(k, 80).replace(" ", " ## ") for k in range(60)]  # made-up junk
    labels = spark.createDataFrame([(k, int(k < 2000)) for k in range(2060)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(documents(spark, texts), labels, max_false_rejection=0.08)
    assert not any(rules.cutoffs.values())


def test_boundaries_pad_the_least():
    dice = random.Random(1)
    for _ in range(40):
        lengths = np.array(sorted(dice.sample(range(60), dice.randrange(1, 9))))
        counts, buckets = np.array([dice.randrange(1, 9) for _ in lengths]), dice.randrange(1, 5)
        padded = lambda ends: sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))
        best = min(padded([*ends, lengths[-1]]) for k in range(min(buckets, len(lengths)))
                   for ends in combinations(lengths[:-1], k))
        got = packing.best_boundaries(lengths, counts, buckets)
        assert len(got) <= buckets and padded(got) == best


def test_batches_keep_every_row_within_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 10)
    docs = documents(spark, ODD + [prose(k, k) for k in range(1, 90)] + ["same text"] * 30)
    rows = packing.pack(docs, count_words(docs["text"]), buckets=4, batch_tokens=300).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD) + 119))
    batches = {}
    for r in rows:
        assert 0 <= r.padding == r.padded_to - r.n_tokens
        batches.setdefault((r.bucket, r.padded_to), {}).setdefault(r.batch, []).append(r.place)
    for (_, padded_to), found in batches.items():
        fit = max(1, 300 // max(1, padded_to))
        assert sorted(found) == list(range(len(found)))
        assert all(sorted(places) == list(range(len(places))) for places in found.values())
        assert all(len(places) == fit for batch, places in found.items() if batch < len(found) - 1)
    assert packing.pack(documents(spark, []), count_words(F.col("text"))).count() == 0


def test_letters_only(spark):
    docs = documents(spark, ["Ab, Ç!  d9e", "12 %"])
    assert [r[0] for r in docs.orderBy("doc_id").select(letters_only(docs["text"])).collect()] == ["ab ç d e", ""]
