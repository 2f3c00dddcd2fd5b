"""Vector codes against plain rounds of means, over vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tagscope.llm import vector_codes


def _plain(vectors, parts, entries, rounds):
    cut = np.split(vectors, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for _ in range(rounds + 1):
        away = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books)]
        codes = [a.argmin(axis=1) for a in away]
        last = [book.copy() for book in books]
        for part, book, code in zip(cut, books, codes):
            for entry in range(len(book)):
                if (code == entry).any():
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    return np.array(codes).T, sum(a.min(axis=1) for a in away), last


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "GROUP", 3)
    dice = np.random.default_rng(8)
    vectors = (dice.normal(size=(400, 8)) * 30).astype(np.int64)
    vectors[50:90] = vectors[3]  # copies, ties between equal entries
    vectors[7] = vectors[2]
    rows = [(k, [int(x) for x in v], k % 3) for k, v in enumerate(vectors)]
    rows += [(-5, None, 1), (-4, None, None), (900, [1, 2], 1), (901, [], 1)]  # without a code
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, code int").repartition(5)
    found, books = vector_codes.compress(table, parts=4, entries=20, rounds=4)
    codes, errors, plain = _plain(vectors, 4, 20, 4)
    got = {r.row.vec_id: (r.row.code, r.code, r.error) for r in found.collect()}
    assert got == {k: (k % 3, "".join(f"{c:02x}" for c in codes[k]), int(errors[k])) for k in range(400)}
    assert all((a == b).all() for a, b in zip(books, plain))


def test_bounds_save_scans_and_change_nothing():
    dice = np.random.default_rng(2)
    centres = dice.integers(-4000, 4000, (64, 4))
    parts = centres[np.arange(2000) % 64] + dice.integers(-20, 20, (2000, 4))
    books = [centres + dice.integers(-200, 200, (64, 4))]
    codes, near, seen = np.zeros(2000, np.int32), np.full((2000, 2), -np.inf, np.float32), np.zeros((2000, 2), np.uint8)
    scans = []
    for _ in range(4):
        away, count = vector_codes.assign(parts, books, codes, near, seen)
        scans.append(count)
        every = ((parts[:, None] - books[-1]) ** 2).sum(axis=2)
        assert (codes == every.argmin(axis=1)).all() and (away == every.min(axis=1)).all()
        books.append(books[-1] + dice.integers(-9, 10, (64, 4)))
    assert scans[0] == 4000 and max(scans[1:]) < 2800


def test_large_components_stay_exact():
    parts, entries = np.array([[2**26, -(2**26)], [2**26 - 1, 5]]), np.array([[2**26 - 1, -(2**26)], [0, 0]])
    assert vector_codes.squared(parts, entries).tolist() == [[1, 2**53], [(2**26 + 5) ** 2, (2**26 - 1) ** 2 + 25]]


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, vector array<long>")
    found, _ = vector_codes.compress(table)
    assert found.collect() == [] and found.columns == ["row", "code", "error"]
    one, books = vector_codes.compress(table.withColumn("vector", F.expr("array(3L, 4L, 5L)")))
    assert [(r.row.vec_id, r.code, r.error) for r in one.collect()] == [(1, "00000000", 0)] and [len(b) for b in books] == [1] * 4
