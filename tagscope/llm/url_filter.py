"""URL filtering against a block list with a cascade of Bloom filters.

A single Bloom filter takes some unlisted hosts for listed ones.  The cascade mends that for every host the
corpus holds: the second filter stores the first one's false positives, the third the listed hosts that the
second one catches by mistake, and so on until a level makes no mistake.  A host is listed if the first level
that does not know it is an even one.  The answer is exact for the whole corpus, and pages are judged in one
pass, without joining them to the list.

A few rules by host and path come first; the longest that fits decides.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagscope.llm.text import mix
from tagscope.sources.workspace import cut_lineage


@dataclass(frozen=True)
class Rule:
    """``action`` (block or allow) for a host with its subdomains, and for paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(one: np.ndarray, two: np.ndarray, size: int, hashes: int) -> np.ndarray:
    """The places of each key in a filter of ``size`` bits, one row for each of ``hashes``."""
    return np.stack([mix(one.astype(np.uint64) + np.uint64(k) * two.astype(np.uint64)) % np.uint64(size)
                     for k in range(hashes)])


def _holds(level: tuple[int, int, np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    size, hashes, words = level
    places = _bits(one, two, size, hashes)
    return ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)


@dataclass(frozen=True)
class Cascade:
    """Filters by level, each as its number of bits, number of hashes, and 64-bit words."""

    levels: list[tuple[int, int, np.ndarray]]

    def has(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether keys, given by two hashes each, are listed; exact for keys that the cascade was built over."""
        listed, going = np.zeros(len(one), bool), np.ones(len(one), bool)
        for number, level in enumerate(self.levels):
            going[going] = _holds(level, one[going], two[going])
            listed[going] = number % 2 == 0
        return listed


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(97), key)  # seeded apart, so they never collide together


def _bits_for(count: int, false_positives: float) -> int:
    return math.ceil(count * -math.log(false_positives) / math.log(2) ** 2)


def _filter(keys: DataFrame, count: int, false_positives: float, level: int) -> tuple[int, int, np.ndarray]:
    """A Bloom filter of the hashed ``keys`` (one, two), gathered as words of 64 bits.

    Each level is a little larger than it need be, so that no two put their keys in the same places.
    """
    size, hashes = _bits_for(count, false_positives) + 64 + 2 * level + 1, max(1, round(-math.log2(false_positives)))

    @F.pandas_udf("array<long>")
    def places(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(list(_bits(one.to_numpy(), two.to_numpy(), size, hashes).T.astype(np.int64)))

    words = keys.select(F.explode(places("one", "two")).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(-(-size // 64), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return size, hashes, out


def build_cascade(universe: DataFrame, listed: DataFrame, false_positives: float = 0.01,
                  most_bytes: int = 256 << 20) -> Cascade:
    """A cascade that tells which keys of ``universe`` are in ``listed`` (both: one column, ``key``).

    Every key of the corpus must be in ``universe``.  Its size follows the listed keys and the false
    positives among the others, about ten bits for each.  All levels go to every executor, so building
    stops with an error before they exceed ``most_bytes``.
    """
    marked = universe.select("key").distinct().join(
        listed.select("key").distinct().withColumn("listed", F.lit(True)), "key", "left")
    one, two = _hashes(F.col("key"))
    known = cut_lineage(marked.select(one.alias("one"), two.alias("two"), F.coalesce("listed", F.lit(False)).alias("listed")))
    levels: list[tuple[int, int, np.ndarray]] = []
    wanted = True  # each level stores what the last one is wrong about, listed and unlisted keys in turn
    while count := known.filter(F.col("listed") == wanted).count():
        if sum(x[2].nbytes for x in levels) + _bits_for(count, false_positives) / 8 > most_bytes:
            raise ValueError(f"the filters exceed {most_bytes} bytes; raise most_bytes if executors have the memory")
        levels.append(_filter(known.filter(F.col("listed") == wanted), count, false_positives, len(levels)))
        caught = _test(known.sparkSession, Cascade(levels[-1:]))
        # Keys stored here stay in play, since the next level may catch them by mistake.
        known = cut_lineage(known.filter((F.col("listed") == wanted) | caught("one", "two")))
        wanted = not wanted
    return Cascade(levels)


def _test(spark, cascade: Cascade):
    shared = spark.sparkContext.broadcast(cascade.levels)

    @F.pandas_udf("boolean")
    def has(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(Cascade(shared.value).has(one.to_numpy(), two.to_numpy()))

    return has


def spam_hosts(pages: DataFrame, terms: list[str], clutter: float = 0.05) -> DataFrame:
    """Hosts (column ``key``) that ``pages`` (url, html) give reason to block.

    A host is listed if one of ``terms`` is a whole part of its name, between dots or hyphens, or if more than
    half of its pages are cluttered: symbols make up more than the share ``clutter`` of their source.  A page
    without source is not cluttered, and URLs without a host list nothing.
    """
    symbols = F.length("html") - F.length(F.translate("html", "#*$%|", ""))
    cluttered = F.coalesce(symbols > clutter * F.length("html"), F.lit(False))
    hosts = pages.select(url_host(F.col("url")).alias("key"), cluttered.alias("cluttered")).groupBy("key").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("cluttered").alias("bad"))
    named = F.col("key").rlike(rf"(^|[.-])({'|'.join(re.escape(t) for t in terms)})([.-]|$)") if terms else F.lit(False)
    return hosts.filter((F.col("key") != "") & (named | (2 * F.col("bad") > F.col("pages")))).select("key")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and action; else NULL."""
    found = F.lit(None).cast("struct<name:string,action:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.action).alias("action"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: list[Rule], keep: list[str],
                false_positives: float = 0.01) -> DataFrame:
    """Columns ``keep`` of ``pages`` with host, path, rule and verdict (block or allow) of column ``url``.

    ``blocked_hosts`` (key) is the list.  Where no rule fits, a page is blocked if its host is listed.  A
    URL that is NULL or has no ``://`` has an empty host and path.
    """
    host = url_host(F.col("url"))
    cascade = build_cascade(pages.select(host.alias("key")), blocked_hosts, false_positives)
    listed = _test(pages.sparkSession, cascade)
    split = pages.select(*[F.col(c).alias(f"_{c}") for c in keep], host.alias("host"), url_path(F.col("url")).alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    method = F.when(listed(*_hashes(F.col("host"))), "block").otherwise("allow")
    return split.select(*[F.col(f"_{c}").alias(c) for c in keep], "host", "path", rule["name"].alias("rule"),
                        F.coalesce(rule["action"], method).alias("verdict"))
