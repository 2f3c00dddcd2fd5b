"""Corpus reports over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagscope.llm.chat_rotation import rotate_perspectives
from tagscope.llm.language_id import identify_languages, learn_languages
from tagscope.llm.lexical_search import rank_documents
from tagscope.llm.mixing import mix
from tagscope.llm.near_dedup import near_duplicates
from tagscope.llm.packing import pack
from tagscope.llm.quality_rules import fit_quality_rules, judge_quality
from tagscope.llm.sharding import shuffle_into_shards
from tagscope.llm.subword_lattice import fit_lattice, score_texts, sentencepiece_vocabulary
from tagscope.llm.text import count_words
from tagscope.llm.toxicity import fit_severity, predict_severity
from tagscope.llm.url_filter import Rule, filter_urls, spam_hosts
from tagscope.llm.vector_codes import compress
from tagscope.llm.vector_search import scaled, top_k
from tagscope.llm.word_model import count_words_of, word_scores
from tagscope.sources.tables import table_path
from tagscope.sources.workspace import cut_lineage

# Expected severity from which a document counts as toxic.
TOXIC = 0.5
# Shares of the languages in each domain; sources of a language share alike.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
# Rules that go before the block list; the longest that fits decides.
URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]
# Parts of host names that put a host on the block list: what sells by spam, and what serves or counts adverts.
BLOCKED_TERMS = [
    "adult", "cams", "escort", "escorts", "hentai", "porn", "porno", "sex", "xxx",
    "bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pharma", "pharmacy", "pills", "steroids", "viagra", "weightloss",
    "crack", "cracks", "keygen", "malware", "phishing", "torrent", "torrents", "warez",
    "forex", "loans", "payday", "replica", "replicas",
    "ad", "ads", "adserver", "advert", "adverts", "banner", "banners", "clicks", "popunder", "popup", "tracker", "tracking",
    "linkfarm", "seo", "spam", "spammer",
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = _read(spark, tables_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document; the labels know two grades, harmless and toxic."""
    docs = _read(spark, tables_dir, "documents")
    model = fit_severity(docs, _toxic_grades(spark, tables_dir))
    return predict_severity(docs, model, ["doc_id"]).withColumn("toxic", F.col("severity") >= TOXIC)


def _toxic_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of all documents in 16 length buckets, with 65,536 padded words each."""
    return pack(_read(spark, tables_dir, "documents"), count_words(F.col("text")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts, with a digest of each text."""
    rows = shuffle_into_shards(spark, table_path(tables_dir, "documents"), 8)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: four fifths of their word pairs in common."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def domain(source: Column) -> Column:
    """The domain a source belongs to: four neighbouring numbers form one, all others are ``other``."""
    number = F.regexp_extract(source, r"^src(\d{1,6})$", 1)
    return F.when(number != "", F.concat(F.lit("domain"), F.floor(number.cast("int") / 4))).otherwise("other")


def mixture(docs: DataFrame, budget: float, epochs: int) -> DataFrame:
    """``docs`` with ``copies``, so that domains weigh alike and languages have their set shares in each."""
    domains = [r[0] for r in docs.select(domain(F.col("source"))).distinct().collect()]
    weights = {(d, lang): share for d in domains for lang, share in LANGUAGE_WEIGHTS.items()}
    levels = [domain(F.col("source")), F.col("lang"), F.col("source")]
    return mix(docs, levels, count_words(F.col("text")), weights, budget, epochs)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mixture of as many words as there are, of two epochs at most."""
    docs = mixture(_read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"), budget=1.0, epochs=2)
    return docs.select("doc_id", domain(F.col("source")).alias("domain"), "lang", "source", "copies")


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page by URL rules, then by a block list of spam hosts, by their names or their pages."""
    pages = _read(spark, tables_dir, "pages")
    return filter_urls(pages, spam_hosts(pages, BLOCKED_TERMS), URL_RULES, ["page_id"])


def rotated_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(_read(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that quality rules look at, and whether each document passes them."""
    docs = _read(spark, tables_dir, "documents")
    rules = fit_quality_rules(docs, _read(spark, tables_dir, "labels"))
    judged = judge_quality(docs, rules, ["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{c}" for c in names], "base_failed", "kept")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), 10)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every vector, its error, that of all vectors with its label, and a digest of the codebooks."""
    vectors = _read(spark, tables_dir, "embeddings").select(
        "vec_id", "label", scaled(F.col("embedding"), 1024).alias("vector"))
    coded, books = compress(vectors, parts=4, entries=256, rounds=4)
    coded = cut_lineage(coded.select("row.vec_id", "row.label", "code", "error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How probable every document is by subwords and by words, learnt from nine tenths of them; the rest is held out.

    ``vocabulary`` is a SentencePiece model, by default the one in the folder that TOKENIZER_DIR names.
    """
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.filter("not held_out")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(docs, fit_lattice(training, sentencepiece_vocabulary(path)), ["doc_id", "held_out"])
    words = count_words_of(training)
    found = word_scores(scored.select(F.struct("row.*", "score").alias("row"), "text"), words)
    return found.select("row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"),
                        F.col("word_score").alias("base_score"), "row.score")


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all of each row in one struct ``row``, which no other column can clash with."""
    return docs.select(*columns, F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Those without text, or with fewer than 50 words, don't."""
    rules = fit_quality_rules(docs, _read(spark, tables_dir, "labels"))
    return judge_quality(whole_rows(docs, "lang", "text"), rules, ["row"]).filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxic severity.  One without text stays."""
    model = fit_severity(docs, _toxic_grades(spark, tables_dir))
    return predict_severity(whole_rows(docs, "text"), model, ["row"]).filter(F.col("severity") < TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one that stands first in the stored table ``docs``.

    Rows count by their place, so repeated rows leave one, and different texts that share a doc_id, or have
    none, are different documents.  Documents without words all stay.
    """
    placed = whole_rows(docs, "text").withColumn("place", F.monotonically_increasing_id())
    copies = near_duplicates(placed.select(F.col("place").alias("doc_id"), "text")).filter("not kept")
    return placed.join(copies.select(F.col("doc_id").alias("place")), "place", "left_anti").select("row.*")


def take_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mixture of nine tenths of all words that comes closest to the weights, each once at most."""
    rows = whole_rows(docs, "doc_id", "text", "lang", "source")
    return mixture(rows, budget=0.9, epochs=1).filter("copies > 0").select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training batches of the remaining documents."""
    return pack(docs, count_words(F.col("text")))
