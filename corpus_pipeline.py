"""A training corpus from raw documents: filter, deduplicate, mix and pack.

``run`` applies the STAGES in order.  Each takes the documents that the one before it kept, writes its
result to the folder that all executors share, and hands on what it reads back from there, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.llm.queries import drop_near_copies, drop_toxic, keep_good, pack_documents, take_mixture
from tagscope.sources.tables import table_path
from tagscope.sources.workspace import run_folder

STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("mixture", take_mixture),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of the documents in ``tables_dir`` that pass all stages."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
