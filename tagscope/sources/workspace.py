"""Where jobs keep stored tables and lineage cuts: the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one under the warehouse, which is shared as well."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tagscope/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it.

    Used where a result feeds several later steps: it is computed once, and a
    lost executor recomputes from the checkpoint rather than from the inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
