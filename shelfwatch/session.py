"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that keep state (merge tables, ledgers, streaming checkpoints) or cut long
lineages need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; the engine only picks its own folder
when the setting is absent, as in a local test session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, registering it as the checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfwatch-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared work folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    The result has no lineage: a lost executor re-reads the written files
    instead of replaying every earlier step, and a DataFrame used several
    times is computed once. One write job, unlike ``checkpoint()``, which
    computes its input twice unless it is also cached.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
