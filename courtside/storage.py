"""Where jobs write their tables.

Jobs that persist a result take an explicit output path.  When none is given
they write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of an executor.  Only a local session without that setting gets a
fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; on a cluster it must name a folder that every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="courtside-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` usable and returns the folder it writes to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for table ``name`` below the shared folder."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_parquet(df, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Writes ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(spark: SparkSession, df, name: str):
    """Writes ``df`` once to a new table below the shared folder and returns the table.

    Iterative jobs read their input many times; reading a written table cuts
    the lineage (a lost executor re-reads files instead of recomputing the
    plan) and makes every pass a pruned columnar scan.
    """
    path = new_output_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)
