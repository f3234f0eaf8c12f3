"""Where jobs put intermediate tables: the shared folder the cluster names as its checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a folder of its own, on the one machine it runs on.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running nightjar jobs")
    folder = tempfile.mkdtemp(prefix="nightjar-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    Used where an expensive intermediate (parsed XML, the staged keys of a run) feeds several
    branches of a plan: it is computed once, and a lost executor re-reads it instead of
    recomputing its whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
