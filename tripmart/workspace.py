"""Where jobs keep their intermediate and output tables.

Intermediate tables live under the shared folder the session names in
``spark.checkpoint.dir``, so that every executor of a cluster can read them
and a lost executor never loses written data.  Only a local session that
names no such folder (a test session) gets a private temporary folder; a
cluster session without one is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set on the context if not set yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session: the server owns the context and its settings.
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tripmart-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, which later steps read instead of recomputing them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = _join(root, f"tripmart-{label}-{uuid.uuid4().hex[:12]}")
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name
