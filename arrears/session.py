"""Session helpers: the shared checkpoint folder and per-run scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below it.  It must be set on
    the session (or on the SparkContext) by whoever runs the job.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder: use a fresh scratch one.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage).

    Used where a per-user table feeds more than one action, so the raw event
    tables behind it are scanned once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
