"""Session helpers: building a session and finding shared folders.

Jobs that write results or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  Only
when that setting is absent *and* Spark runs in local mode do we create a
private temporary folder, as tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs (AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset and the master is local, a fresh temporary folder is created and
    installed as the checkpoint dir; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random sub-folder; report the folder Spark uses.
    return sc.getCheckpointDir() or root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, not yet existing, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return _join(root, f"tessera-out/{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, rel: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + rel
    return os.path.join(root, rel)
