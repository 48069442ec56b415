"""Where a job keeps its own intermediate and output folders.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder under the system temporary directory, made for this run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    configured = spark.conf.get(_CONF, None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``.

    Raises on a cluster session without ``spark.checkpoint.dir``: a
    machine-local folder would be lost with the executor that wrote it.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="servq-checkpoint-")
        spark.conf.set(_CONF, root)
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
