"""Where jobs keep the tables, checkpoints and stream state they write.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``,
so every executor sees the same files and a lost executor does not lose them. Only when
the session names no such folder (a local session, as in tests) does ``shared_root``
make one and register it with the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a path or URI."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError as err:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this session") from err
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="tripkit-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
