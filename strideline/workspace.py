"""Where jobs write the tables they publish and the state they keep.

Output goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the session's checkpoint directory), which every executor can reach. A
local-mode session with neither set gets a fresh temporary folder; on a cluster
the setting is required, since a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_SUBDIR = "strideline"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strideline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run's output table."""
    return f"{shared_root(spark)}/{OUTPUT_SUBDIR}/{name}-{uuid.uuid4().hex}"
