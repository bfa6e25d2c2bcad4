"""Working folders for jobs that write, placed under the cluster's shared checkpoint folder.

Jobs never write to a machine-local temporary folder on a cluster: they use the folder named
by ``spark.checkpoint.dir``. Only when the session names none (a local run or a test) is a
local folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only if none is configured."""
    root = spark.conf.get(_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CONF} to a folder that all executors share")
        # spark.checkpoint.dir cannot change at runtime; the context's checkpoint folder can.
        root = tempfile.mkdtemp(prefix="lakecurate-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakecurate/{name}-{uuid.uuid4().hex[:12]}"


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself for intermediate results."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
