"""Session and storage-location helpers."""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

RELEASE_SECONDS = 1.2


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and run folders live below it, so
    they survive the loss of any executor.  Only a local-mode session without
    the setting gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="meeplelens-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def step_done(spark: SparkSession, folder: str) -> bool:
    """A write step is finished when its folder holds Spark's ``_SUCCESS`` marker."""
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Finished ``version=N`` folders below ``root``, as sorted numbers."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            folder = os.path.join(root, name)
            if step_done(spark, folder):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def list_subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` whose name starts with ``prefix``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs whose results are stored.

    Spark deletes them once the JVM has collected their plans.  Python's own
    references to plans form cycles, so Python has to let go of them first,
    which the JVM is told a moment later.
    """
    gc.collect()
    time.sleep(RELEASE_SECONDS)
    spark.sparkContext._jvm.System.gc()
