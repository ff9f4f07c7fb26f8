"""Spark session defaults and the shared scratch location.

Every job in this package is written against the DataFrame API and relies on a few session
settings: UTC session time (hour buckets and printed timestamps), adaptive query execution
(runtime broadcast decisions, partition coalescing and skew-join splitting) and a checkpoint
directory on storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...); jobs cut lineage and stage intermediate
    tables there. Only a local-mode session without the setting gets a fresh temporary folder,
    which is then registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="feedloom-ckpt-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (works for any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder on its file system; raises when the rename is refused."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def make_path(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def names_beside(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder that holds ``path``, the latest changed first."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path).getParent()
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(parent) if fs.exists(parent) else []
    return [f.getPath().getName() for f in sorted(found, key=lambda f: -f.getModificationTime())]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "checkpoint_root",
    "fresh_dir",
    "path_exists",
    "rename_path",
    "make_path",
    "names_beside",
    "local_path",
]
