"""Session construction and the shared work folder.

Jobs that persist intermediate tables (the event store, call store, published
recommendation lists) write them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the running session; it
must be a shared file system on a cluster, never a machine-local scratch path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "trailmetrics", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises when unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared work folder."""
    return "/".join([checkpoint_root(spark), "trailmetrics", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder, for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def inputs_fingerprint(paths: list[str]) -> str:
    """Identify a set of input files by path, size and modification time, on any file system.

    Derived tables (such as the event store) are keyed by this, so that a
    changed input builds a new table rather than reusing a stale one.
    """
    spark = SparkSession.active()
    digest = hashlib.sha1()
    for path in sorted(paths):
        digest.update(path.encode())
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        found = []
        while files and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
