"""Session helpers: building a session and locating the shared work folder.

Jobs that must survive executor loss or a restart (fold models, streaming
state, written tables) keep their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the session; a session is
only given one of our choosing when it has none (local runs and tests).
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate files.

    Reads ``spark.checkpoint.dir`` from the session.  Raises when it is unset,
    because a machine-local fallback would not survive the loss of a node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return posixpath.join(checkpoint_root(spark), "ledgerlens", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared work folder, for one run."""
    return work_path(spark, *parts, "run-" + uuid.uuid4().hex)


def fingerprint(*items) -> str:
    """A short stable digest of job parameters, used to name reusable outputs."""
    text = json.dumps(items, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def data_version(spark: SparkSession, root: str, tables: Sequence[str] = ()) -> str:
    """A digest of the names, sizes and times of the files below ``root``; replaced tables change it.

    With ``tables``, only their files count.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        if not tables or any(f"/{t}." in name for t in tables):
            found.append((name, status.getLen(), status.getModificationTime()))
    return fingerprint(sorted(found))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())
