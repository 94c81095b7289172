"""Where jobs keep what they write: model copies, stream checkpoints, outputs.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir`` (a location every executor can reach on a cluster).
Each run takes a fresh sub-folder, so nothing earlier is ever overwritten or
removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of the job ``name``."""
    return f"{shared_dir(spark)}/arbora/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def save_whole(spark: SparkSession, save: Callable[[str], None], path: str) -> str:
    """Have ``save`` write the next copy under ``path`` and, once all of it is
    written, mark the copy as complete. Returns the copy's folder."""
    number = 1
    while path_exists(spark, f"{path}/copy-{number}"):
        number += 1
    copy = f"{path}/copy-{number}"
    save(copy)
    marker, fs = _fs_path(spark, f"{copy}/_COMPLETE")
    fs.create(marker).close()
    return copy


def whole_copy(spark: SparkSession, path: str) -> str | None:
    """The first complete copy that ``save_whole`` left under ``path``, if any.
    Copies that a stopped job left half written are passed over."""
    number = 1
    while path_exists(spark, f"{path}/copy-{number}"):
        if path_exists(spark, f"{path}/copy-{number}/_COMPLETE"):
            return f"{path}/copy-{number}"
        number += 1
    return None


def stored_bytes(spark: SparkSession, path: str) -> int:
    """How many bytes the file or folder ``path`` holds."""
    p, fs = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def stored_files(spark: SparkSession, path: str) -> int:
    """How many files the file or folder ``path`` holds."""
    p, fs = _fs_path(spark, path)
    return fs.getContentSummary(p).getFileCount()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
