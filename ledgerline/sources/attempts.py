"""Attempt folders: replacing and resuming outputs without deleting anything.

A job that must replace earlier output, redo a partial write or replay a
micro-batch writes into a fresh ``attempt=<time>-<id>`` folder below its
output folder. Spark marks a completely written folder with ``_SUCCESS``;
readers take the newest complete attempt, so partial or superseded attempts
are ignored rather than removed. Removing old attempts is left to the owner
of the storage and its retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_PREFIX = "attempt="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists; for jobs to call before they write anything."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a completely written Spark output (its _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (names only, no data read)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def fresh_attempt(folder: str) -> str:
    """A new attempt folder, named so that later attempts sort after earlier ones."""
    return f"{folder.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, folder: str) -> str | None:
    """The newest completely written attempt below ``folder``, if any."""
    for name in reversed(subfolders(spark, folder, _PREFIX)):
        path = f"{folder.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None
