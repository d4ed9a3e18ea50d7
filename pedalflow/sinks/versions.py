"""Replacing a stored table without a moment at which it is missing or half written.

A versioned table is a folder of ``version=<n>`` folders. A new version is
written beside the others and counts from the moment its last table is
complete; a run that stops before leaves the earlier version in force. Old
versions are kept until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _versions(spark: SparkSession, root: str) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def new_version(spark: SparkSession, root: str) -> str:
    """A folder for the next version; nothing is there yet."""
    return f"{root}/version={max(_versions(spark, root), default=0) + 1}"


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest version in which ``table``, the last one to be written, is complete."""
    for n in reversed(_versions(spark, root)):
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version={n}/{table}/_SUCCESS")
        if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
            return f"{root}/version={n}"
    return None
