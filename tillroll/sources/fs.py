"""Minimal file-system access through Hadoop's FileSystem API.

Used for commit markers and listing version folders, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``, replacing any existing one."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
