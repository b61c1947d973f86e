"""Session helpers: time zone, configuration and shared work folders."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed join partitions at run time; the session time zone is pinned to
    UTC because every timestamp in the receipt data is a UTC wall clock.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Purchase texts, cut-offs and dates are UTC wall-clock values; parsing
    and truncating them in any other zone would shift days and months.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage tables write below
    this folder, which on a cluster must be shared storage visible to every
    executor. On a local master with no such setting a fresh temporary
    folder is used; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().removeprefix("file:")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run pandas functions on executors call this first. The
    package is zipped in memory once per Spark context, written to the
    shared checkpoint folder through Hadoop's file-system API (local disk,
    HDFS or an object store alike) and added with ``addPyFile``, so it works
    whether or not the package is installed on the executors.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tillroll_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = os.path.join(checkpoint_root(spark), f"pyfiles-{uuid.uuid4().hex[:12]}",
                          "tillroll.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._tillroll_shipped = True


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a block with ``spark.sql.shuffle.partitions`` set, restoring it afterwards.

    Defaults to the cluster's total cores. Used for iterative jobs over small
    derived graphs and for starting streaming queries, whose state keeps
    the partition count it started with.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
