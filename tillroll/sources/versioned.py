"""Versioned table folders with all-or-nothing versions and batch deltas.

A table ``<root>/<name>`` holds

* snapshots ``v=<n>``: the whole table as of batch ``n``, and
* deltas ``deltas/batch=<n>``: only the rows batch ``n`` changed.

Every folder is written by one Spark job; Spark's commit protocol writes
``_SUCCESS`` only when all tasks have committed, so a folder without it is
ignored. Writing batch ``n`` again (a rerun, or a streaming batch replayed
after a restart) overwrites its folder with the same content, which makes
the writes idempotent. A streaming batch therefore costs the size of its
changes, not of the table; readers merge the newest snapshot with the
deltas after it, and a periodic compaction writes a new snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import fs


class VersionedTable:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, version: int | None = None) -> str:
        base = os.path.join(self.root, name)
        return base if version is None else os.path.join(base, f"v={version:010d}")

    def exists(self, name: str) -> bool:
        return fs.exists(self.spark, os.path.join(self.path(name), "_SUCCESS"))

    def _complete(self, folder: str, prefix: str) -> list[int]:
        out = []
        for entry in fs.list_names(self.spark, folder):
            if entry.startswith(prefix) and fs.exists(
                    self.spark, os.path.join(folder, entry, "_SUCCESS")):
                out.append(int(entry[len(prefix):]))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete snapshots of ``name``."""
        return self._complete(self.path(name), "v=")

    def latest(self, name: str, before: int | None = None) -> str | None:
        """Path of the newest complete snapshot (older than ``before`` when given)."""
        vs = [v for v in self.versions(name) if before is None or v < before]
        return self.path(name, vs[-1]) if vs else None

    def commit(self, name: str, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as a snapshot (the next number by default) and return its path."""
        if version is None:
            vs = self.versions(name)
            version = vs[-1] + 1 if vs else 0
        out = self.path(name, version)
        df.write.mode("overwrite").parquet(out)
        return out

    def deltas_path(self, name: str) -> str:
        return os.path.join(self.path(name), "deltas")

    def write_delta(self, name: str, df: DataFrame, batch_id: int) -> str:
        """Write the rows one batch changed."""
        out = self.delta_path(name, batch_id)
        df.write.mode("overwrite").parquet(out)
        return out

    def delta_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.deltas_path(name), f"batch={batch_id}")

    def batches(self, name: str) -> list[int]:
        """Ids of the complete deltas of ``name``."""
        return self._complete(self.deltas_path(name), "batch=")

    def parts(self, name: str, upto: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
        """The newest snapshot (at or before ``upto``) and the deltas written after it.

        Deltas carry their batch id in column ``batch``; the snapshot, when
        present, is returned as it is.
        """
        vs = [v for v in self.versions(name) if upto is None or v <= upto]
        snapshot = self.spark.read.parquet(self.path(name, vs[-1])) if vs else None
        after = vs[-1] if vs else -1
        wanted = [b for b in self.batches(name) if b > after and (upto is None or b <= upto)]
        deltas = None
        if wanted:
            deltas = (self.spark.read.parquet(self.deltas_path(name))
                      .where(F.col("batch").isin(*wanted)))
        return snapshot, deltas
