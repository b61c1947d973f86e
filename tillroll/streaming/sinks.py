"""Exactly-once sinks for streaming results.

``upsert_by_batch`` records the rows a micro-batch updated as that batch's
delta of a versioned table; reading takes, per key, the row of the newest
batch. A batch replayed after a restart rewrites the same delta instead of
applying its rows twice, and each batch writes only what it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import pick_per_key
from tillroll.sources import fs
from tillroll.sources.versioned import VersionedTable

COMPACT_EVERY = 20


def merged_upserts(table: VersionedTable, name: str, keys: Sequence[str],
                   upto: int | None = None) -> DataFrame | None:
    """The table as of batch ``upto``: per key, the row of the newest batch."""
    snapshot, deltas = table.parts(name, upto)
    if deltas is None:
        return snapshot
    if snapshot is not None:
        deltas = snapshot.withColumn("batch", F.lit(-1)).unionByName(deltas)
    # The grouping treats NULL as a key value of its own (e.g. a NULL device).
    newest = pick_per_key(deltas, keys, [F.col("batch")])
    return newest.drop("batch")


def upsert_by_batch(spark: SparkSession, table: VersionedTable, name: str, keys: Sequence[str],
                    finish: Callable[[DataFrame], DataFrame] | None = None,
                    compact_every: int | None = None):
    """A ``foreachBatch`` function recording the updated rows of each batch in table ``name``.

    ``finish`` turns the aggregated batch rows into the published layout.
    Every ``compact_every`` batches (default ``COMPACT_EVERY``) the merged
    table is written as a snapshot, so readers merge at most that many
    deltas. Deltas this run wrote that the previous snapshot already covers
    are then removed: readers that started before that snapshot have had a
    whole compaction interval to finish, and a replayed batch always finds
    the older snapshot and the deltas after it.
    """
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        table.write_delta(name, rows, batch_id)
        written.append(batch_id)
        if (batch_id + 1) % (compact_every or COMPACT_EVERY) == 0:
            compact(spark, table, name, batch_id, written,
                    lambda: merged_upserts(table, name, keys, batch_id))
    return merge


def compact(spark: SparkSession, table: VersionedTable, name: str, batch_id: int,
            written: list[int], merged: Callable[[], DataFrame]) -> None:
    """Write snapshot ``batch_id`` and remove this run's deltas the older snapshot covers.

    ``written`` lists the deltas this run wrote and is updated in place.
    """
    older = [v for v in table.versions(name) if v < batch_id]
    table.commit(name, merged(), version=batch_id)
    if older:
        for b in [b for b in written if b <= older[-1]]:
            fs.delete_folder(spark, table.delta_path(name, b))
            written.remove(b)


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_upserts(spark: SparkSession, table: VersionedTable, name: str, keys: Sequence[str],
                 schema) -> DataFrame:
    """The current table, or an empty table before the first batch."""
    merged = merged_upserts(table, name, keys)
    if merged is None:
        return spark.createDataFrame([], schema)
    return merged.select(*[f.name for f in schema.fields])
