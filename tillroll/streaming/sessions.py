"""Sessions of each consumer's uploads, kept up to date as uploads arrive.

A session is a longest run of uploads with pauses of at most ``GAP_MINUTES``.
Uploads that fall into one slot of that length always share a session, so every
micro-batch is first reduced to one piece per consumer, slot and receipt. The pieces
are all that is kept: joining them where no longer pause lies between gives
the same sessions whatever batches the uploads came in. A late upload that closes
a pause therefore joins the two sessions beside it, a session may go on for ever,
and a consumer who floods the service adds few pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import sinks
from tillroll.streaming.jobs import start_query
from tillroll.streaming.sources import receipt_uploads

GAP_MINUTES = 30
_GAP_MICROS = GAP_MINUTES * 60_000_000
_PIECE_KEYS = ["user_id", "slot", "receipt_id"]

SESSIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("uploads", T.LongType()),
    T.StructField("receipts", T.LongType()), T.StructField("total", T.DoubleType())])


def upload_pieces(uploads: DataFrame) -> DataFrame:
    """Uploads by consumer, slot and receipt; those without a consumer are left out."""
    at = F.col("receipt_scanned_at")
    return (uploads.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.floor(F.unix_micros(at) / _GAP_MICROS).alias("slot"), "receipt_id")
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("uploads"),
                 F.sum("receipt_total").cast("decimal(38,2)").alias("total")))


def add_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of different batches added up by consumer, slot and receipt."""
    return pieces.groupBy(*_PIECE_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("uploads").alias("uploads"),
        F.sum("total").cast("decimal(38,2)").alias("total"))


def join_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions made of pieces between which no pause exceeds the gap."""
    slots = pieces.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opened = F.when(pause.isNull() | (pause > _GAP_MICROS), F.col("first"))
    slots = (slots.withColumn("opened", opened)
             .select("user_id", "slot", F.last("opened", ignorenulls=True).over(order).alias("session_start")))
    return (pieces.join(slots, ["user_id", "slot"]).groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("uploads").alias("uploads"),
                 F.countDistinct("receipt_id").alias("receipts"), F.sum("total").cast("double").alias("total"))
            .select(*SESSIONS_SCHEMA.fieldNames()))


def _stored_pieces(table: VersionedTable, upto: int | None = None) -> DataFrame | None:
    snapshot, deltas = table.parts("pieces", upto)
    if deltas is None:
        return snapshot
    deltas = deltas.drop("batch")
    return add_pieces(deltas if snapshot is None else snapshot.unionByName(deltas))


def stream_upload_sessions(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = 1000,
                           state_partitions: int | None = None) -> list[StreamingQuery]:
    """Keep the sessions of every consumer in ``<output>/pieces``; read them with ``read_upload_sessions``.

    Each batch writes only its own pieces. After a stop the checkpoint replays the
    unfinished batch, which replaces its pieces, so no upload is lost or counted twice.
    """
    table = VersionedTable(spark, output_dir)
    written: list[int] = []

    def keep(batch: DataFrame, batch_id: int) -> None:
        table.write_delta("pieces", upload_pieces(batch), batch_id)
        written.append(batch_id)
        if (batch_id + 1) % sinks.COMPACT_EVERY == 0:
            sinks.compact(spark, table, "pieces", batch_id, written, lambda: _stored_pieces(table, batch_id))

    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    return [start_query(spark, uploads.writeStream.foreachBatch(keep), checkpoint_dir, "upload_sessions",
                        available_now, state_partitions)]


def read_upload_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All sessions so far, those still open included."""
    pieces = _stored_pieces(VersionedTable(spark, output_dir))
    return spark.createDataFrame([], SESSIONS_SCHEMA) if pieces is None else join_sessions(pieces)
