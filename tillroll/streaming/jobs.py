"""Streaming jobs over receipt uploads and the correction feed.

Every job takes a landing folder to read, an output folder and a checkpoint
folder (which must be on shared storage on a cluster), starts its
streaming queries and returns them. ``available_now=True`` processes
everything that has landed and stops, which is also how a scheduled
incremental run works; ``False`` keeps the queries running.

No job sets an event-time watermark on the purchase time: mistyped purchase
years (several years in the future) would push such a watermark past all
real data and drop it. Late uploads are instead excluded by a per-row rule
(scanned more than three days after purchase). Aggregation state is
therefore kept per output key (store and day, hour, ...), the size of the
published result itself.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import device_name, has_any, leaf_category
from tillroll.operators import dense_top_per_group
from tillroll.plans.changes import current_receipts, last_changes
from tillroll.session import shuffle_partitions, work_dir
from tillroll.sources import CHANGES_SCHEMA, RECEIPTS_SCHEMA
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming import sinks
from tillroll.streaming.sinks import read_upserts, upsert_by_batch
from tillroll.streaming.sources import (
    MICROS_PER_HOUR,
    is_late,
    receipt_change_feed,
    receipt_uploads,
    upload_delay_micros,
)


def start_query(spark: SparkSession, writer, checkpoint_dir: str, name: str, available_now: bool,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger.

    A streaming query keeps the number of shuffle (and state) partitions it
    was first started with for the life of its checkpoint. It is set to
    ``state_partitions`` (by default the cluster's total cores) while the
    query starts, and the session setting is restored afterwards; the query
    runs on its own copy of the session.
    """
    writer = writer.option("checkpointLocation", os.path.join(checkpoint_dir, name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def _counted(uploads: DataFrame) -> DataFrame:
    """Uploads with a readable purchase time that are not late."""
    return uploads.where(F.col("purchase_time").isNotNull() & ~is_late())


# Daily spend per store -------------------------------------------------------------

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("purchase_date", T.DateType()),
    T.StructField("daily_total", T.DoubleType()), T.StructField("receipts", T.LongType())])


def stream_store_daily_totals(spark: SparkSession, landing_dir: str, output_dir: str,
                              checkpoint_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Maintain daily spend per store as uploads arrive; late uploads go to a side table.

    Publishes the changed totals of every batch to ``<output>/daily_totals``
    (read with ``read_store_daily_totals``) and appends late uploads to
    ``<output>/late_uploads``.
    """
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    counted = _counted(uploads).where(F.col("store_id").isNotNull())
    agg = counted.groupBy("store_id", F.to_date("purchase_time").alias("purchase_date")).agg(
        F.sum("receipt_total").alias("_sum"), F.count(F.lit(1)).alias("receipts"))
    table = VersionedTable(spark, output_dir)

    def finish(b):
        return b.select("store_id", "purchase_date", F.col("_sum").cast("double").alias("daily_total"),
                        "receipts")

    totals = start_query(spark, agg.writeStream.outputMode("update").foreachBatch(
        upsert_by_batch(spark, table, "daily_totals", ["store_id", "purchase_date"], finish)),
        checkpoint_dir, "daily_totals", available_now, state_partitions)
    late = uploads.where(is_late()).drop("purchase_time", "store_id")
    side = start_query(spark, late.writeStream.format("parquet").outputMode("append")
                  .option("path", os.path.join(output_dir, "late_uploads")),
                  checkpoint_dir, "late_uploads", available_now, state_partitions)
    return [totals, side]


def read_store_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest published daily totals."""
    return read_upserts(spark, VersionedTable(spark, output_dir), "daily_totals",
                        ["store_id", "purchase_date"], DAILY_TOTALS_SCHEMA)


def read_top_stores_daily(spark: SparkSession, output_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing stores of every purchase day, from the live daily totals.

    Ranked by spend (NULL last), ties by store key, numbered 1..k; the
    row-number filter keeps at most ``k`` rows per day in each task before
    the shuffle.
    """
    totals = read_store_daily_totals(spark, output_dir)
    return dense_top_per_group(
        totals, ["purchase_date"],
        [F.col("daily_total").desc_nulls_last(), F.col("store_id").asc()], k,
    ).select("purchase_date", "rank", "store_id", "daily_total", "receipts")


# Lines per store, leaf category and day -------------------------------------------

CATEGORY_COUNTS_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("last_elm", T.StringType()),
    T.StructField("purchase_date", T.DateType()), T.StructField("count", T.LongType())])


#: Rows of a bucket, few enough to be sorted in memory.
BUCKET_ROWS = 1_000_000


def _bucketed(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Store ``df``, of at most ``rows`` rows, in a new folder in buckets by ``key``; joins by ``key`` read it unshuffled."""
    spark = df.sparkSession
    folder = work_dir(spark, "buckets")
    name = os.path.basename(folder).replace("-", "_")
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(rows / BUCKET_ROWS))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", folder).saveAsTable(name))
    return spark.table(name)


def stream_category_counts_by_store(spark: SparkSession, landing_dir: str, items: DataFrame,
                                    output_dir: str, checkpoint_dir: str,
                                    available_now: bool = True,
                                    max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Count lines per store, leaf and day as uploads arrive, joined to stored lines.

    Counted uploads are on time, readable and carry an address or phone.
    The lines of ``items`` are stored in buckets by receipt id at the start,
    so the join of a micro-batch shuffles its uploads only.
    """
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    heads = (_counted(uploads).where(has_any("store_address", "store_phone"))
             .select("receipt_id", "store_id", F.to_date("purchase_time").alias("purchase_date")))
    lines = (items.where(F.col("rewards_receipt_id").isNotNull())
             .select(F.col("rewards_receipt_id").alias("receipt_id"),
                     leaf_category("category").alias("last_elm"))
             .where(F.col("last_elm").isNotNull()))
    agg = (heads.join(_bucketed(lines, "receipt_id", items.count()), "receipt_id")
           .groupBy("store_id", "last_elm", "purchase_date").agg(F.count(F.lit(1)).alias("count")))
    table = VersionedTable(spark, output_dir)
    return [start_query(spark, agg.writeStream.outputMode("update").foreachBatch(
        upsert_by_batch(spark, table, "category_counts", ["store_id", "last_elm", "purchase_date"])),
        checkpoint_dir, "category_counts", available_now, state_partitions)]


def read_category_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_upserts(spark, VersionedTable(spark, output_dir), "category_counts",
                        ["store_id", "last_elm", "purchase_date"], CATEGORY_COUNTS_SCHEMA)


# Distinct (purchase time, agent) pairs per year and device -------------------------

DEVICE_PAIRS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("device", T.StringType()),
    T.StructField("count", T.LongType())])


def stream_device_pairs_by_year(spark: SparkSession, landing_dir: str, output_dir: str,
                                checkpoint_dir: str, available_now: bool = True,
                                max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Count distinct (purchase time, agent) pairs per year and device over the whole stream.

    Seen pairs are kept in the streaming deduplication state, so a pair is
    counted once however often and however late it recurs.
    """
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    pairs = (_counted(uploads).select("purchase_time", "consumer_user_agent")
             .dropDuplicates(["purchase_time", "consumer_user_agent"]))
    agg = pairs.groupBy(F.year("purchase_time").alias("year"),
                        device_name("consumer_user_agent").alias("device")).agg(
        F.count(F.lit(1)).alias("count"))
    table = VersionedTable(spark, output_dir)
    return [start_query(spark, agg.writeStream.outputMode("update").foreachBatch(
        upsert_by_batch(spark, table, "device_pairs", ["year", "device"])),
        checkpoint_dir, "device_pairs", available_now, state_partitions)]


def read_device_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_upserts(spark, VersionedTable(spark, output_dir), "device_pairs",
                        ["year", "device"], DEVICE_PAIRS_SCHEMA)


# Receipts and spend per purchase hour ----------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("receipts", T.LongType()), T.StructField("total", T.DoubleType()),
    T.StructField("stores", T.LongType())])
_STORE_HOURS_SCHEMA = "window_start timestamp, window_end timestamp, store_id string, receipts long, spend decimal(28,2)"


def stream_hourly_receipt_counts(spark: SparkSession, landing_dir: str, output_dir: str,
                                 checkpoint_dir: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Receipts, spend and distinct stores per UTC purchase hour, late uploads left out.

    State and output hold one row per hour and store, so an hour with very
    many stores is spread over all tasks; reading adds them up.
    """
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    agg = _counted(uploads).groupBy(F.window("purchase_time", "1 hour").alias("w"), "store_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("receipt_total").alias("spend"))

    def finish(b):
        return b.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "store_id", "receipts", "spend")

    table = VersionedTable(spark, output_dir)
    return [start_query(spark, agg.writeStream.outputMode("update").foreachBatch(
        upsert_by_batch(spark, table, "hourly", ["window_start", "store_id"], finish)),
        checkpoint_dir, "hourly", available_now, state_partitions)]


def read_hourly_receipt_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest published figures of every hour."""
    stores = read_upserts(spark, VersionedTable(spark, output_dir), "hourly", ["window_start", "store_id"],
                          T.StructType.fromDDL(_STORE_HOURS_SCHEMA))
    return stores.groupBy("window_start", "window_end").agg(
        F.sum("receipts").alias("receipts"), F.sum("spend").cast("double").alias("total"),
        F.count("store_id").alias("stores"))


# First upload of every receipt id --------------------------------------------------

def stream_dedupe_receipts(spark: SparkSession, landing_dir: str, output_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = 1000,
                           state_partitions: int | None = None) -> list[StreamingQuery]:
    """Append each receipt id once, at its first upload, to table ``<output>/receipts``.

    Seen ids live in the streaming deduplication state (ids only) in the
    checkpoint. Within a micro-batch the row with the smallest upload time
    wins, ties to the greatest whole row. Each batch appends its rows as one
    delta, which a replay after a restart writes again.
    """
    columns = [f.name for f in RECEIPTS_SCHEMA.fields]
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger).select(*columns)
    # The state passes an id only in the batch that brings it first, next to all uploads of that batch.
    unseen = uploads.select("receipt_id").dropDuplicates(["receipt_id"]).withColumn("unseen", F.lit(True))
    marked = uploads.unionByName(unseen, allowMissingColumns=True)
    table = VersionedTable(spark, output_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        upload = F.struct((-F.unix_micros("receipt_scanned_at")).alias("earliest"), *columns)
        first = (batch.groupBy("receipt_id")
                 .agg(F.max("unseen").alias("unseen"), F.max(F.when(F.col("unseen").isNull(), upload)).alias("upload"))
                 .where("unseen").select(*[F.col(f"upload.{c}") for c in columns]))
        table.write_delta("receipts", first, batch_id)

    return [start_query(spark, marked.writeStream.foreachBatch(append), checkpoint_dir, "first_uploads",
                   available_now, state_partitions)]


def read_deduped_receipts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The first upload of every receipt id so far."""
    _, rows = VersionedTable(spark, output_dir).parts("receipts")
    return spark.createDataFrame([], RECEIPTS_SCHEMA) if rows is None else rows.drop("batch")


# Corrections applied to stored receipts --------------------------------------------

def stream_apply_receipt_changes(spark: SparkSession, base_receipts: DataFrame,
                                 changes_landing_dir: str, output_dir: str, checkpoint_dir: str,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Merge the correction feed into stored receipts, batch by batch.

    ``base_receipts`` (one row per receipt id) is stored once as
    ``<output>/base``. Each batch records the deciding correction per
    receipt among its own corrections as its delta of ``<output>/state``;
    the current state is the deciding correction over all deltas (by
    correction time, then id, whatever the batch), so an older correction
    arriving after a newer one loses to it, and a replayed batch rewrites
    the same delta.
    """
    table = VersionedTable(spark, output_dir)
    if not table.exists("base"):
        base_receipts.write.mode("overwrite").parquet(table.path("base"))

    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write_delta("state", last_changes(batch), batch_id)
        written.append(batch_id)
        if (batch_id + 1) % sinks.COMPACT_EVERY == 0:
            sinks.compact(spark, table, "state", batch_id, written,
                          lambda: _deciding(table, batch_id))

    feed = receipt_change_feed(spark, changes_landing_dir, max_files_per_trigger)
    return [start_query(spark, feed.writeStream.foreachBatch(merge), checkpoint_dir, "changes",
                   available_now, state_partitions)]


def _deciding(table: VersionedTable, upto: int | None = None) -> DataFrame | None:
    snapshot, deltas = table.parts("state", upto)
    if deltas is None:
        return snapshot
    deltas = deltas.drop("batch")
    return last_changes(deltas if snapshot is None else snapshot.unionByName(deltas))


def read_current_receipts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Stored receipts with the deciding corrections so far applied."""
    table = VersionedTable(spark, output_dir)
    base = spark.read.parquet(table.path("base"))
    state = _deciding(table)
    if state is None:
        state = spark.createDataFrame([], CHANGES_SCHEMA)
    return current_receipts(base, state)


# Late and unreadable uploads -------------------------------------------------------

def quarantine_rows(uploads: DataFrame) -> DataFrame:
    """Unreadable or late uploads with their reason and delay in hours."""
    reason = (F.when(F.col("purchase_time").isNull(), F.lit("unreadable"))
              .when(is_late(), F.lit("late")))
    return uploads.select(
        "receipt_id", "receipt_scanned_at", F.col("receipt_purchase_date").alias("raw_purchase_date"),
        reason.alias("reason"),
        (upload_delay_micros() / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours")
    ).where(F.col("reason").isNotNull())


def stream_late_receipts_quarantine(spark: SparkSession, landing_dir: str, output_dir: str,
                                    checkpoint_dir: str, available_now: bool = True,
                                    max_files_per_trigger: int | None = 1000,
                              state_partitions: int | None = None) -> list[StreamingQuery]:
    """Append late or unreadable uploads to ``<output>/quarantine`` exactly once."""
    uploads = receipt_uploads(spark, landing_dir, max_files_per_trigger)
    return [start_query(spark, quarantine_rows(uploads).writeStream.format("parquet").outputMode("append")
                   .option("path", os.path.join(output_dir, "quarantine")),
                   checkpoint_dir, "quarantine", available_now, state_partitions)]


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.StringType()), T.StructField("receipt_scanned_at", T.TimestampType()),
    T.StructField("raw_purchase_date", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("delay_hours", T.DoubleType())])


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(output_dir, "quarantine"))
