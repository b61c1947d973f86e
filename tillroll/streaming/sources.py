"""Streaming sources: receipt uploads and the correction feed.

Both read a landing folder of Parquet files as a file stream. Files are
taken in arrival (modification time) order, at most
``max_files_per_trigger`` per micro-batch (which bounds the first batch of a
backfill), and the offsets of every batch are logged in the query's
checkpoint, so a restarted query replays exactly the batches it had not
finished. No job depends on where batch boundaries fall: lateness is a
rule per row, and the first upload of a receipt is chosen by upload time
within a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import purchase_time, store_key
from tillroll.session import use_utc
from tillroll.sources import CHANGES_SCHEMA, RECEIPTS_SCHEMA

# An upload is late when it is scanned more than this many days after purchase.
LATE_AFTER_DAYS = 3
MICROS_PER_HOUR = 3_600_000_000


def upload_delay_micros() -> Column:
    """Upload time minus purchase time in microseconds (NULL when unreadable)."""
    return F.unix_micros("receipt_scanned_at") - F.unix_micros("purchase_time")


def is_late() -> Column:
    """Scanned more than three days after the purchase (uploads before it are not late)."""
    return upload_delay_micros() > F.lit(LATE_AFTER_DAYS * 24 * MICROS_PER_HOUR)


def receipt_uploads(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream of raw receipt uploads with ``purchase_time`` and ``store_id`` added."""
    use_utc(spark)
    reader = spark.readStream.schema(RECEIPTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir)
    return raw.select("*", purchase_time().alias("purchase_time"), store_key().alias("store_id"))


def receipt_change_feed(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream of corrections as they arrive."""
    use_utc(spark)
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
