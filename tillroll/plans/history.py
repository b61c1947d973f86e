"""Every version of every receipt with the period in which it held.

A receipt exists from its first upload on. Until its first correction it reads
as last uploaded, from then on as last corrected. The history therefore
changes only at upload and correction times, and a report can be rerun as of
any past instant from the versions valid then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import timestamp_literal
from tillroll.operators import row_struct
from tillroll.plans.base import Tables
from tillroll.plans.changes import CHANGED_FIELDS, CHANGE_TYPES
from tillroll.sources import stored_table


def receipt_version_history(receipts: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per receipt and longest period ``[valid_from, valid_to)`` with unchanged values.

    ``valid_to`` is NULL while the version still holds; those rows are the
    current receipts. Deleted receipts have a gap, or no open period. Uploads
    at one instant count as the greatest whole row, corrections as the greatest
    change id. Repeated rows collapse before the windows, which sort only
    the distinct event times of a receipt.
    """
    values = F.struct(*CHANGED_FIELDS)
    uploads = receipts.groupBy("receipt_id", F.col("receipt_scanned_at").alias("at")).agg(
        F.max(row_struct(receipts)).alias("upload"))
    corrections = (changes.where(F.col("change_type").isin(*CHANGE_TYPES))
                   .groupBy("receipt_id", F.col("changed_at").alias("at"))
                   .agg(F.max(F.struct("change_id", "change_type", values.alias("values"))).alias("correction")))
    uploaded = F.struct(*[F.col(f"upload.{c}").alias(c) for c in CHANGED_FIELDS])
    events = (uploads.select("receipt_id", "at", uploaded.alias("uploaded"))
              .unionByName(corrections, allowMissingColumns=True)
              .groupBy("receipt_id", "at").agg(F.max("uploaded").alias("uploaded"), F.max("correction").alias("correction")))
    order = Window.partitionBy("receipt_id").orderBy("at")
    so_far = events.select("receipt_id", "at",
                           F.last("uploaded", ignorenulls=True).over(order).alias("uploaded"),
                           F.last("correction", ignorenulls=True).over(order).alias("correction"))
    exists = F.col("uploaded").isNotNull() & ~F.coalesce(F.col("correction.change_type") == "delete", F.lit(False))
    state = F.when(exists, F.coalesce("correction.values", "uploaded"))
    turns = (so_far.select("receipt_id", "at", state.alias("state"))
             .withColumn("before", F.lag("state").over(order))
             .where(~F.col("state").eqNullSafe(F.col("before"))))
    return (turns.withColumn("valid_to", F.lead("at").over(order)).where(F.col("state").isNotNull())
            .select("receipt_id", F.col("at").alias("valid_from"), "valid_to", "state.*"))


def receipts_as_of(history: DataFrame, instant: str) -> DataFrame:
    """The versions of a history that held at ``instant``, at most one per receipt."""
    at = timestamp_literal(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def receipt_version_history_job(spark, tables_dir: str) -> DataFrame:
    """All versions of all receipts, as written to the history table."""
    t = Tables(spark, tables_dir)
    return stored_table(receipt_version_history(t.receipts(), t.changes()), "receipt-history")
