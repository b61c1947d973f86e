"""Correct the latest store days for receipts that consumers have yet to upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedupe import row_struct
from tillroll.plans.base import DEFAULT_AS_OF, Tables, with_keys


def nowcast_store_days(receipts: DataFrame, as_of: str = DEFAULT_AS_OF, recent_days: int = 90,
                       settled_days: int = 365) -> DataFrame:
    """Spend of the last ``recent_days`` store days, scaled up by the share of receipts uploaded by then.

    Only uploads before ``as_of``, a midnight, are used. How many receipts arrive within so
    many days is learned from the ``settled_days`` purchase days before the recent ones. Their delays are first
    counted by day, so what is compared with the recent days is a short table.
    """
    now, today = F.lit(as_of).cast("timestamp"), F.lit(as_of).cast("date")
    known = receipts.where(F.col("receipt_scanned_at") < now)
    picked = known.groupBy("receipt_id").agg(F.max(row_struct(known, [F.col("receipt_scanned_at")])).alias("row"),
                                             F.min("receipt_scanned_at").alias("first_upload"))
    bought = (with_keys(picked.select("row.*", "first_upload"))
              .withColumn("purchase_date", F.to_date("purchase_time"))
              .withColumn("age", F.date_diff(today, "purchase_date"))
              .select("store_id", "purchase_date", "age", "receipt_total",
                      F.date_diff(F.to_date("first_upload"), "purchase_date").alias("delay")))
    delays = (bought.where(F.col("age").between(recent_days + 1, recent_days + settled_days))
              .groupBy("delay").agg(F.count(F.lit(1)).alias("n")))
    arrived = (delays.select("delay", "n", F.explode(F.sequence(F.lit(1), F.lit(recent_days))).alias("age"))
               .groupBy("age").agg((F.sum(F.when(F.col("delay") < F.col("age"), F.col("n")).otherwise(0))
                                    / F.sum("n")).alias("completeness")))
    days = (bought.where(F.col("age").between(1, recent_days) & F.col("store_id").isNotNull())
            .groupBy("store_id", "purchase_date", "age")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("receipt_total").cast("double").alias("spend")))
    # At most one row for each recent day.
    return days.join(F.broadcast(arrived), "age", "left").select(
        "store_id", "purchase_date", "receipts", "spend", "completeness",
        F.try_divide("spend", "completeness").alias("estimated_spend"))


def nowcast_store_days_job(spark, tables_dir: str) -> DataFrame:
    """Corrected spend of the last 90 store days."""
    return nowcast_store_days(Tables(spark, tables_dir).receipts())
