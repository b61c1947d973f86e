"""Remove consumers who have gone from all stored tables at once.

A purge writes the three tables without the removed rows into a new version
folder and marks that folder as complete last of all. Readers use the newest
complete version, so they see either all tables before the purge or all after
it. A purge that was stopped leaves an unmarked folder, which the next
run fills again and completes.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import lookback_start
from tillroll.plans.base import DEFAULT_AS_OF, Tables
from tillroll.session import work_dir
from tillroll.sources import fs

TABLES = {"receipts": "receipt_id", "receipt_items": "rewards_receipt_id", "receipt_changes": "receipt_id"}
COMPLETE = "_PURGED"


def expired_consumers(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF, num_months: int = 24) -> DataFrame:
    """``user_id`` of consumers whose last upload is older than ``num_months`` months."""
    return (receipts.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max("receipt_scanned_at").alias("last"))
            .where(F.col("last") < lookback_start(as_of, num_months)).select("user_id"))


def purged_receipt_ids(receipts: DataFrame, expired: DataFrame) -> DataFrame:
    """``receipt_id`` of receipts that were uploaded by expired consumers and by no others."""
    owners = receipts.where(F.col("user_id").isNotNull()).select("receipt_id", "user_id").distinct()
    return (owners.join(expired.withColumn("expired", F.lit(True)), "user_id", "left")
            .groupBy("receipt_id").agg(F.count(F.lit(1)).alias("owners"), F.count("expired").alias("gone"))
            .where("owners = gone").select("receipt_id"))


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name[2:]) for name in fs.list_names(spark, store)
                  if name.startswith("v=") and fs.exists(spark, f"{store}/{name}/{COMPLETE}"))


def read_stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The tables of the newest complete version, or None before the first purge."""
    versions = _versions(spark, store)
    if not versions:
        return None
    return {name: spark.read.parquet(f"{store}/v={versions[-1]}/{name}") for name in TABLES}


def purge_expired_consumers(spark: SparkSession, tables: dict[str, DataFrame], store: str,
                            as_of: str | None = DEFAULT_AS_OF, num_months: int = 24) -> DataFrame:
    """Store ``tables`` without expired consumers as the next version and account for every row.

    ``tables`` holds ``receipts``, ``receipt_items`` and ``receipt_changes``. All
    rows of a purged receipt go, and all uploads of an expired consumer;
    everything else stays as it is. Returns ``table_name``, ``rows_before``,
    ``removed`` and ``kept``.
    """
    as_of = as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    folder = f"{store}/v={max(_versions(spark, store), default=-1) + 1}"
    expired = expired_consumers(tables["receipts"], as_of, num_months)
    # Stored first: all tables then lose the same receipts, and the history is read once for them.
    expired.write.mode("overwrite").parquet(f"{folder}/expired")
    expired = spark.read.parquet(f"{folder}/expired")
    purged_receipt_ids(tables["receipts"], expired).write.mode("overwrite").parquet(f"{folder}/purged")
    purged = spark.read.parquet(f"{folder}/purged")
    for name, key in TABLES.items():
        kept = tables[name].join(purged.select(F.col("receipt_id").alias(key)), key, "left_anti")
        if name == "receipts":
            kept = kept.join(expired, "user_id", "left_anti")
        kept.select(tables[name].columns).write.mode("overwrite").parquet(f"{folder}/{name}")
    fs.touch(spark, f"{folder}/{COMPLETE}")
    counted = [tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
               .crossJoin(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("kept")))  # one row each
               .select(F.lit(name).alias("table_name"), "rows_before",
                       (F.col("rows_before") - F.col("kept")).alias("removed"), "kept") for name in TABLES]
    return reduce(DataFrame.unionByName, counted)


def purge_expired_consumers_job(spark, tables_dir: str) -> DataFrame:
    """Rows removed and kept by a purge of consumers without an upload for two years."""
    t = Tables(spark, tables_dir)
    tables = {"receipts": t.receipts(), "receipt_items": t.items(), "receipt_changes": t.changes()}
    return purge_expired_consumers(spark, tables, work_dir(spark, "purged-tables"))
