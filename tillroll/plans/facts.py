"""Tables built on corrected receipts: the fact table of purchase lines and restated store days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import leaf_category
from tillroll.plans.base import DEFAULT_AS_OF, DEFAULT_MONTHS, Tables, eligible_since, with_keys
from tillroll.plans.changes import apply_receipt_changes
from tillroll.session import work_dir
from tillroll.sources.versioned import VersionedTable


def purchase_line_facts(receipts: DataFrame, items: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct line of every current receipt, with its store key and leaf category.

    Repeated lines go before the join, by all their columns, so a receipt
    with very many lines is spread over tasks there, and Spark can split it in
    the join. Lines without a receipt and receipts without lines give no row.
    """
    current = with_keys(apply_receipt_changes(receipts, changes)).select(
        "receipt_id", "user_id", "store_id", "store_name", "purchase_time")
    lines = (items.where(F.col("rewards_receipt_id").isNotNull()).distinct()
             .withColumnRenamed("rewards_receipt_id", "receipt_id"))
    return current.join(lines, "receipt_id").select(
        "receipt_id", "item_index", "user_id", "store_id", "store_name", "purchase_time", "barcode",
        "description", "category", leaf_category().alias("last_elm"), "quantity", "final_price")


def replace_line_facts(facts: DataFrame, table_dir: str) -> DataFrame:
    """Write ``facts`` as the next whole version of a stored table and return the stored rows.

    Readers of ``VersionedTable.latest("purchase_lines")`` see the version before
    until this one is complete, and never rows of two versions.
    """
    spark = facts.sparkSession
    return spark.read.parquet(VersionedTable(spark, table_dir).commit("purchase_lines", facts))


def restated_store_days(receipts: DataFrame, changes: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                        num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Store days whose total or receipt count moves without repeated uploads and with corrections.

    The reported side counts every upload, the restated side each current
    receipt once. Both are summed in one aggregation, combined before the
    shuffle; a side without receipts counts 0 and has no total.
    """
    reported, restated = F.col("side") == "reported", F.col("side") == "restated"
    sides = [eligible_since(rows, as_of, num_months)
             .select("store_id", F.to_date("purchase_time").alias("purchase_date"), "receipt_total",
                     F.lit(side).alias("side"))
             for side, rows in (("reported", receipts), ("restated", apply_receipt_changes(receipts, changes)))]
    days = sides[0].unionByName(sides[1]).groupBy("store_id", "purchase_date").agg(
        F.sum(F.when(reported, F.col("receipt_total"))).alias("reported_total"),
        F.sum(F.when(restated, F.col("receipt_total"))).alias("restated_total"),
        F.count_if(reported).alias("reported_receipts"), F.count_if(restated).alias("restated_receipts"))
    amount = lambda name: F.coalesce(F.col(name), F.lit(0).cast("decimal(28,2)"))
    return (days.where(~F.col("reported_total").eqNullSafe(F.col("restated_total"))
                       | (F.col("reported_receipts") != F.col("restated_receipts")))
            .select("store_id", "purchase_date", "reported_total", "restated_total",
                    (amount("restated_total") - amount("reported_total")).alias("difference"),
                    "reported_receipts", "restated_receipts"))


def purchase_line_facts_job(spark, tables_dir: str) -> DataFrame:
    """The fact table of purchase lines, as written."""
    t = Tables(spark, tables_dir)
    return replace_line_facts(purchase_line_facts(t.receipts(), t.items(), t.changes()), work_dir(spark, "facts"))


def restated_store_days_job(spark, tables_dir: str) -> DataFrame:
    """Store days of the last twelve months that differ from what was reported."""
    t = Tables(spark, tables_dir)
    return restated_store_days(t.receipts(), t.changes())
