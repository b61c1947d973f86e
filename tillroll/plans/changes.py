"""The correction feed: validation and merging into current receipts.

A correction either updates the six store and purchase fields of a receipt
(nulls included) or deletes it. Only the last correction of a receipt, by
``changed_at`` and then ``change_id``, decides its state, so corrections can
be merged in any order and any number of times with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import pick_per_key
from tillroll.plans.base import Tables
from tillroll.plans.receipts import latest_receipts
from tillroll.session import work_dir
from tillroll.sources import stored_table
from tillroll.sources.versioned import VersionedTable

CHANGED_FIELDS = ["store_name", "store_address", "store_number", "store_phone", "receipt_total",
                  "receipt_purchase_date"]
CHANGE_TYPES = ("update", "delete")
CURRENT_COLUMNS = ["receipt_id", "user_id", "store_name", "store_address", "store_number",
                   "store_phone", "receipt_total", "receipt_purchase_date", "receipt_scanned_at",
                   "consumer_user_agent", "last_change_id"]


def receipt_changes_validation(changes: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per (correction row, failed check).

    Checks: ``redelivered`` for every copy after the first of a change id,
    ``unknown_receipt`` for corrections of receipt ids no receipt has,
    ``tied`` when another change id of the same receipt has the same
    ``changed_at``, and ``bad_type`` for a type other than update or
    delete. Copies of a change id are counted in one aggregation, so a
    change delivered very many times is combined map-side.
    """
    copies = changes.groupBy("change_id", "receipt_id", "changed_at", "change_type").agg(
        F.count(F.lit(1)).alias("_copies"))
    known = receipts.select("receipt_id").distinct().withColumn("_known", F.lit(True))
    ties = (copies.groupBy("receipt_id", "changed_at")
            .agg(F.countDistinct("change_id").alias("_ids")))
    flagged = (copies.join(known, "receipt_id", "left")
               .join(ties, ["receipt_id", "changed_at"], "left"))
    n = F.col("_copies").cast("int")
    reasons = F.concat(
        F.array_repeat(F.lit("redelivered"), n - 1),
        F.array_repeat(F.lit("unknown_receipt"), F.when(F.col("_known").isNull(), n).otherwise(0)),
        F.array_repeat(F.lit("tied"), F.when(F.col("_ids") > 1, n).otherwise(0)),
        F.array_repeat(F.lit("bad_type"),
                       F.when(F.col("change_type").isin(*CHANGE_TYPES), 0).otherwise(n)))
    return flagged.select("change_id", "receipt_id", "changed_at",
                          F.explode(reasons).alias("reason"))


def last_changes(changes: DataFrame) -> DataFrame:
    """The deciding correction per receipt id among valid corrections.

    Copies of a change id collapse; the greatest (``changed_at``,
    ``change_id``) wins. The result is also the merge state kept between
    batches of a streaming merge.
    """
    valid = changes.where(F.col("change_type").isin(*CHANGE_TYPES))
    return pick_per_key(valid, ["receipt_id"], [F.col("changed_at"), F.col("change_id")])


def merge_last_changes(state: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Merge a batch of corrections into the per-receipt deciding corrections."""
    return last_changes(state.unionByName(new_changes.select(*state.columns)))


def current_receipts(base: DataFrame, deciding: DataFrame) -> DataFrame:
    """Apply the deciding correction of each receipt to the base receipts.

    Deleted receipts drop out; updated ones take the six corrected fields,
    nulls included; corrections of unknown receipts are ignored.
    """
    ch = deciding.select("receipt_id", F.col("change_id").alias("_change_id"),
                         F.col("change_type").alias("_type"),
                         *[F.col(c).alias(f"_new_{c}") for c in CHANGED_FIELDS])
    joined = base.join(ch, "receipt_id", "left").where(
        F.col("_type").isNull() | (F.col("_type") != "delete"))
    updated = F.col("_type") == "update"
    cols = []
    for c in CURRENT_COLUMNS[:-1]:
        if c in CHANGED_FIELDS:
            cols.append(F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.col("_change_id").alias("last_change_id"))
    return joined.select(*cols)


def apply_receipt_changes(receipts: DataFrame, changes: DataFrame) -> DataFrame:
    """Current receipts: the latest upload of each receipt with its corrections applied."""
    return current_receipts(latest_receipts(receipts), last_changes(changes))


def merge_changes_into_table(spark, receipts: DataFrame, changes: DataFrame,
                             table_path: str) -> DataFrame:
    """Merge uploads and corrections into a stored current-receipts table.

    The table keeps the latest upload (``base``) and the deciding correction
    (``state``) per receipt. Each merge folds new uploads into the one and new
    corrections into the other and writes both as the next version folders.
    Merging the same corrections again gives the same state; a merge that
    stopped half-way left an incomplete folder that readers ignore and the
    next run overwrites, so no correction is applied twice or skipped.
    """
    store = VersionedTable(spark, table_path)
    stored = store.latest("base")
    if stored is not None:
        receipts = spark.read.parquet(stored).unionByName(receipts)
    base_path = store.commit("base", latest_receipts(receipts))
    prior = store.latest("state")
    new_state = last_changes(changes) if prior is None else merge_last_changes(
        spark.read.parquet(prior), changes)
    written = store.commit("state", new_state)
    return current_receipts(spark.read.parquet(base_path), spark.read.parquet(written))


def receipt_changes_validation_job(spark, tables_dir: str) -> DataFrame:
    """Failed checks per correction row, as written to a quarantine table."""
    t = Tables(spark, tables_dir)
    return stored_table(receipt_changes_validation(t.changes(), t.receipts()), "bad-changes")


def apply_receipt_changes_job(spark, tables_dir: str) -> DataFrame:
    """Current receipts after merging the correction feed into a stored table."""
    t = Tables(spark, tables_dir)
    return merge_changes_into_table(spark, t.receipts(), t.changes(),
                                    work_dir(spark, "current_receipts"))
