"""The three receipt reports and their corrected variants.

* ``total_purchase_by_store``  - daily spend at the ten highest-grossing
  (store key, store name) pairs.
* ``category_popularity_by_store`` - leaf categories ranked by line count
  per store and day.
* ``device_by_year`` - consumer devices per purchase year.

The reports keep the established semantics of these reports, including
two that users should know about: ranking is by (store key, name) but the
daily totals join back on the key alone, so a key holding several of the
ten slots has its totals multiplied (``dedupe_stores=True`` ranks keys
instead); and the category report needs an address or phone, dropping
receipts identified only by a store number (``keep_number_only=True``
keeps them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import device_name, has_any, leaf_category
from tillroll.operators import rank_within, top_rows
from tillroll.plans.base import (
    DEFAULT_AS_OF,
    DEFAULT_MONTHS,
    Tables,
    in_window,
    eligible_since,
    money,
    with_keys,
)


def store_totals(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                 num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Spend and receipt count per (store key, printed name) in the window.

    A NULL name is its own group; names differing in case or spaces are
    different groups. Repeated uploads all count.
    """
    return (eligible_since(receipts, as_of, num_months)
            .groupBy("store_id", "store_name")
            .agg(money("receipt_total").alias("total"), F.count(F.lit(1)).alias("receipts")))


def _ranking_order(by_name: bool):
    order = [F.col("total").desc_nulls_last(), F.col("store_id").asc_nulls_first()]
    if by_name:
        order.append(F.col("store_name").asc_nulls_first())
    return order


def top_stores(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
               num_months: int = DEFAULT_MONTHS, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing (store key, name) pairs with rank 1..k.

    Ties go to the smaller key, then the smaller name with NULL first.
    """
    totals = store_totals(receipts, as_of, num_months).select("store_id", "store_name", "total")
    best = top_rows(totals, _ranking_order(True), k)
    # The window runs over the k rows left after the top-k step only.
    numbered = F.row_number().over(Window.orderBy(*_ranking_order(True)))
    return best.select(numbered.cast("int").alias("rank"), "store_id", "store_name", "total")


def total_purchase_by_store(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                            num_months: int = DEFAULT_MONTHS, k: int = 10,
                            dedupe_stores: bool = False) -> DataFrame:
    """Daily spend of the top ``k`` stores over the last ``num_months`` months.

    Receipts need a store key and a purchase time at or after the window
    start. Groups are ranked by total spend (NULL last, ties by key then
    name). Every eligible receipt of a chosen key counts, under any name;
    a key holding m of the k slots has its daily totals multiplied by m,
    unless ``dedupe_stores`` ranks keys alone.

    The top-k list is bounded by ``k`` rows, so it is broadcast to the
    daily aggregation, which only shuffles the rows of the chosen stores.
    """
    eligible = eligible_since(receipts, as_of, num_months).select(
        "store_id", "store_name", "receipt_total", "purchase_time")
    keys = ["store_id"] if dedupe_stores else ["store_id", "store_name"]
    totals = eligible.groupBy(*keys).agg(money("receipt_total").alias("total"))
    best = top_rows(totals, _ranking_order(not dedupe_stores), k)
    slots = best.groupBy("store_id").agg(F.count(F.lit(1)).alias("slots"))
    daily = (eligible.join(F.broadcast(slots), "store_id")
             .groupBy("store_id", F.to_date("purchase_time").alias("receipt_purchase_date"))
             .agg(F.sum("receipt_total").alias("_sum"), F.first("slots").alias("slots")))
    return daily.select(
        "store_id", "receipt_purchase_date",
        (F.col("_sum") * F.col("slots")).cast("double").alias("daily_total"))


def category_popularity_by_store(receipts: DataFrame, items: DataFrame,
                                 as_of: str | None = DEFAULT_AS_OF,
                                 num_months: int = DEFAULT_MONTHS,
                                 keep_number_only: bool = False) -> DataFrame:
    """Leaf categories ranked by line count for each store and purchase day.

    Receipts need an address or phone (any store key with
    ``keep_number_only``) and a purchase time at or after the window start.
    Every (receipt row, line) pair joined on the exact receipt id counts,
    so repeated uploads count each time. The leaf is the text after the
    last pipe, untrimmed; NULL categories drop. Ties share a rank and leave
    gaps. Rows are sorted by store, day and rank.
    """
    keep = (has_any("store_address", "store_number", "store_phone") if keep_number_only
            else has_any("store_address", "store_phone"))
    heads = (with_keys(receipts.where(keep))
             .where(in_window(as_of, num_months))
             .groupBy("receipt_id", "store_id",
                      F.to_date("purchase_time").alias("purchase_date"))
             .agg(F.count(F.lit(1)).alias("copies")))
    lines = (items.where(F.col("rewards_receipt_id").isNotNull())
             .select(F.col("rewards_receipt_id").alias("receipt_id"),
                     leaf_category("category").alias("last_elm"))
             .where(F.col("last_elm").isNotNull()))
    counts = (heads.join(lines, "receipt_id")
              .groupBy("store_id", "last_elm", "purchase_date")
              .agg(F.sum("copies").alias("count")))
    ranked = rank_within(counts, ["store_id", "purchase_date"], [F.col("count").desc()])
    return (ranked.select("store_id", "last_elm", "purchase_date", "count", "rank")
            .orderBy("store_id", "purchase_date", "rank"))


def device_events(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                  num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct (purchase time, raw user agent) pairs strictly after the window start."""
    return (with_keys(receipts)
            .where(in_window(as_of, num_months, inclusive=False))
            .select("purchase_time", "consumer_user_agent")
            .distinct())


def device_by_year(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                   num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Devices per purchase year, counting distinct (time, agent) pairs.

    The window start is exclusive here. Receipts count with or without
    store fields; a NULL agent is a value and gives a NULL device. Rows are
    sorted by count, largest first.
    """
    return (device_events(receipts, as_of, num_months)
            .groupBy(F.year("purchase_time").alias("year"),
                     device_name("consumer_user_agent").alias("device"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc()))


# Jobs over a folder of raw tables ------------------------------------------------

def _tables(spark, tables_dir):
    return Tables(spark, tables_dir)


def store_totals_job(spark, tables_dir: str, as_of: str | None = DEFAULT_AS_OF,
                     num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Spend per store key and printed name over the window, from raw receipts."""
    return store_totals(_tables(spark, tables_dir).receipts(), as_of, num_months)


def top_stores_job(spark, tables_dir: str, as_of: str | None = DEFAULT_AS_OF,
                   num_months: int = DEFAULT_MONTHS, k: int = 10) -> DataFrame:
    """The ten highest-grossing store key and name pairs with their rank."""
    return top_stores(_tables(spark, tables_dir).receipts(), as_of, num_months, k)
