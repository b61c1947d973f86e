"""Receipt lines and the category hierarchy.

Category paths are pipe-separated with the most specific part last. The
reports here load typed lines, find lines that join to no receipt, count
lines at every level of the hierarchy, count leaf pairs bought together,
rank leaves per store and find leaves that differ only in case or spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import has_any, leaf_category, month_start
from tillroll.operators import rank_within
from tillroll.plans.base import (
    DEFAULT_AS_OF,
    DEFAULT_MONTHS,
    Tables,
    in_window,
    with_keys,
)
from tillroll.sources import stored_table


def load_receipt_items(items: DataFrame) -> DataFrame:
    """Typed receipt lines with the leaf category of each line."""
    return items.withColumn("last_elm", leaf_category("category"))


def orphan_receipt_items(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines that join to no receipt: no receipt id, or an id no receipt has.

    Lines without an id need no join. The others meet the receipt ids as they
    are stored, so Spark can split the join where one id has very many lines.
    """
    ids = receipts.select(F.col("receipt_id").alias("rewards_receipt_id"))
    known = F.col("rewards_receipt_id").isNotNull()
    orphans = items.where(known).join(ids, "rewards_receipt_id", "left_anti")
    return orphans.unionByName(items.where(~known)).select(
        "rewards_receipt_id", "item_index", "barcode", "category", "final_price",
        F.when(F.col("rewards_receipt_id").isNull(), F.lit("no_receipt_id"))
        .otherwise(F.lit("unknown_receipt")).alias("reason"))


def category_level_counts(items: DataFrame) -> DataFrame:
    """Line counts at every prefix level of the category path.

    Lines are first counted per distinct category text, so the prefix
    expansion runs once per category rather than once per line.
    """
    per_path = (items.where(F.col("category").isNotNull())
                .groupBy("category").agg(F.count(F.lit(1)).alias("_n")))
    parts = F.split(F.col("category"), r"\|", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.struct(i.cast("int").alias("level"),
                                              F.array_join(F.slice(parts, 1, i), "|").alias("path")))
    exploded = per_path.select(F.explode(prefixes).alias("p"), "_n")
    return (exploded.groupBy(F.col("p.level").alias("level"), F.col("p.path").alias("path"))
            .agg(F.sum("_n").cast("long").alias("lines")))


def category_pair_counts(items: DataFrame) -> DataFrame:
    """Receipts containing both leaves, for every pair of distinct leaves.

    Each receipt's distinct leaf set is built first (bounded by the number
    of distinct leaves, however many lines or copies the receipt has). Its
    pairs are generated one leaf at a time, never as one array, and counted
    with a map-side combine before the shuffle.
    """
    leaves = (items.where(F.col("rewards_receipt_id").isNotNull() & F.col("category").isNotNull())
              .select("rewards_receipt_id", leaf_category("category").alias("leaf"))
              .distinct())
    baskets = (leaves.groupBy("rewards_receipt_id")
               .agg(F.array_sort(F.collect_list("leaf")).alias("leaves"))
               .where(F.size("leaves") >= 2))
    pairs = (baskets.select("leaves", F.posexplode("leaves").alias("i", "leaf_a"))
             .select("leaf_a", F.explode(F.slice("leaves", F.col("i") + 2, F.size("leaves")))
                     .alias("leaf_b")))
    return pairs.groupBy("leaf_a", "leaf_b").agg(F.count(F.lit(1)).alias("receipts"))


def category_pair_lift(items: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Association rules between leaf categories bought together.

    For every pair of leaves on at least ``min_receipts`` receipts:
    ``support`` is the share of receipts with any categorised line holding
    both, ``confidence_a_b`` the share of receipts with ``leaf_a`` that also
    hold ``leaf_b`` (and the reverse), and ``lift`` how much more often the
    pair occurs than if the two leaves were independent.
    """
    leaves = (items.where(F.col("rewards_receipt_id").isNotNull() & F.col("category").isNotNull())
              .select("rewards_receipt_id", leaf_category("category").alias("leaf")).distinct())
    per_leaf = leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    baskets = leaves.select("rewards_receipt_id").distinct().count()
    pairs = category_pair_counts(items).where(F.col("receipts") >= min_receipts)
    a = per_leaf.select(F.col("leaf").alias("leaf_a"), F.col("n").alias("n_a"))
    b = per_leaf.select(F.col("leaf").alias("leaf_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, "leaf_a").join(b, "leaf_b")
    total = F.lit(float(baskets))
    return joined.select(
        "leaf_a", "leaf_b", "receipts",
        (F.col("receipts") / total).alias("support"),
        (F.col("receipts") / F.col("n_a")).cast("double").alias("confidence_a_b"),
        (F.col("receipts") / F.col("n_b")).cast("double").alias("confidence_b_a"),
        (F.col("receipts") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def leaf_category_variants(items: DataFrame) -> DataFrame:
    """Leaves sharing a trimmed, lower-cased form with at least one other leaf."""
    leaves = (items.where(F.col("category").isNotNull())
              .groupBy(leaf_category("category").alias("leaf"))
              .agg(F.count(F.lit(1)).alias("lines")))
    normed = leaves.withColumn(
        "norm", F.lower(F.regexp_replace("leaf", r"(?U)^\s+|\s+$", "")))
    variants = normed.groupBy("norm").agg(F.count(F.lit(1)).alias("variants"))
    return (normed.join(variants, "norm").where(F.col("variants") >= 2)
            .select("norm", "leaf", "lines", "variants"))


def _store_heads(receipts: DataFrame, keep_number_only: bool = False) -> DataFrame:
    keep = (has_any("store_address", "store_number", "store_phone") if keep_number_only
            else has_any("store_address", "store_phone"))
    return with_keys(receipts.where(keep)).where(F.col("purchase_time").isNotNull())


def _leaf_lines(items: DataFrame) -> DataFrame:
    return (items.where(F.col("rewards_receipt_id").isNotNull())
            .select(F.col("rewards_receipt_id").alias("receipt_id"),
                    leaf_category("category").alias("last_elm"))
            .where(F.col("last_elm").isNotNull()))


def category_popularity_by_store_month(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Leaf categories ranked by joined line count per store and purchase month, all time."""
    heads = (_store_heads(receipts)
             .groupBy("receipt_id", "store_id", month_start("purchase_time").alias("month"))
             .agg(F.count(F.lit(1)).alias("copies")))
    counts = (heads.join(_leaf_lines(items), "receipt_id")
              .groupBy("store_id", "last_elm", "month")
              .agg(F.sum("copies").alias("count")))
    return rank_within(counts, ["store_id", "month"], [F.col("count").desc()]).select(
        "store_id", "last_elm", "month", "count", "rank")


def store_category_drift(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month change in each store's leaf-category mix.

    Over cleaned receipts (address or phone) with a readable purchase time
    joined to their lines: the share of each leaf in a store's lines of a
    month is compared with its share in the immediately preceding calendar
    month. ``drift`` is the total variation distance between the two mixes
    (half the sum of absolute share differences): 0 for the same mix, 1 for
    no leaf in common. Months whose previous month has no lines are left out.
    """
    heads = (_store_heads(receipts)
             .groupBy("receipt_id", "store_id", month_start("purchase_time").alias("month"))
             .agg(F.count(F.lit(1)).alias("copies")))
    counts = (heads.join(_leaf_lines(items), "receipt_id")
              .groupBy("store_id", "month", "last_elm").agg(F.sum("copies").alias("n")))
    totals = counts.groupBy("store_id", "month").agg(F.sum("n").alias("lines"))
    shares = counts.join(totals, ["store_id", "month"]).select(
        "store_id", "month", "last_elm", (F.col("n") / F.col("lines")).alias("share"))
    cur = shares.select("store_id", "month", "last_elm", F.col("share").alias("cur"))
    prev = shares.select("store_id", F.add_months("month", 1).alias("month"), "last_elm",
                         F.col("share").alias("prev"))
    both = cur.join(prev, ["store_id", "month", "last_elm"], "full_outer")
    drift = both.groupBy("store_id", "month").agg(
        (F.sum(F.abs(F.coalesce("cur", F.lit(0.0)) - F.coalesce("prev", F.lit(0.0)))) / 2)
        .alias("drift"))
    current_lines = totals.select("store_id", "month", "lines")
    previous_lines = totals.select("store_id", F.add_months("month", 1).alias("month"),
                                   F.col("lines").alias("prev_lines"))
    return (drift.join(current_lines, ["store_id", "month"])
            .join(previous_lines, ["store_id", "month"])
            .select("store_id", "month", "lines", "prev_lines", "drift"))


def top_categories_per_store(receipts: DataFrame, items: DataFrame,
                             as_of: str | None = DEFAULT_AS_OF,
                             num_months: int = DEFAULT_MONTHS, k: int = 3) -> DataFrame:
    """The ``k`` most frequent leaves per store over the window, ties kept."""
    heads = (_store_heads(receipts)
             .where(in_window(as_of, num_months))
             .groupBy("receipt_id", "store_id").agg(F.count(F.lit(1)).alias("copies")))
    counts = (heads.join(_leaf_lines(items), "receipt_id")
              .groupBy("store_id", "last_elm").agg(F.sum("copies").alias("count")))
    ranked = rank_within(counts, ["store_id"], [F.col("count").desc()])
    return ranked.where(F.col("rank") <= k).select("store_id", "last_elm", "count", "rank")


# Jobs over a folder of raw tables ------------------------------------------------

def load_receipt_items_job(spark, tables_dir: str) -> DataFrame:
    """Typed receipt lines with their leaf category, as written."""
    return stored_table(load_receipt_items(Tables(spark, tables_dir).items()), "receipt-items")


def orphan_receipt_items_job(spark, tables_dir: str) -> DataFrame:
    """Lines that join to no receipt."""
    t = Tables(spark, tables_dir)
    return orphan_receipt_items(t.items(), t.receipts())


def category_level_counts_job(spark, tables_dir: str) -> DataFrame:
    """Line counts per category hierarchy level."""
    return category_level_counts(Tables(spark, tables_dir).items())


def category_pair_counts_job(spark, tables_dir: str) -> DataFrame:
    """Leaf pairs bought together."""
    return category_pair_counts(Tables(spark, tables_dir).items())


def category_pair_lift_job(spark, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of leaf pairs bought together."""
    return category_pair_lift(Tables(spark, tables_dir).items())


def leaf_category_variants_job(spark, tables_dir: str) -> DataFrame:
    """Leaves differing only in case or surrounding spaces."""
    return leaf_category_variants(Tables(spark, tables_dir).items())


def category_popularity_by_store_month_job(spark, tables_dir: str) -> DataFrame:
    """Monthly leaf category ranking per store."""
    t = Tables(spark, tables_dir)
    return category_popularity_by_store_month(t.receipts(), t.items())


def store_category_drift_job(spark, tables_dir: str) -> DataFrame:
    """Month-over-month change of each store's category mix."""
    t = Tables(spark, tables_dir)
    return store_category_drift(t.receipts(), t.items())


def top_categories_per_store_job(spark, tables_dir: str) -> DataFrame:
    """Top three leaves per store over the last twelve months."""
    t = Tables(spark, tables_dir)
    return top_categories_per_store(t.receipts(), t.items())
