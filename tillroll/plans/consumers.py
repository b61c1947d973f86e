"""Consumer behaviour: spend, shopping times, repurchases, moves between chains and double submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.base import (
    DEFAULT_AS_OF,
    DEFAULT_MONTHS,
    Tables,
    in_window,
    money,
    with_keys,
)
from tillroll.plans.receipts import latest_receipts


def consumer_spend_summary(receipts: DataFrame) -> DataFrame:
    """Per consumer: receipts, spend, stores visited and first and last purchase.

    Each receipt id counts once, using its latest upload.
    """
    current = with_keys(latest_receipts(receipts)).where(F.col("user_id").isNotNull())
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        money("receipt_total").alias("spend"),
        F.countDistinct("store_id").alias("stores"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"))


def purchases_by_weekday_hour(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                              num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Receipts and spend by weekday (1 = Monday) and hour of purchase in the window."""
    rows = with_keys(receipts).where(in_window(as_of, num_months))
    return rows.groupBy((F.weekday("purchase_time") + 1).alias("weekday"),
                        F.hour("purchase_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("receipts"),
        money("receipt_total").alias("total"),
        F.avg(F.col("receipt_total").cast("double")).alias("avg_total"))


def near_duplicate_uploads(receipts: DataFrame, max_minutes: int = 10) -> DataFrame:
    """Pairs of receipt ids from one consumer at one store with the same total,
    bought at most ``max_minutes`` apart: likely the same paper receipt twice.

    A band join: purchase times are cut into buckets of ``max_minutes``, and
    each receipt meets only the receipts of its own and the next bucket with
    the same consumer, store and total. Only pairs that can be close in time
    are ever formed, however many receipts one consumer has at one store.
    """
    width = int(max_minutes) * 60 * 1_000_000
    cands = (with_keys(receipts)
             .where(F.col("user_id").isNotNull() & F.col("store_id").isNotNull()
                    & F.col("receipt_total").isNotNull() & F.col("purchase_time").isNotNull())
             .select("receipt_id", "user_id", "store_id", "receipt_total",
                     F.unix_micros("purchase_time").alias("t"))
             .distinct()
             .withColumn("bucket", F.floor(F.col("t") / F.lit(width))))
    keys = ["user_id", "store_id", "receipt_total"]
    a = cands.select(*keys, "bucket", F.col("receipt_id").alias("receipt_id_a"),
                     F.col("t").alias("t_a"))
    b = cands.select(*keys, "bucket", F.col("receipt_id").alias("receipt_id_b"),
                     F.col("t").alias("t_b"))
    # b's bucket equals a's bucket or the next one; the reverse case is the
    # same pair with a and b swapped, caught by the id order below.
    b_same = b
    b_next = b.withColumn("bucket", F.col("bucket") - 1)
    joined = a.join(b_same.unionByName(b_next), keys + ["bucket"])
    close = joined.where(
        (F.abs(F.col("t_a") - F.col("t_b")) <= width) & (F.col("receipt_id_a") != F.col("receipt_id_b")))
    ordered = close.select(
        F.least("receipt_id_a", "receipt_id_b").alias("receipt_id_a"),
        F.greatest("receipt_id_a", "receipt_id_b").alias("receipt_id_b"),
        "user_id", "store_id",
        (F.abs(F.col("t_a") - F.col("t_b")) / F.lit(1e6)).alias("seconds_apart"))
    best = ordered.groupBy("receipt_id_a", "receipt_id_b").agg(
        F.min(F.struct("seconds_apart", "user_id", "store_id")).alias("_m"))
    return best.select("receipt_id_a", "receipt_id_b", F.col("_m.user_id").alias("user_id"),
                       F.col("_m.store_id").alias("store_id"),
                       F.col("_m.seconds_apart").alias("seconds_apart"))


def consumer_cohort_retention(receipts: DataFrame) -> DataFrame:
    """Monthly cohorts of consumers by first purchase month, and how many come back.

    Over the latest upload of each receipt with a consumer and a readable
    purchase time: a consumer's cohort is the month of their first
    purchase; for every later month offset with purchases, ``active_users``
    counts the cohort's consumers buying in that month, and ``retention``
    divides it by the cohort size. Distinct (consumer, month) pairs are
    built first, so a consumer with very many receipts is one row a month.
    """
    months = (with_keys(latest_receipts(receipts))
              .where(F.col("user_id").isNotNull() & F.col("purchase_time").isNotNull())
              .select("user_id", F.trunc(F.to_date("purchase_time"), "month").alias("month"))
              .distinct())
    first = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "user_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "user_id")
    per_offset = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_offset.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"))


def consumer_cohort_retention_job(spark, tables_dir: str) -> DataFrame:
    """Monthly consumer cohorts and their retention."""
    return consumer_cohort_retention(Tables(spark, tables_dir).receipts())


def chain_name(store_name: str = "store_name") -> Column:
    """Retail chain: the store name before its ``#number``, in lower case; NULL when nothing is left."""
    chain = F.lower(F.trim(F.substring_index(store_name, "#", 1)))
    return F.when(chain != "", chain)


def chain_switching(receipts: DataFrame) -> DataFrame:
    """How often, and how soon, a purchase at one chain is followed by one at the same or another chain.

    Each receipt id counts once. Purchases are put in order within each
    consumer's days. A second, much smaller window links the last purchase of a
    day to the first of the consumer's next one, so no task sorts all
    purchases of a very busy consumer.
    """
    purchases = (with_keys(latest_receipts(receipts))
                 .select("user_id", F.to_date("purchase_time").alias("day"),
                         F.struct(F.col("purchase_time").alias("at"), "receipt_id", chain_name().alias("chain")).alias("visit"))
                 .where(F.col("user_id").isNotNull() & F.col("day").isNotNull() & F.col("visit.chain").isNotNull()))
    in_day = Window.partitionBy("user_id", "day").orderBy("visit.at", "visit.receipt_id")
    by_day = Window.partitionBy("user_id").orderBy("day")
    within = purchases.select("visit", F.lead("visit").over(in_day).alias("next"))
    days = purchases.groupBy("user_id", "day").agg(F.min("visit").alias("first"), F.max("visit").alias("visit"))
    across = days.select("visit", F.lead("first").over(by_day).alias("next"))
    waited = F.unix_micros("next.at") - F.unix_micros("visit.at")
    moves = (within.unionByName(across).where(F.col("next").isNotNull())
             .groupBy(F.col("visit.chain").alias("from_chain"), F.col("next.chain").alias("to_chain"))
             .agg(F.count(F.lit(1)).alias("moves"), (F.avg(waited) / 86_400_000_000).alias("avg_days")))
    return moves.select("from_chain", "to_chain", "moves",
                        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_chain"))).alias("share"),
                        "avg_days")


def repurchase_cycles(receipts: DataFrame, items: DataFrame, as_of: str = DEFAULT_AS_OF,
                      min_days: int = 3) -> DataFrame:
    """How often each consumer buys a product again, and when the next purchase is due.

    Several purchases on one day count once. A consumer and product
    have at most one row per day when their days are put in order. Pairs with fewer
    than ``min_days`` purchase days show no cycle and are left out.
    """
    bought = (with_keys(receipts)
              .where(F.col("user_id").isNotNull() & (F.col("purchase_time") < F.lit(as_of).cast("timestamp")))
              .select("receipt_id", "user_id", F.to_date("purchase_time").alias("day")).distinct())
    lines = (items.where(F.col("barcode").isNotNull())
             .select(F.col("rewards_receipt_id").alias("receipt_id"), "barcode").distinct())
    days = bought.join(lines, "receipt_id").select("user_id", "barcode", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("user_id", "barcode").orderBy("day"))
    cycles = (days.withColumn("gap", F.date_diff("day", before)).groupBy("user_id", "barcode")
              .agg(F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_purchase"),
                   F.percentile("gap", 0.5).alias("median_gap"))
              .where(F.col("purchase_days") >= min_days))
    return cycles.withColumn("next_due", F.date_add("last_purchase", F.ceil("median_gap").cast("int")))


def repurchase_cycles_job(spark, tables_dir: str) -> DataFrame:
    """Repurchase cycle of every consumer and product."""
    t = Tables(spark, tables_dir)
    return repurchase_cycles(t.receipts(), t.items())


def chain_switching_job(spark, tables_dir: str) -> DataFrame:
    """Moves of consumers between retail chains."""
    return chain_switching(Tables(spark, tables_dir).receipts())


def consumer_spend_summary_job(spark, tables_dir: str) -> DataFrame:
    """Per-consumer spend summary from deduplicated receipts."""
    return consumer_spend_summary(Tables(spark, tables_dir).receipts())


def purchases_by_weekday_hour_job(spark, tables_dir: str) -> DataFrame:
    """Receipts and spend by weekday and hour over the last twelve months."""
    return purchases_by_weekday_hour(Tables(spark, tables_dir).receipts())


def near_duplicate_uploads_job(spark, tables_dir: str) -> DataFrame:
    """Likely double submissions of one paper receipt."""
    return near_duplicate_uploads(Tables(spark, tables_dir).receipts())
