"""Store-level reports: daily, monthly and rolling spend, refunds, baskets,
activity, naming problems and per-store distributions.

All aggregations group by the derived store key (first non-null of address,
number and phone, as printed). Windows only ever run over aggregated rows
(one per store and day or month), never over raw receipts, so a store that
holds a large share of all receipts does not end up sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, timestamp_literal
from tillroll.plans.base import (
    DEFAULT_AS_OF,
    DEFAULT_MONTHS,
    Tables,
    in_window,
    dated_stores,
    eligible_since,
    money,
    with_keys,
)


def store_daily_totals(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                       num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Daily spend and receipt count of every identifiable store in the window."""
    return (eligible_since(receipts, as_of, num_months)
            .groupBy("store_id", F.to_date("purchase_time").alias("purchase_date"))
            .agg(money("receipt_total").alias("daily_total"),
                 F.count(F.lit(1)).alias("receipts")))


def monthly_store_revenue(receipts: DataFrame) -> DataFrame:
    """Monthly spend per store with the change from the previous calendar month.

    ``prev_revenue`` is the spend of the immediately preceding calendar
    month and is NULL when that month had no receipts; ``change_pct`` is
    NULL when either side is NULL or the previous month is zero.
    """
    monthly = (dated_stores(receipts)
               .groupBy("store_id", month_start("purchase_time").alias("month"))
               .agg(F.sum("receipt_total").alias("_rev"), F.count(F.lit(1)).alias("receipts")))
    w = Window.partitionBy("store_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("_rev").over(w)
    out = monthly.select(
        "store_id", "month", F.col("_rev").cast("double").alias("revenue"), "receipts",
        F.when(prev_month == F.add_months("month", -1), prev_rev).cast("double")
        .alias("prev_revenue"))
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev_revenue") != 0,
               F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")))


def store_rolling_7day_revenue(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                               num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Trailing seven calendar days of spend per store, for each day it has receipts."""
    daily = (eligible_since(receipts, as_of, num_months)
             .groupBy("store_id", F.to_date("purchase_time").alias("purchase_date"))
             .agg(F.sum("receipt_total").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy("store_id").orderBy(F.unix_date("purchase_date"))
         .rangeBetween(-6, 0))
    return daily.select(
        "store_id", "purchase_date",
        F.col("_sum").cast("double").alias("daily_total"),
        F.sum("_sum").over(w).cast("double").alias("rolling_7d"),
        F.sum("_n").over(w).alias("receipts_7d"))


def revenue_by_state_rollup(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                            num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Spend by printed state and city with state subtotals and a grand total.

    States and cities are taken as printed (junk and NULL are values of
    their own); ``grouping_id`` separates a NULL city from a subtotal row.
    """
    rows = (with_keys(receipts)
            .where(in_window(as_of, num_months)))
    rolled = rows.rollup("store_state", "store_city").agg(
        money("receipt_total").alias("revenue"), F.count(F.lit(1)).alias("receipts"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "store_state", "store_city", "revenue",
                         "receipts")


def refunds_by_store_month(receipts: DataFrame) -> DataFrame:
    """Receipts with a negative total per store and month, with their share."""
    refund = F.col("receipt_total") < 0
    monthly = (dated_stores(receipts)
               .groupBy("store_id", month_start("purchase_time").alias("month"))
               .agg(F.count(F.when(refund, 1)).alias("refunds"),
                    F.sum(F.when(refund, F.col("receipt_total"))).cast("double")
                    .alias("refund_amount"),
                    F.count(F.lit(1)).alias("receipts")))
    return (monthly.where(F.col("refunds") > 0)
            .select("store_id", "month", "refunds", "refund_amount", "receipts",
                    (F.col("refunds") / F.col("receipts")).cast("double").alias("refund_share")))


def basket_size_by_store_month(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Average and largest number of distinct lines per receipt, per store and month.

    Receipts are distinct (receipt id, store, month) triples; a receipt
    without lines counts as zero lines.
    """
    heads = (dated_stores(receipts)
             .select("receipt_id", "store_id", month_start("purchase_time").alias("month"))
             .distinct())
    lines = (items.where(F.col("rewards_receipt_id").isNotNull()).distinct()
             .groupBy(F.col("rewards_receipt_id").alias("receipt_id"))
             .agg(F.count(F.lit(1)).alias("lines")))
    sized = heads.join(lines, "receipt_id", "left").select(
        "store_id", "month", F.coalesce("lines", F.lit(0)).alias("lines"))
    return sized.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("receipts"), F.avg("lines").cast("double").alias("avg_lines"),
        F.max("lines").cast("long").alias("max_lines"))


def store_activity_span(receipts: DataFrame) -> DataFrame:
    """First and last purchase, active days and receipt counts per store, all time."""
    return dated_stores(receipts).groupBy("store_id").agg(
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
        F.countDistinct(F.to_date("purchase_time")).alias("active_days"),
        F.count(F.lit(1)).alias("receipts"),
        F.countDistinct("receipt_id").alias("distinct_receipts"))


def inactive_stores(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                    quiet_days: int = 90) -> DataFrame:
    """Stores with receipts before the last ``quiet_days`` days but none within them.

    Purchases at or after ``as_of`` are ignored.
    """
    end = timestamp_literal(as_of)
    quiet_start = end - F.make_dt_interval(F.lit(int(quiet_days)))
    rows = dated_stores(receipts).where(F.col("purchase_time") < end)
    per_store = rows.groupBy("store_id").agg(F.max("purchase_time").alias("last_purchase"),
                                             F.count(F.lit(1)).alias("receipts"))
    return per_store.where(F.col("last_purchase") < quiet_start)


def store_name_variants(receipts: DataFrame) -> DataFrame:
    """Store keys printed under two or more distinct names, with the commonest name."""
    named = (with_keys(receipts).where(F.col("store_id").isNotNull())
             .groupBy("store_id", "store_name").agg(F.count(F.lit(1)).alias("n")))
    has_name = F.col("store_name").isNotNull()
    per_store = named.groupBy("store_id").agg(
        F.count(F.when(has_name, 1)).alias("names"),
        F.coalesce(F.sum(F.when(~has_name, F.col("n"))), F.lit(0)).cast("long").alias("null_names"),
        F.sum("n").cast("long").alias("receipts"),
        # most rows first, then the smallest name
        F.min(F.when(has_name, F.struct((-F.col("n")).alias("neg"), F.col("store_name"))))
        .alias("_top"))
    return (per_store.where(F.col("names") >= 2)
            .select("store_id", "names", "null_names", "receipts",
                    F.col("_top.store_name").alias("top_name")))


def store_identifier_coverage(receipts: DataFrame) -> DataFrame:
    """Which identifier combinations receipts carry and which reports can see them."""
    a = F.col("store_address").isNotNull()
    n = F.col("store_number").isNotNull()
    p = F.col("store_phone").isNotNull()
    counts = receipts.groupBy(a.alias("has_address"), n.alias("has_number"),
                              p.alias("has_phone")).agg(F.count(F.lit(1)).alias("receipts"))
    return counts.select(
        "has_address", "has_number", "has_phone", "receipts",
        (F.col("has_address") | F.col("has_number") | F.col("has_phone")).alias("in_total_report"),
        (F.col("has_address") | F.col("has_phone")).alias("in_category_report"))


def _with_totals(receipts: DataFrame, as_of: str | None, num_months: int) -> DataFrame:
    return (eligible_since(receipts, as_of, num_months)
            .where(F.col("receipt_total").isNotNull())
            .select("receipt_id", "store_id", F.col("receipt_total").cast("double").alias("total")))


def store_receipt_total_percentiles(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                                    num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Exact median and 90th percentile of receipt totals per store.

    ``percentile`` interpolates linearly at position p*(n-1). It keeps a
    value-to-count map per group and merges partial maps, so a busy store
    costs one entry per distinct total, not one per receipt.
    """
    rows = _with_totals(receipts, as_of, num_months)
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("total", F.array(F.lit(0.5), F.lit(0.9))).alias("_p"))
    return agg.select("store_id", "n", F.col("_p")[0].alias("median_total"),
                      F.col("_p")[1].alias("p90_total"))


def approx_receipt_total_quantiles(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                                   num_months: int = DEFAULT_MONTHS,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile totals per store.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about n/accuracy) and returns values that occur in the data.
    """
    rows = _with_totals(receipts, as_of, num_months)
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return agg.select("store_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                      F.col("_p")[2].alias("p99"))


def receipt_total_outliers(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                           num_months: int = DEFAULT_MONTHS, min_receipts: int = 30,
                           z_limit: float = 4.0, salts: int = 16) -> DataFrame:
    """Receipts whose total exceeds their store's mean by more than ``z_limit`` std devs.

    Only stores with at least ``min_receipts`` eligible receipts and a
    positive population standard deviation are checked. The per-store
    statistics are repeated for each of ``salts`` shares of a store's
    receipts, so a store with a large part of all receipts joins in as many
    tasks.
    """
    rows = _with_totals(receipts, as_of, num_months)
    stats = (rows.groupBy("store_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("total").alias("store_mean"),
                  F.stddev_pop("total").alias("store_std"))
             .where((F.col("_n") >= min_receipts) & (F.col("store_std") > 0))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("receipt_id", "total"), F.lit(salts)).cast("int"))
    flagged = salted.join(stats, ["store_id", "_salt"]).where(
        F.col("total") > F.col("store_mean") + F.lit(z_limit) * F.col("store_std"))
    return flagged.select(
        "receipt_id", "store_id", F.col("total").alias("receipt_total"), "store_mean", "store_std",
        ((F.col("total") - F.col("store_mean")) / F.col("store_std")).alias("z"))


def repeat_consumers_by_store(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                              num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct receipts, consumers and returning consumers per store in the window."""
    visits = (eligible_since(receipts, as_of, num_months)
              .select("store_id", "user_id", "receipt_id").distinct())
    per_user = visits.groupBy("store_id", "user_id").agg(
        F.countDistinct("receipt_id").alias("_visits"))
    users = per_user.groupBy("store_id").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("_visits") >= 2), 1))
        .alias("repeat_users"))
    distinct_receipts = visits.groupBy("store_id").agg(
        F.countDistinct("receipt_id").alias("receipts"))
    out = distinct_receipts.join(users, "store_id")
    return out.select(
        "store_id", "receipts", "users", "repeat_users",
        F.when(F.col("users") > 0, F.col("repeat_users") / F.col("users")).cast("double")
        .alias("repeat_share"))


def approx_distinct_users_by_store_month(receipts: DataFrame, log_size: int = 12) -> DataFrame:
    """Receipts and approximate distinct consumers per store and month, all time.

    Sketches merge map-side and stay small for the many small groups; a full
    one has ``2 ** log_size`` registers, an error of about 1.6% at 12.
    """
    return (dated_stores(receipts)
            .groupBy("store_id", month_start("purchase_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_size))),
                            F.lit(0)).alias("users_approx")))


SAMPLE_COLUMNS = ["receipt_id", "store_id", "store_name", "receipt_total", "receipt_purchase_date",
                  "receipt_scanned_at", "user_id"]


def sample_receipts_by_store(receipts: DataFrame, fraction: float = 0.01,
                             seed: int = 20240101) -> DataFrame:
    """A repeatable Bernoulli sample of identifiable receipts for manual audit.

    Every row, repeats included, is kept independently with probability
    ``fraction``, which draws from each store in proportion. The draw is a
    seeded hash of the whole row and the number of its copy, so the same
    rows give the same sample however they are stored and split.
    """
    keyed = with_keys(receipts).where(F.col("store_id").isNotNull()).select(*SAMPLE_COLUMNS)
    copies = (keyed.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_copy", *SAMPLE_COLUMNS), F.lit(1 << 32))
    return copies.where(drawn < int(fraction * (1 << 32))).select(*SAMPLE_COLUMNS)


# Jobs over a folder of raw tables ------------------------------------------------

def store_daily_totals_job(spark, tables_dir: str) -> DataFrame:
    """Daily spend and receipts per store over the last twelve months."""
    return store_daily_totals(Tables(spark, tables_dir).receipts())


def monthly_store_revenue_job(spark, tables_dir: str) -> DataFrame:
    """Monthly spend per store with month-over-month change."""
    return monthly_store_revenue(Tables(spark, tables_dir).receipts())


def store_rolling_7day_revenue_job(spark, tables_dir: str) -> DataFrame:
    """Trailing seven-day spend per store over the last twelve months."""
    return store_rolling_7day_revenue(Tables(spark, tables_dir).receipts())


def revenue_by_state_rollup_job(spark, tables_dir: str) -> DataFrame:
    """Spend by state and city with subtotals over the last twelve months."""
    return revenue_by_state_rollup(Tables(spark, tables_dir).receipts())


def refunds_by_store_month_job(spark, tables_dir: str) -> DataFrame:
    """Refund receipts per store and month."""
    return refunds_by_store_month(Tables(spark, tables_dir).receipts())


def basket_size_by_store_month_job(spark, tables_dir: str) -> DataFrame:
    """Lines per receipt per store and month."""
    t = Tables(spark, tables_dir)
    return basket_size_by_store_month(t.receipts(), t.items())


def store_activity_span_job(spark, tables_dir: str) -> DataFrame:
    """First and last purchase and activity per store."""
    return store_activity_span(Tables(spark, tables_dir).receipts())


def inactive_stores_job(spark, tables_dir: str) -> DataFrame:
    """Stores quiet for the last 90 days."""
    return inactive_stores(Tables(spark, tables_dir).receipts())


def store_name_variants_job(spark, tables_dir: str) -> DataFrame:
    """Store keys printed under several names."""
    return store_name_variants(Tables(spark, tables_dir).receipts())


def store_identifier_coverage_job(spark, tables_dir: str) -> DataFrame:
    """Identifier combinations on receipts and the reports that see them."""
    return store_identifier_coverage(Tables(spark, tables_dir).receipts())


def store_receipt_total_percentiles_job(spark, tables_dir: str) -> DataFrame:
    """Exact median and p90 receipt total per store."""
    return store_receipt_total_percentiles(Tables(spark, tables_dir).receipts())


def approx_receipt_total_quantiles_job(spark, tables_dir: str) -> DataFrame:
    """Approximate receipt total quantiles per store."""
    return approx_receipt_total_quantiles(Tables(spark, tables_dir).receipts())


def receipt_total_outliers_job(spark, tables_dir: str) -> DataFrame:
    """Receipts far above their store's usual totals."""
    return receipt_total_outliers(Tables(spark, tables_dir).receipts())


def repeat_consumers_by_store_job(spark, tables_dir: str) -> DataFrame:
    """Distinct and returning consumers per store."""
    return repeat_consumers_by_store(Tables(spark, tables_dir).receipts())


def approx_distinct_users_by_store_month_job(spark, tables_dir: str) -> DataFrame:
    """Approximate distinct consumers per store and month."""
    return approx_distinct_users_by_store_month(Tables(spark, tables_dir).receipts())


def sample_receipts_by_store_job(spark, tables_dir: str) -> DataFrame:
    """One-percent repeatable sample of identifiable receipts."""
    return sample_receipts_by_store(Tables(spark, tables_dir).receipts())
