"""The intermediate tables of the three receipt reports, one function per step.

Each receipt report is a chain of small steps: parse the purchase time,
derive the store key, filter by identifiers and by the reporting window,
join receipts to their lines, aggregate, rank and sort. Exposing each step
as a table lets an analyst see exactly what a report kept, dropped, joined
or ranked, and lets the reports be re-assembled in SQL over the registered
views (``register_views``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import device_name, has_any, leaf_category, purchase_time, store_key
from tillroll.functions.columns import DEVICE_PREFIX_PATTERN
from tillroll.operators import rank_within, top_rows
from tillroll.plans.base import (
    DEFAULT_AS_OF,
    DEFAULT_MONTHS,
    Tables,
    cutoff,
    in_window,
    with_keys,
)
from tillroll.plans.receipts import clean_receipts
from tillroll.plans.reports import store_totals

# Steps over receipt headers ---------------------------------------------------------


def parse_purchase_time(receipts: DataFrame) -> DataFrame:
    """Receipts with ``receipt_purchase_date`` replaced by its strictly parsed timestamp."""
    return receipts.withColumn("receipt_purchase_date", purchase_time("receipt_purchase_date"))


def derive_store_id(receipts: DataFrame) -> DataFrame:
    """Receipts with ``store_id``, the first non-null of address, number and phone."""
    return receipts.withColumn("store_id", store_key())


def purchase_day(receipts: DataFrame) -> DataFrame:
    """Receipt id, purchase time and the calendar day of the purchase."""
    return with_keys(receipts).select("receipt_id", "purchase_time",
                                      F.to_date("purchase_time").alias("purchase_day"))


def purchase_year(receipts: DataFrame) -> DataFrame:
    """Receipt id, purchase time and the calendar year of the purchase."""
    return with_keys(receipts).select("receipt_id", "purchase_time",
                                      F.year("purchase_time").alias("year"))


def lookback_months(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                    num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every receipt with the window start and whether its purchase falls inside it."""
    return with_keys(receipts).select(
        "receipt_id", "purchase_time", cutoff(as_of, num_months).alias("window_start"),
        F.coalesce(F.col("purchase_time") >= cutoff(as_of, num_months), F.lit(False))
        .alias("in_window"))


def filter_any_store_id(receipts: DataFrame) -> DataFrame:
    """Receipts carrying an address, a number or a phone (the daily spend report's rule)."""
    return receipts.where(has_any("store_address", "store_number", "store_phone"))


def filter_address_or_phone(receipts: DataFrame) -> DataFrame:
    """Receipts carrying an address or a phone (the category report's rule)."""
    return receipts.where(has_any("store_address", "store_phone"))


def filter_since_inclusive(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                           num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Receipts bought at or after the window start, with their parsed time and store key."""
    return with_keys(receipts).where(in_window(as_of, num_months))


def filter_since_exclusive(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                           num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Receipts bought strictly after the window start (the device report's rule)."""
    return with_keys(receipts).where(in_window(as_of, num_months, inclusive=False))


def project_columns(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                    num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """The cleaned receipts of the category report, projected to the columns it uses."""
    return (clean_receipts(receipts).where(
        F.col("purchase_time") >= cutoff(as_of, num_months))
        .select("store_id", "receipt_id", "store_name", "receipt_total",
                F.to_date("purchase_time").alias("purchase_date")))


# Steps over receipt lines -----------------------------------------------------------


def split_category_path(items: DataFrame) -> DataFrame:
    """Lines with their category split on the pipe into parts, empty parts kept."""
    return items.withColumn("category_parts", F.split(F.col("category"), r"\|", -1))


def filter_categorized_items(items: DataFrame) -> DataFrame:
    """Lines whose leaf category is not NULL (an empty leaf is kept)."""
    return items.withColumn("last_elm", leaf_category("category")).where(
        F.col("last_elm").isNotNull())


def join_receipt_items(receipts: DataFrame, items: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                       num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every (cleaned receipt in the window, line) pair joined on the exact receipt id."""
    heads = project_columns(receipts, as_of, num_months)
    return heads.join(items, heads.receipt_id == items.rewards_receipt_id).select(
        "store_id", "receipt_id", "purchase_date", "item_index", "category",
        leaf_category("category").alias("last_elm"))


def category_daily_counts(receipts: DataFrame, items: DataFrame,
                          as_of: str | None = DEFAULT_AS_OF,
                          num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Joined line counts per store, leaf and day, before ranking."""
    return (join_receipt_items(receipts, items, as_of, num_months)
            .where(F.col("last_elm").isNotNull())
            .groupBy("store_id", "last_elm", "purchase_date")
            .agg(F.count(F.lit(1)).alias("count")))


def rank_categories(receipts: DataFrame, items: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                    num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Category counts with their rank within store and day (ties share, gaps follow)."""
    counts = category_daily_counts(receipts, items, as_of, num_months)
    return rank_within(counts, ["store_id", "purchase_date"], [F.col("count").desc()])


def sort_category_ranks(receipts: DataFrame, items: DataFrame,
                        as_of: str | None = DEFAULT_AS_OF,
                        num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Ranked categories sorted by store, day and rank."""
    return rank_categories(receipts, items, as_of, num_months).orderBy(
        "store_id", "purchase_date", "rank")


# Steps of the daily spend report ----------------------------------------------------


def join_top_stores(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                    num_months: int = DEFAULT_MONTHS, k: int = 10) -> DataFrame:
    """Eligible receipts joined to the top-k (key, name) list on the key alone.

    A key holding m slots yields each of its receipts m times; this is the
    input of the daily sums.
    """
    eligible = with_keys(filter_any_store_id(receipts)).where(in_window(as_of, num_months))
    totals = store_totals(receipts, as_of, num_months)
    best = top_rows(totals, [F.col("total").desc_nulls_last(), F.col("store_id").asc_nulls_first(),
                             F.col("store_name").asc_nulls_first()], k).select("store_id")
    return eligible.join(F.broadcast(best), "store_id").select(
        "store_id", "receipt_id", "store_name", "receipt_total", "purchase_time")


# Steps of the device report ---------------------------------------------------------


def distinct_device_events(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                           num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct (purchase time, raw agent) pairs strictly after the window start."""
    return (filter_since_exclusive(receipts, as_of, num_months)
            .select("purchase_time", "consumer_user_agent").distinct())


def strip_agent_prefix(receipts: DataFrame) -> DataFrame:
    """Each distinct agent with the text from ``Fetch`` through the last ``(`` removed."""
    return receipts.select("consumer_user_agent").distinct().withColumn(
        "stripped", F.regexp_replace("consumer_user_agent", DEVICE_PREFIX_PATTERN, ""))


def extract_device(receipts: DataFrame) -> DataFrame:
    """Each distinct agent with the device name the device report extracts."""
    return receipts.select("consumer_user_agent").distinct().withColumn(
        "device", device_name("consumer_user_agent"))


def device_year_counts(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                       num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct device events counted per year and device, unsorted."""
    return (distinct_device_events(receipts, as_of, num_months)
            .groupBy(F.year("purchase_time").alias("year"),
                     device_name("consumer_user_agent").alias("device"))
            .agg(F.count(F.lit(1)).alias("count")))


def sort_device_counts(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                       num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Device counts sorted by count, largest first."""
    return device_year_counts(receipts, as_of, num_months).orderBy(F.col("count").desc())


# Views for SQL ----------------------------------------------------------------------


def register_views(tables: Tables) -> None:
    """Register ``receipts`` (purchase time parsed, store key added), ``items`` and
    ``receipts_cleaned`` (address or phone required) as temporary views."""
    receipts = tables.receipts()
    with_keys(receipts).createOrReplaceTempView("receipts")
    tables.items().createOrReplaceTempView("items")
    clean_receipts(receipts).createOrReplaceTempView("receipts_cleaned")


STORE_TOTALS_OVER_VIEWS = """
SELECT store_id, store_name, CAST(sum(receipt_total) AS DOUBLE) AS total, count(*) AS receipts
FROM receipts
WHERE store_id IS NOT NULL AND purchase_time >= :window_start
GROUP BY store_id, store_name
"""


def sql_over_views(spark: SparkSession, tables: Tables, as_of: str | None = DEFAULT_AS_OF,
                   num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Store totals over the window, written in SQL against the registered views."""
    register_views(tables)
    start = spark.range(1).select(cutoff(as_of, num_months)).first()[0]
    return spark.sql(STORE_TOTALS_OVER_VIEWS, args={"window_start": start})


# Jobs over a folder of raw tables ---------------------------------------------------

def _r(spark, tables_dir):
    return Tables(spark, tables_dir).receipts()


def _i(spark, tables_dir):
    return Tables(spark, tables_dir).items()


def parse_purchase_time_job(spark, tables_dir: str) -> DataFrame:
    """Receipts with the purchase text parsed."""
    return parse_purchase_time(_r(spark, tables_dir))


def derive_store_id_job(spark, tables_dir: str) -> DataFrame:
    """Receipts with their store key."""
    return derive_store_id(_r(spark, tables_dir))


def purchase_day_job(spark, tables_dir: str) -> DataFrame:
    """Purchase day of every receipt."""
    return purchase_day(_r(spark, tables_dir))


def purchase_year_job(spark, tables_dir: str) -> DataFrame:
    """Purchase year of every receipt."""
    return purchase_year(_r(spark, tables_dir))


def lookback_months_job(spark, tables_dir: str) -> DataFrame:
    """Window start and membership of every receipt."""
    return lookback_months(_r(spark, tables_dir))


def filter_any_store_id_job(spark, tables_dir: str) -> DataFrame:
    """Receipts with any store identifier."""
    return filter_any_store_id(_r(spark, tables_dir))


def filter_address_or_phone_job(spark, tables_dir: str) -> DataFrame:
    """Receipts with an address or phone."""
    return filter_address_or_phone(_r(spark, tables_dir))


def filter_since_inclusive_job(spark, tables_dir: str) -> DataFrame:
    """Receipts at or after the window start."""
    return filter_since_inclusive(_r(spark, tables_dir))


def filter_since_exclusive_job(spark, tables_dir: str) -> DataFrame:
    """Receipts strictly after the window start."""
    return filter_since_exclusive(_r(spark, tables_dir))


def project_columns_job(spark, tables_dir: str) -> DataFrame:
    """Projected cleaned receipts of the category report."""
    return project_columns(_r(spark, tables_dir))


def split_category_path_job(spark, tables_dir: str) -> DataFrame:
    """Lines with their category parts."""
    return split_category_path(_i(spark, tables_dir))


def filter_categorized_items_job(spark, tables_dir: str) -> DataFrame:
    """Lines with a leaf category."""
    return filter_categorized_items(_i(spark, tables_dir))


def join_receipt_items_job(spark, tables_dir: str) -> DataFrame:
    """Receipt and line pairs of the category report."""
    return join_receipt_items(_r(spark, tables_dir), _i(spark, tables_dir))


def category_daily_counts_job(spark, tables_dir: str) -> DataFrame:
    """Line counts per store, leaf and day."""
    return category_daily_counts(_r(spark, tables_dir), _i(spark, tables_dir))


def rank_categories_job(spark, tables_dir: str) -> DataFrame:
    """Ranked category counts."""
    return rank_categories(_r(spark, tables_dir), _i(spark, tables_dir))


def sort_category_ranks_job(spark, tables_dir: str) -> DataFrame:
    """Ranked category counts, sorted."""
    return sort_category_ranks(_r(spark, tables_dir), _i(spark, tables_dir))


def join_top_stores_job(spark, tables_dir: str) -> DataFrame:
    """Eligible receipts joined to the top ten on the store key."""
    return join_top_stores(_r(spark, tables_dir))


def distinct_device_events_job(spark, tables_dir: str) -> DataFrame:
    """Distinct purchase time and agent pairs after the window start."""
    return distinct_device_events(_r(spark, tables_dir))


def strip_agent_prefix_job(spark, tables_dir: str) -> DataFrame:
    """Agents with the app prefix removed."""
    return strip_agent_prefix(_r(spark, tables_dir))


def extract_device_job(spark, tables_dir: str) -> DataFrame:
    """Agents with their device name."""
    return extract_device(_r(spark, tables_dir))


def device_year_counts_job(spark, tables_dir: str) -> DataFrame:
    """Device counts per year, unsorted."""
    return device_year_counts(_r(spark, tables_dir))


def sort_device_counts_job(spark, tables_dir: str) -> DataFrame:
    """Device counts per year, sorted by count."""
    return sort_device_counts(_r(spark, tables_dir))


def sql_over_views_job(spark, tables_dir: str) -> DataFrame:
    """Store totals computed in SQL over the registered views."""
    return sql_over_views(spark, Tables(spark, tables_dir))
