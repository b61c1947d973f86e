"""Consumer device and app reports built from the user agent text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import app_version, device_name, month_start
from tillroll.plans.base import DEFAULT_AS_OF, DEFAULT_MONTHS, Tables, with_keys
from tillroll.plans.reports import device_by_year


def device_share_by_year(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                         num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Device counts per year as in the device report, with each device's share of its year."""
    counts = device_by_year(receipts, as_of, num_months)
    year_total = F.sum("count").over(Window.partitionBy("year"))
    return counts.select("year", "device", "count",
                         (F.col("count") / year_total).cast("double").alias("share"))


def device_by_agent(receipts: DataFrame) -> DataFrame:
    """Every distinct user agent with the device extracted from it and its receipt count."""
    per_agent = receipts.groupBy("consumer_user_agent").agg(F.count(F.lit(1)).alias("receipts"))
    return per_agent.select("consumer_user_agent",
                            device_name("consumer_user_agent").alias("device"), "receipts")


def app_version_by_month(receipts: DataFrame) -> DataFrame:
    """Receipts and distinct consumers per app version and purchase month, all time."""
    rows = with_keys(receipts).where(F.col("purchase_time").isNotNull())
    return rows.groupBy(month_start("purchase_time").alias("month"),
                        app_version("consumer_user_agent").alias("app_version")).agg(
        F.count(F.lit(1)).alias("receipts"), F.countDistinct("user_id").alias("users"))


def receipt_total_by_app_version(receipts: DataFrame) -> DataFrame:
    """Receipts, spend and average total per app version and purchase month, all time.

    Shows whether an app release changes what consumers scan: a version
    whose average total jumps may be misreading totals.
    """
    rows = with_keys(receipts).where(F.col("purchase_time").isNotNull())
    return rows.groupBy(month_start("purchase_time").alias("month"),
                        app_version("consumer_user_agent").alias("app_version")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("receipt_total").cast("double").alias("total"),
        F.avg(F.col("receipt_total").cast("double")).alias("avg_total"))


def device_share_by_year_job(spark, tables_dir: str) -> DataFrame:
    """Device counts and shares per year."""
    return device_share_by_year(Tables(spark, tables_dir).receipts())


def device_by_agent_job(spark, tables_dir: str) -> DataFrame:
    """Device name for every distinct user agent."""
    return device_by_agent(Tables(spark, tables_dir).receipts())


def app_version_by_month_job(spark, tables_dir: str) -> DataFrame:
    """Receipts and consumers per app version and month."""
    return app_version_by_month(Tables(spark, tables_dir).receipts())


def receipt_total_by_app_version_job(spark, tables_dir: str) -> DataFrame:
    """Spend and average total per app version and month."""
    return receipt_total_by_app_version(Tables(spark, tables_dir).receipts())
