"""Retail chains: market shares, price levels, and spend that may be released to partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.two_way import group_effects
from tillroll.plans.base import DEFAULT_AS_OF, DEFAULT_MONTHS, Tables, in_window, with_keys
from tillroll.plans.consumers import chain_name
from tillroll.plans.receipts import latest_receipts
from tillroll.sources import stored_table


def chain_market_share_by_month(receipts: DataFrame) -> DataFrame:
    """Each chain's part of the spend and of the active consumers of a month, all time.

    Each receipt id counts once. One aggregation gives the figures of each
    chain and, in a row without chain, of the whole month.
    """
    bought = (with_keys(latest_receipts(receipts))
              .select(month_start("purchase_time").alias("month"), chain_name().alias("chain"), "user_id", "receipt_total")
              .where(F.col("month").isNotNull() & F.col("chain").isNotNull()))
    month, chain = F.col("month"), F.col("chain")
    figures = bought.groupingSets([[month, chain], [month]], month, chain).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("receipt_total").cast("double").alias("spend"),
        F.countDistinct("user_id").alias("buyers"))
    of_month = lambda name: F.max(F.when(chain.isNull(), F.col(name))).over(Window.partitionBy("month"))
    return (figures.withColumn("all_spend", of_month("spend")).withColumn("all_buyers", of_month("buyers"))
            .where(chain.isNotNull())
            .select("month", "chain", "receipts", "spend", F.try_divide("spend", "all_spend").alias("spend_share"),
                    "buyers", F.try_divide("buyers", "all_buyers").alias("buyer_share")))


def consumer_department_spend(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Spend per purchase month, department, chain (may be NULL) and consumer, each receipt and line once."""
    department = F.lower(F.trim(F.substring_index("category", "|", 1)))
    bought = (with_keys(latest_receipts(receipts))
              .where(F.col("user_id").isNotNull() & F.col("purchase_time").isNotNull())
              .select("receipt_id", "user_id", month_start("purchase_time").alias("month"), chain_name().alias("chain")))
    lines = (items.where(F.col("final_price").isNotNull() & F.col("rewards_receipt_id").isNotNull() & (department != ""))
             .distinct()
             .select(F.col("rewards_receipt_id").alias("receipt_id"), department.alias("department"), "final_price"))
    return (bought.join(lines, "receipt_id").groupBy("month", "department", "chain", "user_id")
            .agg(F.sum("final_price").alias("spend")))


def releasable_spend(spend: DataFrame, min_consumers: int = 10) -> DataFrame:
    """Figures of ``consumer_department_spend`` that rest on ``min_consumers`` consumers or more.

    Chains with fewer consumers, and lines without a chain, are put together in
    a row with chain NULL for each month and department, which also needs enough consumers.
    """
    figures = [F.countDistinct("user_id").alias("consumers"), F.sum("spend").cast("decimal(28,2)").alias("spend")]
    enough = F.col("consumers") >= min_consumers
    named = (spend.where(F.col("chain").isNotNull()).groupBy("month", "department", "chain").agg(*figures).where(enough))
    others = (spend.join(named.select("month", "department", "chain"), ["month", "department", "chain"], "left_anti")
              .groupBy("month", "department").agg(*figures).where(enough)
              .withColumn("chain", F.lit(None).cast("string")))
    return named.unionByName(others)


def withheld_spend(spend: DataFrame, released: DataFrame) -> DataFrame:
    """Spend per month that ``released`` leaves out."""
    signed = spend.select("month", "spend").union(released.select("month", -F.col("spend")))
    return signed.groupBy("month").agg(F.sum("spend").cast("decimal(28,2)").alias("withheld"))


def chain_unit_prices(receipts: DataFrame, items: DataFrame, as_of: str = DEFAULT_AS_OF,
                      num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Average price per unit of every barcode at every chain in the last ``num_months`` months."""
    visits = (with_keys(receipts).where(in_window(as_of, num_months))
              .select("receipt_id", chain_name().alias("chain")).where(F.col("chain").isNotNull()).distinct())
    sold = (items.where(F.col("barcode").isNotNull() & (F.col("final_price") > 0)
                        & (F.col("quantity") > 0) & (F.col("quantity") < float("inf")))
            .select(F.col("rewards_receipt_id").alias("receipt_id"), "barcode", "final_price", "quantity"))
    return (visits.join(sold, "receipt_id").groupBy("chain", "barcode")
            .agg((F.sum("final_price").cast("double") / F.sum("quantity")).alias("unit_price")))


def chain_price_levels(prices: DataFrame) -> DataFrame:
    """How expensive each chain is for the same products, from ``chain_unit_prices``.

    The logarithm of a price is taken as the chain's level plus the product's,
    fitted to all prices at once, so chains that share few products are compared
    through others. ``market`` names the chains that can be compared by the
    smallest of them; 1 is the average level of a market.
    """
    prices = stored_table(prices, "chain-prices")
    effects = group_effects(prices.select(F.col("chain").alias("group"), F.col("barcode").alias("item"),
                                          F.log("unit_price").alias("value")))
    products = prices.groupBy("chain").agg(F.count(F.lit(1)).alias("products"))
    return (effects.withColumnRenamed("group", "chain").join(products, "chain")
            .select("chain", F.col("network").alias("market"), "products", F.exp("effect").alias("price_level")))


def chain_market_share_by_month_job(spark, tables_dir: str) -> DataFrame:
    """Monthly market share of every chain."""
    return chain_market_share_by_month(Tables(spark, tables_dir).receipts())


def release_partner_spend_job(spark, tables_dir: str) -> DataFrame:
    """The released spend, as written; the spend left out per month is written beside it."""
    t = Tables(spark, tables_dir)
    spend = stored_table(consumer_department_spend(t.receipts(), t.items()), "consumer-spend")
    released = stored_table(releasable_spend(spend), "partner-spend")
    stored_table(withheld_spend(spend, released), "partner-spend-withheld")
    return released


def chain_price_levels_job(spark, tables_dir: str) -> DataFrame:
    """Price level of every chain over the last twelve months."""
    t = Tables(spark, tables_dir)
    return chain_price_levels(chain_unit_prices(t.receipts(), t.items()))
