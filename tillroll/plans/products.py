"""Product reports keyed by barcode: catalogue, prices, popularity and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators import dense_top_per_group, top_rows
from tillroll.plans.base import Tables, with_keys
from tillroll.sources import stored_table


def receipt_months(receipts: DataFrame) -> DataFrame:
    """Distinct (receipt id, purchase month) pairs with a readable purchase time."""
    return (with_keys(receipts).where(F.col("purchase_time").isNotNull())
            .select("receipt_id", month_start("purchase_time").alias("month")).distinct())


def barcode_unit_price_by_month(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Average, lowest and highest unit price per barcode and purchase month.

    Lines need a barcode and a positive price and quantity; a line counts
    once per month its receipt id has.
    """
    lines = (items.where(F.col("barcode").isNotNull() & (F.col("final_price") > 0)
                         & (F.col("quantity") > 0))
             .select(F.col("rewards_receipt_id").alias("receipt_id"), "barcode",
                     (F.col("final_price").cast("double") / F.col("quantity")).alias("unit")))
    joined = lines.join(receipt_months(receipts), "receipt_id")
    return joined.groupBy("barcode", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("unit").alias("avg_unit_price"),
        F.min("unit").alias("min_unit_price"), F.max("unit").alias("max_unit_price"))


def product_popularity_by_month(receipts: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` barcodes on most lines in each purchase month, ranked without gaps.

    The row-number filter lets Spark keep only the best ``k`` rows per
    month in each task before the shuffle.
    """
    lines = (items.where(F.col("barcode").isNotNull())
             .select(F.col("rewards_receipt_id").alias("receipt_id"), "barcode"))
    counts = (lines.join(receipt_months(receipts), "receipt_id")
              .groupBy("month", "barcode").agg(F.count(F.lit(1)).alias("lines")))
    return dense_top_per_group(counts, ["month"], [F.col("lines").desc(), F.col("barcode").asc()],
                               k).select("month", "barcode", "lines", "rank")


def approx_top_barcodes(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` barcodes on most lines, with their line counts.

    Counts are combined map-side per barcode and the top ``k`` are taken
    with a bounded per-task heap, so the counts are exact at the cost of
    one shuffle of distinct barcodes per task.
    """
    counts = (items.where(F.col("barcode").isNotNull())
              .groupBy("barcode").agg(F.count(F.lit(1)).alias("lines_approx")))
    best = top_rows(counts, [F.col("lines_approx").desc(), F.col("barcode").asc()], k)
    return dense_top_per_group(best, [], [F.col("lines_approx").desc(), F.col("barcode").asc()],
                               k).select("rank", "barcode", "lines_approx")


def clean_path(category: str = "category") -> Column:
    """Category path in lower case without outer spaces or empty parts; NULL when nothing is left."""
    parts = F.transform(F.split(category, r"\|", -1), lambda part: F.lower(F.trim(part)))
    path = F.array_join(F.filter(parts, lambda part: part != ""), "|")
    return F.when(path != "", path)


def _above_zero(number: str) -> Column:
    """True for a finite number above zero."""
    return (F.col(number) > 0) & (F.col(number).cast("double") < float("inf"))  # NaN is above infinity


def product_catalogue(items: DataFrame) -> DataFrame:
    """Usual description, category path and unit price per barcode.

    One pass counts the lines by barcode and description, barcode and path,
    and barcode and unit price, combined before the shuffle. Only these counts
    are then brought together by barcode, so a product on a large share
    of all lines is no burden to a single task.
    """
    rows = items.where(F.col("barcode").isNotNull()).select(
        "barcode", "description", clean_path().alias("path"),
        F.when(_above_zero("final_price") & _above_zero("quantity"),
               F.col("final_price").cast("double") / F.col("quantity")).alias("unit"))
    key, values = F.col("barcode"), [F.col(c) for c in ("description", "path", "unit")]
    counts = (rows.groupingSets([[key, value] for value in values], key, *values)
              .agg(F.count(F.lit(1)).alias("rows"), *[F.grouping(v).alias(f"no_{n}") for v, n in zip(values, "dpu")]))

    def usual(value: str) -> Column:
        """Most frequent value, the smallest among equals; rows of other groupings hold NULL."""
        return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("rows")).alias("rows"), value)))

    with_path = F.sum(F.when(F.col("path").isNotNull(), F.col("rows")))
    return (counts.groupBy("barcode").agg(
        F.sum(F.when(F.col("no_d") == 0, F.col("rows"))).alias("lines"), usual("description").alias("d"),
        usual("path").alias("p"), with_path.alias("with_path"),
        F.percentile("unit", 0.5, F.col("rows")).alias("median_unit_price"))
        .select("barcode", "lines", "d.description", F.col("p.path").alias("category"),
                (-F.col("p.rows") / F.col("with_path")).alias("category_share"), "median_unit_price"))


def price_index_by_department(receipts: DataFrame, items: DataFrame, first: str = "2024-01-01",
                              last: str = "2026-12-01") -> DataFrame:
    """Chained monthly price index per top-level department, from 100 in its first month.

    Each month multiplies the index by the geometric mean of the price ratios of
    the barcodes sold both in it and in the calendar month before; without
    such barcodes the index stays. Months from ``first`` to ``last`` count.
    """
    month, previous = F.col("month"), F.add_months("month", -1)
    lines = (items.where(F.col("barcode").isNotNull() & _above_zero("final_price") & _above_zero("quantity"))
             .select(F.col("rewards_receipt_id").alias("receipt_id"), "barcode", "final_price", "quantity",
                     F.lower(F.trim(F.substring_index("category", "|", 1))).alias("department"))
             .where("department <> ''"))
    sold = (lines.join(receipt_months(receipts).where(month.between(F.lit(first).cast("date"), F.lit(last).cast("date"))),
                       "receipt_id")
            .groupBy("department", "barcode", "month")
            .agg((F.sum("final_price").cast("double") / F.sum("quantity")).alias("price")))
    sales = Window.partitionBy("department", "barcode").orderBy("month")  # at most one row per month
    change = F.when(F.lag("month").over(sales) == previous, F.log(F.col("price") / F.lag("price").over(sales)))
    changes = (sold.withColumn("change", change).groupBy("department", "month")
               .agg(F.count("change").alias("matched"), F.avg("change").alias("change")))
    calendar = changes.groupBy("department").agg(F.min("month").alias("start")).select(
        "department", F.explode(F.sequence("start", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("department").orderBy("month")
    return (calendar.join(changes, ["department", "month"], "left")
            .select("department", "month", F.coalesce("matched", F.lit(0)).alias("matched"),
                    (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))).alias("price_index")))


def product_catalogue_job(spark, tables_dir: str) -> DataFrame:
    """The product catalogue, as written."""
    return stored_table(product_catalogue(Tables(spark, tables_dir).items()), "product-catalogue")


def price_index_by_department_job(spark, tables_dir: str) -> DataFrame:
    """Monthly price index of every department."""
    t = Tables(spark, tables_dir)
    return price_index_by_department(t.receipts(), t.items())


def barcode_unit_price_by_month_job(spark, tables_dir: str) -> DataFrame:
    """Unit prices per barcode and month."""
    t = Tables(spark, tables_dir)
    return barcode_unit_price_by_month(t.receipts(), t.items())


def product_popularity_by_month_job(spark, tables_dir: str) -> DataFrame:
    """Top ten barcodes per month."""
    t = Tables(spark, tables_dir)
    return product_popularity_by_month(t.receipts(), t.items())


def approx_top_barcodes_job(spark, tables_dir: str) -> DataFrame:
    """The twenty most frequent barcodes."""
    return approx_top_barcodes(Tables(spark, tables_dir).items())
