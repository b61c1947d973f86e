"""Reports stay exact when one store, one receipt or one product dominates the data.

The rows are generated for the test: a third of all receipts belong to one
store, one receipt id is uploaded hundreds of times, and one receipt carries
thousands of lines.
"""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.util import normalized, rows_of
from tillroll.plans import products, receipts, reports, stores
from tillroll.sources import ITEMS_SCHEMA, RECEIPTS_SCHEMA

N = 30000


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    hot_store = (i % 3) == 0
    hot_receipt = i < 600
    r = spark.range(N).select(
        F.when(hot_receipt, F.lit("hot-receipt")).otherwise(F.format_string("r%06d", i))
        .alias("receipt_id"),
        F.format_string("u%04d", i % 997).alias("user_id"),
        F.when(hot_store, F.lit("Hot Mart")).otherwise(F.format_string("Shop %d", i % 400))
        .alias("store_name"),
        F.when(hot_store, F.lit("1 Harbor Plaza")).otherwise(F.format_string("%d Main St", i % 400))
        .alias("store_address"),
        F.lit(None).cast("string").alias("store_city"), F.lit(None).cast("string").alias("store_state"),
        F.lit(None).cast("string").alias("store_number"), F.lit(None).cast("string").alias("store_phone"),
        ((i % 5000) / 100).cast("decimal(18,2)").alias("receipt_total"),
        F.date_format(F.timestamp_seconds(F.lit(1767225600) + (i * 997) % 31_000_000),
                      "yyyy-MM-dd HH:mm:ss.SSS").alias("receipt_purchase_date"),
        F.timestamp_seconds(F.lit(1767225600) + i * 60).alias("receipt_scanned_at"),
        F.lit("Fetch/2.1 (iPhone; iOS 17.1)").alias("consumer_user_agent"))
    r = r.select(*[F.col(f.name).cast(f.dataType) for f in RECEIPTS_SCHEMA.fields])
    lines = spark.range(N).select(
        F.when(i < 5000, F.lit("r000999")).otherwise(F.format_string("r%06d", i % N))
        .alias("rewards_receipt_id"),
        (i % 1000).cast("int").alias("item_index"),
        F.when(i % 3 == 0, F.lit("000000047011")).otherwise(F.format_string("%012d", i % 777))
        .alias("barcode"),
        F.lit("ITEM").alias("description"),
        F.format_string("Dept|Leaf%d", i % 37).alias("category"),
        F.lit(1.0).alias("quantity"), F.lit(1).cast("decimal(18,2)").alias("final_price"))
    lines = lines.select(*[F.col(f.name).cast(f.dataType) for f in ITEMS_SCHEMA.fields])
    return r.cache(), lines.cache()


def _duck(r, i):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("receipts", r.toPandas())
    con.register("receipt_items", i.toPandas())
    return con


def test_latest_upload_of_a_hot_receipt(skewed):
    r, _ = skewed
    got = {row.receipt_id: row for row in receipts.latest_receipts(r).collect()}
    assert len(got) == r.select("receipt_id").distinct().count()
    hot = r.where(F.col("receipt_id") == "hot-receipt").orderBy(F.col("receipt_scanned_at").desc()).first()
    assert got["hot-receipt"].receipt_scanned_at == hot.receipt_scanned_at


def test_category_report_with_hot_store_and_hot_receipt(spark, skewed):
    r, i = skewed
    sql = open("tillroll/plans/sql/category_popularity_by_store.sql").read()
    expected = _duck(r, i).execute(sql).fetchall()
    got = rows_of(reports.category_popularity_by_store(r, i))
    assert normalized(got) == normalized(expected)


def test_exact_percentiles_of_the_hot_store(skewed):
    r, _ = skewed
    got = {row.store_id: row for row in stores.store_receipt_total_percentiles(r).collect()}
    totals = [float(row.receipt_total) for row in r.where(
        (F.col("store_address") == "1 Harbor Plaza")
        & (F.col("receipt_purchase_date") >= "2026-01-01 00:00:00.000")).collect()]
    assert got["1 Harbor Plaza"].n == len(totals)
    assert got["1 Harbor Plaza"].median_total == pytest.approx(np.percentile(totals, 50))
    assert got["1 Harbor Plaza"].p90_total == pytest.approx(np.percentile(totals, 90))


def test_hot_product_counts(skewed):
    _, i = skewed
    top = products.approx_top_barcodes(i).first()
    assert top.barcode == "000000047011" and top.lines_approx == N // 3
