"""Approximate reports stay inside their stated error bounds against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.plans import products, receipts, stores
from tillroll.plans.base import Tables, dated_stores, eligible_since, with_keys

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_approx_distinct_users_by_store_month(spark, data):
    r = Tables(spark, tables_dir(data)).receipts()
    approx = stores.approx_distinct_users_by_store_month(r)
    exact = (dated_stores(r).groupBy("store_id", F.trunc(F.to_date("purchase_time"), "month").alias("month"))
             .agg(F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, ["store_id", "month"]).collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(row.receipts == row.n for row in rows)
    within = [abs(row.users_approx - row.u) <= max(2, 0.05 * row.u) for row in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(abs(row.users_approx - row.u) <= max(3, 0.15 * row.u) for row in rows)


@pytest.mark.parametrize("data", DATA)
def test_approx_distinct_receipts_by_day(spark, data):
    r = Tables(spark, tables_dir(data)).receipts()
    approx = receipts.approx_distinct_receipts_by_day(r)
    exact = (with_keys(r).where(F.col("purchase_time").isNotNull())
             .groupBy(F.to_date("purchase_time").alias("purchase_date"))
             .agg(F.countDistinct("receipt_id").alias("d"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, "purchase_date").collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(row.uploads == row.n for row in rows)
    within = [abs(row.receipts_approx - row.d) <= max(2, 0.03 * row.d) for row in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(abs(row.receipts_approx - row.d) <= max(3, 0.1 * row.d) for row in rows)


@pytest.mark.parametrize("data", DATA)
def test_approx_receipt_total_quantiles_rank_error(spark, data):
    r = Tables(spark, tables_dir(data)).receipts()
    got = {row.store_id: row for row in stores.approx_receipt_total_quantiles(r).collect()}
    totals = (eligible_since(r).where(F.col("receipt_total").isNotNull())
              .groupBy("store_id").agg(F.collect_list(F.col("receipt_total").cast("double")).alias("t"))
              .collect())
    assert len(totals) == len(got)
    for row in totals:
        values = sorted(row.t)
        out = got[row.store_id]
        n = len(values)
        assert out.n == n
        for p, v in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


@pytest.mark.parametrize("data", DATA)
def test_approx_top_barcodes(spark, data):
    items = Tables(spark, tables_dir(data)).items()
    got = products.approx_top_barcodes(items).collect()
    counts = sorted((row[1] for row in items.where(F.col("barcode").isNotNull())
                     .groupBy("barcode").count().collect()), reverse=True)
    exact = dict(items.where(F.col("barcode").isNotNull()).groupBy("barcode").count().collect())
    n = sum(counts)
    c20 = counts[min(20, len(counts)) - 1]
    assert len(got) == min(20, len(counts))
    assert [row.rank for row in got] == list(range(1, len(got) + 1))
    assert all(abs(row.lines_approx - exact[row.barcode]) <= 0.001 * n for row in got)
    returned = {row.barcode for row in got}
    assert all(b in returned for b, c in exact.items() if c > c20 + 0.002 * n)
    assert all(exact[b] >= c20 - 0.002 * n for b in returned)


def test_sample_is_repeatable_sub_multiset_within_law(spark):
    r = Tables(spark, tables_dir("sf0.1")).receipts()
    a = stores.sample_receipts_by_store(r)
    b = stores.sample_receipts_by_store(r.repartition(13, "user_id"))
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    n = with_keys(r).where(F.col("store_id").isNotNull()).count()
    k = len(rows_a)
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    keyed = with_keys(r).where(F.col("store_id").isNotNull()).select(*stores.SAMPLE_COLUMNS)
    assert a.exceptAll(keyed).count() == 0
