"""Spark ML jobs: held-out accuracy, forecast shape and backtest, cluster coverage."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.models import categories, clustering, forecasting
from tillroll.plans.base import Tables, with_keys


def test_leaf_prediction_held_out_accuracy(spark, scratch_dir):
    items = Tables(spark, tables_dir("sf0.01")).items()
    out, accuracy = categories.predict_item_category(items, f"{scratch_dir}/model")
    assert accuracy >= 0.8
    labelled = categories.labelled_lines(items)
    targets = items.where(F.col("category").isNull() & F.col("description").isNotNull()).count()
    assert out.count() == targets + labelled.where("held_out").count()
    training = {r[0] for r in labelled.where(~F.col("held_out")).select("leaf").distinct().collect()}
    assert {r[0] for r in out.select("predicted_leaf").distinct().collect()} <= training


def test_held_out_split_ignores_content(spark):
    rows = [("r1", 1, "MILK 1 GAL", "Dairy|Milk"), ("r1", 1, "BREAD", "Bakery|Bread")]
    df = spark.createDataFrame([(a, b, None, c, d, 1.0, None) for a, b, c, d in rows],
                               "rewards_receipt_id string, item_index int, barcode string, "
                               "description string, category string, quantity double, "
                               "final_price decimal(18,2)")
    flags = {r.held_out for r in categories.labelled_lines(df).collect()}
    assert len(flags) == 1


def test_forecast_shape(spark):
    receipts = Tables(spark, tables_dir("sf0.01")).receipts()
    out = forecasting.forecast_store_daily_revenue(receipts, horizon=28, min_days=40)
    rows = out.collect()
    days = (with_keys(receipts).where("store_id is not null and purchase_time < '2027-01-01'")
            .groupBy("store_id").agg(F.countDistinct(F.to_date("purchase_time")).alias("n")))
    large = {r.store_id for r in days.where("n >= 40").collect()}
    assert large and {r.store_id for r in rows} == large and len(rows) == 28 * len(large)
    assert {r.forecast_date for r in rows} == {datetime.date(2027, 1, 1) + datetime.timedelta(d)
                                               for d in range(28)}
    assert all(r.forecast >= 0 for r in rows)


def test_forecast_beats_zero_in_backtest(spark):
    receipts = Tables(spark, tables_dir("sf0.1")).receipts()
    out = forecasting.forecast_store_daily_revenue(receipts, as_of="2026-11-01 00:00:00",
                                                   horizon=28)
    actual = (with_keys(receipts)
              .where((F.col("purchase_time") >= "2026-11-01") & (F.col("purchase_time") < "2026-11-29"))
              .groupBy("store_id", F.to_date("purchase_time").alias("forecast_date"))
              .agg(F.sum("receipt_total").cast("double").alias("actual")))
    joined = out.join(actual, ["store_id", "forecast_date"], "left").fillna(0.0, ["actual"])
    err = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                     F.sum(F.abs("actual")).alias("zero")).first()
    assert err.model < err.zero


def test_clusters_cover_every_large_store(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    out = clustering.cluster_stores_by_category_mix(t.receipts(), t.items(), k=4)
    counts = clustering.store_leaf_counts(t.receipts(), t.items())
    rows = out.collect()
    assert len(rows) == counts.select("store_id").distinct().count()
    assert {r.cluster for r in rows} <= set(range(4))


def test_mix_vectors_have_a_share_for_every_leaf(spark):
    counts = spark.createDataFrame([("a", f"leaf {i}", 1) for i in range(300)] + [("b", "leaf 7", 3)],
                                   "store_id string, leaf string, lines long")
    rows = {r.store_id: r for r in clustering.store_mix_vectors(counts).collect()}
    assert [round(300 * x, 6) for x in rows["a"].features] == [1.0] * 300
    assert sorted(rows["b"].features)[-2:] == [0.0, 1.0] and rows["b"].store_lines == 3


def test_one_mistyped_year_hardly_changes_a_forecast():
    days = [datetime.date(2026, 1, 1) + datetime.timedelta(d) for d in range(0, 360, 2)]
    history = pd.DataFrame({"store_id": "s", "purchase_date": days, "daily_total": [30.0 + d.day for d in days]})
    start = datetime.date(2027, 1, 1)
    plain = forecasting.fit_and_project(history, start, 28)
    stray = pd.DataFrame({"store_id": ["s"], "purchase_date": [datetime.date(2004, 6, 1)], "daily_total": [25.0]})
    mixed = forecasting.fit_and_project(pd.concat([history, stray]), start, 28)
    assert np.allclose(plain.forecast, mixed.forecast)
    assert abs(mixed.forecast.mean() - history.daily_total.tail(45).sum() / 90) < 3


def test_trigrams_pad_a_description_once(spark):
    lines = spark.createDataFrame([("AB",), ("",), (None,)], "description string")
    found = lines.select(categories.description_trigrams().alias("trigrams"))
    assert [r.trigrams for r in found.collect()] == [["  a", " ab", "ab ", "b  "], ["   ", "   "], None]
    assert found._jdf.queryExecution().analyzed().toString().count("lower(") == 1
