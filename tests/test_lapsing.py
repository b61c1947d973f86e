"""Lapsing consumers: habits and outcomes of made-up uploads, and quality on stored ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillroll.models import lapsing
from tillroll.plans.base import Tables
from tillroll.sources import RECEIPTS_SCHEMA


def made_up_uploads(spark, rows):
    return spark.createDataFrame([(u, r, datetime.datetime.fromisoformat(at)) for u, r, at in rows],
                                 "user_id string, receipt_id string, at timestamp")


def test_habits_and_outcomes_keep_to_their_period(spark):
    uploads = made_up_uploads(spark, [
        ("a", "1", "2026-09-30 23:59:59"), ("a", "1", "2026-09-30 12:00:00"), ("a", "2", "2024-05-01 00:00:00"),
        ("a", "3", "2026-10-01 00:00:00"), ("b", "4", "2025-10-01 00:00:00"), ("b", "5", "2026-12-30 00:00:00"),
        ("c", "6", "2025-09-30 23:59:59"), ("d", "7", "2026-10-01 00:00:00"), ("e", "8", "2026-01-01 00:00:00"),
        ("e", "9", "2026-12-29 23:59:59")])
    until = "2026-10-01 00:00:00"
    found = {r.user_id: r for r in lapsing.with_outcome(lapsing.upload_habits(uploads, until), uploads, until).collect()}
    assert {u: (r.receipts, r.lapsed) for u, r in found.items()} == {"a": (2, 0.0), "b": (1, 1.0), "e": (1, 0.0)}


def test_ties_count_half(spark):
    scored = spark.createDataFrame([(0.9, 1, 1.0), (0.5, 1, 1.0), (0.5, 1, 0.0), (0.1, 7, 0.0)],
                                   "lapse_probability double, receipts long, lapsed double")
    quality = lapsing.ranking_quality(scored).first()
    assert quality.model == pytest.approx(3.5 / 4) and quality.by_receipts == pytest.approx(3 / 4)


def test_quality_on_stored_receipts(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.1")).receipts()
    found = lapsing.predict_lapsing_consumers(spark, receipts, scratch_dir)
    active = receipts.where("user_id is not null and receipt_scanned_at >= '2025-10-01' and receipt_scanned_at < '2026-10-01'")
    assert found.count() == found.select("user_id").distinct().count() == active.select("user_id").distinct().count()
    assert found.where(~F.col("lapse_probability").between(0, 1)).isEmpty()
    quality = spark.read.parquet(f"{scratch_dir}/quality").first()
    assert quality.model >= quality.by_receipts - 0.02, quality
    assert abs(quality.mean_probability - quality.lapsed_share) <= 0.1, quality


def test_later_uploads_teach_nothing(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.001")).receipts()
    early = receipts.where("receipt_scanned_at < '2026-10-01'")
    whole, cut = (lapsing.predict_lapsing_consumers(spark, r, f"{scratch_dir}/{n}").collect()
                  for n, r in (("whole", receipts), ("cut", early)))
    assert {r.user_id: pytest.approx(r.lapse_probability) for r in whole} == {r.user_id: r.lapse_probability for r in cut}


def test_no_receipts(spark, scratch_dir):
    assert lapsing.predict_lapsing_consumers(spark, spark.createDataFrame([], RECEIPTS_SCHEMA), scratch_dir).count() == 0
