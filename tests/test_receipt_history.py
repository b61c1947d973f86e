"""Receipt versions: periods, corrections before and after uploads, and agreement with the current receipts."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.util import normalized, rows_of
from tillroll.plans.base import Tables
from tillroll.plans.changes import CHANGED_FIELDS, apply_receipt_changes
from tillroll.plans.history import receipt_version_history, receipts_as_of
from tillroll.sources import CHANGES_SCHEMA, RECEIPTS_SCHEMA


def day(n):
    return datetime(2026, 1, n)


def history(spark, uploads, corrections):
    """History of made-up uploads (id, day, name) and corrections (id, day, type, name)."""
    receipts = spark.createDataFrame(
        [(r, "u", name, *[None] * 7, day(d), None) for r, d, name in uploads], RECEIPTS_SCHEMA)
    changes = spark.createDataFrame(
        [(n, r, kind, day(d), name, *[None] * 5) for n, (r, d, kind, name) in enumerate(corrections)], CHANGES_SCHEMA)
    found = receipt_version_history(receipts, changes)
    return found, sorted((r.receipt_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.store_name)
                         for r in found.collect())


def test_versions_follow_uploads_and_corrections(spark):
    uploads = [("a", 2, "x"), ("a", 2, "x"), ("a", 4, "x"), ("a", 6, "y"), ("b", 5, "p"), ("b", 9, "q"), ("c", 3, None)]
    corrections = [("a", 8, "update", "z"), ("a", 8, "update", "w"), ("a", 10, "delete", None), ("a", 12, "update", "w"),
                   ("b", 1, "update", "early"), ("b", 7, "other", "no"), ("c", 5, "delete", None), ("d", 5, "update", "none")]
    found, rows = history(spark, uploads, corrections)
    assert rows == [("a", 2, 6, "x"), ("a", 6, 8, "y"), ("a", 8, 10, "w"), ("a", 12, None, "w"),
                    ("b", 5, None, "early"), ("c", 3, 5, None)]
    names = {r.receipt_id: r.store_name for r in receipts_as_of(found, "2026-01-08 00:00:00").collect()}
    assert names == {"a": "w", "b": "early"}


def test_open_versions_are_the_current_receipts(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    found = receipt_version_history(t.receipts(), t.changes()).persist()
    fields = ["receipt_id", *CHANGED_FIELDS]
    current = apply_receipt_changes(t.receipts(), t.changes()).select(fields)
    assert normalized(rows_of(found.where("valid_to is null").select(fields))) == normalized(rows_of(current))
    order = F.expr("lead(valid_from) over (partition by receipt_id order by valid_from)")
    assert found.withColumn("next", order).where("valid_to is null and next is not null or valid_to > next").isEmpty()
