"""Streaming jobs: final results equal the batch rules, restarts lose and repeat nothing."""

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.util import normalized, rows_of
from tillroll.plans.base import Tables, with_keys
from tillroll.plans.changes import apply_receipt_changes
from tillroll.plans.receipts import latest_receipts
from tillroll.sources import RECEIPTS_SCHEMA
from tillroll.streaming import jobs
from tillroll.streaming.sinks import run_until_caught_up
from tillroll.streaming.sources import is_late


def _land(df, order_col, landing, parts):
    """Write ``df`` as ``parts`` files one after another in ``order_col`` order."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)


def _late_free_daily_totals(receipts):
    rows = with_keys(receipts).where(F.col("purchase_time").isNotNull()
                                     & F.col("store_id").isNotNull() & ~is_late())
    return rows.groupBy("store_id", F.to_date("purchase_time").alias("purchase_date")).agg(
        F.sum("receipt_total").cast("double").alias("daily_total"),
        F.count(F.lit(1)).alias("receipts"))


def test_daily_totals_survive_a_restart(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.001")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    cut = datetime.datetime(2025, 6, 1)
    _land(receipts.where(F.col("receipt_scanned_at") < cut), "receipt_scanned_at", landing, 3)
    run_until_caught_up(jobs.stream_store_daily_totals(
        spark, landing, out, ck, max_files_per_trigger=1))
    # The query stops here; more uploads land, and the query restarts from its checkpoint.
    _land(receipts.where(F.col("receipt_scanned_at") >= cut), "receipt_scanned_at", landing, 3)
    run_until_caught_up(jobs.stream_store_daily_totals(
        spark, landing, out, ck, max_files_per_trigger=1))
    got = jobs.read_store_daily_totals(spark, out)
    assert normalized(rows_of(got)) == normalized(rows_of(_late_free_daily_totals(receipts)))
    late = spark.read.parquet(os.path.join(out, "late_uploads"))
    expected_late = with_keys(receipts).where(is_late()).drop("purchase_time", "store_id")
    assert normalized(rows_of(late)) == normalized(rows_of(expected_late))


def test_dedupe_emits_each_id_once_across_batches(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("odd")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 4)
    run_until_caught_up(jobs.stream_dedupe_receipts(
        spark, landing, out, ck, max_files_per_trigger=1))
    # Running again over the same landing folder emits nothing new.
    run_until_caught_up(jobs.stream_dedupe_receipts(
        spark, landing, out, ck, max_files_per_trigger=1))
    got = rows_of(jobs.read_deduped_receipts(spark, out))
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids)) == receipts.select("receipt_id").distinct().count()
    first = {r[0]: r for r in got}
    earliest = dict(rows_of(receipts.groupBy("receipt_id").agg(F.min("receipt_scanned_at"))))
    assert all(first[i][10] == earliest[i] for i in first)


def test_dedupe_keeps_ids_in_spark_state_and_copes_with_missing_times(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    at = datetime.datetime(2026, 5, 1)

    def land_and_run(*rows):
        df = spark.createDataFrame(rows, "receipt_id string, store_name string, receipt_scanned_at timestamp")
        (df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in RECEIPTS_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(landing))
        [query] = jobs.stream_dedupe_receipts(spark, landing, out, ck)
        run_until_caught_up([query])
        assert {o["operatorName"] for p in query.recentProgress for o in p["stateOperators"]} == {"dedupe"}

    # Made-up uploads: ties, missing upload times and a missing id, then rescans of known ids.
    land_and_run(("a", "X", at), ("a", "Y", at), ("a", "Z", at + datetime.timedelta(1)), ("a", "Z", None),
                 ("b", "X", None), ("b", None, None), (None, "N", at))
    land_and_run(("a", "Z", at), ("b", "Z", at), ("c", "X", at), ("c", "X", at), (None, "Z", at))
    got = jobs.read_deduped_receipts(spark, out).select("receipt_id", "store_name", "receipt_scanned_at")
    assert normalized(rows_of(got)) == normalized([("a", "Y", at), ("b", "X", None), (None, "N", at), ("c", "X", at)])


def test_category_counts_do_not_shuffle_stored_lines_in_each_batch(spark, scratch_dir, capsys):
    t = Tables(spark, tables_dir("odd"))
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(t.receipts(), "receipt_scanned_at", landing, 2)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        [query] = jobs.stream_category_counts_by_store(spark, landing, t.items(), out, ck, max_files_per_trigger=1)
        run_until_caught_up([query])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    query.explain()
    stored = capsys.readouterr().out.split("SortMergeJoin")[1].split(" Sort [")[-1]
    assert "Bucketed: true" in stored and "Exchange" not in stored


def test_change_stream_older_change_arriving_late_does_not_win(spark, scratch_dir):
    t = Tables(spark, tables_dir("sf0.001"))
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    changes = t.changes()
    # Newest corrections land first, the older half afterwards.
    _land(changes.where(F.col("changed_at") >= "2026-01-01"), "changed_at", landing, 2)
    run_until_caught_up(jobs.stream_apply_receipt_changes(
        spark, latest_receipts(t.receipts()), landing, out, ck, max_files_per_trigger=1))
    _land(changes.where(F.col("changed_at") < "2026-01-01"), "changed_at", landing, 2)
    run_until_caught_up(jobs.stream_apply_receipt_changes(
        spark, latest_receipts(t.receipts()), landing, out, ck, max_files_per_trigger=1))
    got = jobs.read_current_receipts(spark, out)
    expected = apply_receipt_changes(t.receipts(), changes)
    assert normalized(rows_of(got)) == normalized(rows_of(expected))


def test_quarantine_appends_each_row_once(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("odd")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 3)
    run_until_caught_up(jobs.stream_late_receipts_quarantine(
        spark, landing, out, ck, max_files_per_trigger=1))
    run_until_caught_up(jobs.stream_late_receipts_quarantine(
        spark, landing, out, ck, max_files_per_trigger=1))
    expected = jobs.quarantine_rows(with_keys(receipts))
    assert normalized(rows_of(jobs.read_quarantine(spark, out))) == normalized(rows_of(expected))


def test_compacted_snapshots_give_the_same_tables(spark, scratch_dir, monkeypatch):
    from tillroll.streaming import sinks

    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    t = Tables(spark, tables_dir("sf0.001"))
    receipts = t.receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 5)
    run_until_caught_up(jobs.stream_store_daily_totals(
        spark, landing, out, ck, max_files_per_trigger=1))
    assert os.path.isdir(os.path.join(out, "daily_totals", f"v={3:010d}"))
    # Deltas covered by the older snapshot (batches 0 and 1) were removed after the newer one.
    kept = sorted(os.listdir(os.path.join(out, "daily_totals", "deltas")))
    assert "batch=0" not in kept and "batch=1" not in kept and "batch=4" in kept
    got = jobs.read_store_daily_totals(spark, out)
    assert normalized(rows_of(got)) == normalized(rows_of(_late_free_daily_totals(receipts)))
    changes_landing = os.path.join(scratch_dir, "changes")
    _land(t.changes(), "changed_at", changes_landing, 5)
    run_until_caught_up(jobs.stream_apply_receipt_changes(
        spark, latest_receipts(receipts), changes_landing, os.path.join(scratch_dir, "cur"),
        os.path.join(scratch_dir, "ck2"), max_files_per_trigger=1))
    state_deltas = sorted(os.listdir(os.path.join(scratch_dir, "cur", "state", "deltas")))
    assert "batch=0" not in state_deltas and "batch=4" in state_deltas
    current = jobs.read_current_receipts(spark, os.path.join(scratch_dir, "cur"))
    expected = apply_receipt_changes(receipts, t.changes())
    assert normalized(rows_of(current)) == normalized(rows_of(expected))


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash after the sink write but before the commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return os.path.join(commits, last)


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.001")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 3)
    run_until_caught_up(jobs.stream_store_daily_totals(
        spark, landing, out, ck, max_files_per_trigger=1))
    forgotten = [_forget_last_commit(os.path.join(ck, "daily_totals")),
                 _forget_last_commit(os.path.join(ck, "late_uploads"))]
    run_until_caught_up(jobs.stream_store_daily_totals(
        spark, landing, out, ck, max_files_per_trigger=1))
    assert all(os.path.exists(f) for f in forgotten)
    got = jobs.read_store_daily_totals(spark, out)
    assert normalized(rows_of(got)) == normalized(rows_of(_late_free_daily_totals(receipts)))
    late = spark.read.parquet(os.path.join(out, "late_uploads"))
    expected_late = with_keys(receipts).where(is_late()).drop("purchase_time", "store_id")
    assert normalized(rows_of(late)) == normalized(rows_of(expected_late))


def test_top_stores_per_day_from_live_totals(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.001")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 2)
    run_until_caught_up(jobs.stream_store_daily_totals(spark, landing, out, ck, max_files_per_trigger=1))
    top = rows_of(jobs.read_top_stores_daily(spark, out, k=3))
    totals = rows_of(_late_free_daily_totals(receipts))
    by_day = {}
    for store, day, total, n in totals:
        by_day.setdefault(day, []).append((store, total, n))
    expected = []
    for day, rows in by_day.items():
        rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        expected += [(day, i + 1, s, t, n) for i, (s, t, n) in enumerate(rows[:3])]
    assert normalized(top) == normalized(expected)


def test_hourly_figures_over_several_batches(spark, scratch_dir):
    receipts = Tables(spark, tables_dir("sf0.001")).receipts()
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(receipts, "receipt_scanned_at", landing, 3)
    run_until_caught_up(jobs.stream_hourly_receipt_counts(spark, landing, out, ck, max_files_per_trigger=1))
    hour = F.date_trunc("hour", "purchase_time")
    expected = (with_keys(receipts).where(F.col("purchase_time").isNotNull() & ~is_late())
                .groupBy(hour, hour + F.expr("interval 1 hour"))
                .agg(F.count(F.lit(1)), F.sum("receipt_total").cast("double"), F.countDistinct("store_id")))
    assert normalized(rows_of(jobs.read_hourly_receipt_counts(spark, out))) == normalized(rows_of(expected))
