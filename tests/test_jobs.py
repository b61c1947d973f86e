"""Report job, sinks, ingestion and correction merges write real folders."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.util import normalized, rows_of
from tillroll.plans import changes, jobs, receipts, reports
from tillroll.plans.base import DEFAULT_AS_OF, Tables
from tillroll.sources import write_report


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet", "JSON"])
def test_run_report_writes_each_format(spark, scratch_dir, fmt):
    root = tables_dir("sf0.001")
    out = jobs.run_report(spark, root, scratch_dir, "category_popularity_by_store", fmt, as_of=DEFAULT_AS_OF)
    assert out == os.path.join(scratch_dir, "category_popularity_by_store")
    t = Tables(spark, root)
    expected = reports.category_popularity_by_store(t.receipts(), t.items())
    schema = expected.schema
    if fmt == "json":
        back = spark.read.schema(schema).json(out)
    elif fmt == "csv":
        # This report has no NULL values; an unused null marker keeps "" as "".
        back = spark.read.schema(schema).option("nullValue", "\u0000").csv(out)
        assert not any(f.startswith("store_id") for f in os.listdir(out))
    else:
        back = spark.read.parquet(out)
    assert normalized(rows_of(back)) == normalized(rows_of(expected))


def test_sink_refuses_to_overwrite(spark, scratch_dir):
    df = spark.range(3)
    path = os.path.join(scratch_dir, "r")
    write_report(df, path, "json")
    with pytest.raises(Exception):
        write_report(df, path, "json")


def test_report_jobs_return_written_rows_in_order(spark):
    rows = jobs.category_popularity_by_store_job(spark, tables_dir("sf0.001")).collect()
    assert [(r.store_id, r.purchase_date, r["rank"]) for r in rows] == sorted(
        (r.store_id, r.purchase_date, r["rank"]) for r in rows)
    counts = [r["count"] for r in jobs.device_by_year_job(spark, tables_dir("sf0.001")).collect()]
    assert counts == sorted(counts, reverse=True)


def test_report_of_two_named_csv_files_as_of_now(spark, scratch_dir):
    # Made-up receipts: one of this month, one of years ago.
    today = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d 00:00:00.000")
    uploads, lines = os.path.join(scratch_dir, "up.csv"), os.path.join(scratch_dir, "lines.csv")
    with open(uploads, "w") as fh:
        fh.write(f"receipt_id;store_address;receipt_purchase_date\nr1;1 Main St;{today}\n"
                 "r2;1 Main St;2001-01-01 00:00:00.000\n")
    with open(lines, "w") as fh:
        fh.write('rewards_receipt_id;category\nr1;Food|Bread\nr1;""\nr1;\nr2;Food|Milk\n')
    out = jobs.run_report(spark, "", scratch_dir, "category_popularity_by_store", input_format="csv",
                          input_paths={"receipts": uploads, "receipt_items": lines}, input_options={"sep": ";"})
    # The empty category counts as a leaf of its own, the missing one does not.
    assert sorted(r.last_elm for r in spark.read.json(out).collect()) == ["", "Bread"]


def test_unknown_report_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.run_report(spark, tables_dir("sf0.001"), scratch_dir, "no_such_report")


def test_reports_read_csv_input_by_header_name(spark, scratch_dir):
    root = tables_dir("sf0.001")
    csv_root = os.path.join(scratch_dir, "csv")
    # Columns written in reverse order plus an extra column: readers bind by name.
    raw = spark.read.parquet(f"{root}/receipts.parquet")
    raw = raw.select(*reversed(raw.columns)).withColumn("extra", F.lit("x"))
    (raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{csv_root}/receipts"))
    from_csv = reports.total_purchase_by_store(Tables(spark, csv_root, "csv").receipts())
    from_parquet = reports.total_purchase_by_store(Tables(spark, root).receipts())
    assert normalized(rows_of(from_csv)) == normalized(rows_of(from_parquet))


def test_ingest_reload_and_resume(spark, scratch_dir):
    r = Tables(spark, tables_dir("sf0.001")).receipts()
    path = os.path.join(scratch_dir, "by_day")
    receipts.ingest_receipts_by_scan_day(spark, r, path, chunk_days=30)
    first = normalized(rows_of(receipts.read_ingested(spark, path)))
    assert len(first) == r.count()
    days = sorted({row[0] for row in first})
    receipts.ingest_receipts_by_scan_day(spark, r, path, days=days[3:5])
    receipts.ingest_receipts_by_scan_day(spark, r, path)
    assert normalized(rows_of(receipts.read_ingested(spark, path))) == first
    assert sorted(os.listdir(path)).count("_loaded") == 1


def test_ingest_resumes_after_partial_load(spark, scratch_dir):
    r = Tables(spark, tables_dir("sf0.001")).receipts()
    path = os.path.join(scratch_dir, "by_day")
    rows = receipts.scan_day_rows(r)
    days = sorted({row[0] for row in rows.select("scan_day").distinct().collect()})
    receipts.ingest_receipts_by_scan_day(spark, r, path, days=days[:10])
    receipts.ingest_receipts_by_scan_day(spark, r, path)
    assert normalized(rows_of(receipts.read_ingested(spark, path))) == normalized(rows_of(rows))


def test_ingest_picks_up_late_rows_of_loaded_days(spark, scratch_dir):
    r = Tables(spark, tables_dir("sf0.001")).receipts()
    path = os.path.join(scratch_dir, "by_day")
    noon = r.where(F.col("receipt_scanned_at") < "2026-06-15 12:00:00")
    receipts.ingest_receipts_by_scan_day(spark, noon, path)
    receipts.ingest_receipts_by_scan_day(spark, r, path)
    expected = normalized(rows_of(receipts.scan_day_rows(r)))
    assert normalized(rows_of(receipts.read_ingested(spark, path))) == expected


def test_change_merge_takes_in_later_uploads(spark, scratch_dir):
    t = Tables(spark, tables_dir("sf0.001"))
    table = os.path.join(scratch_dir, "current")
    half = t.receipts().where(F.col("receipt_scanned_at") < "2026-01-01")
    changes.merge_changes_into_table(spark, half, t.changes(), table)
    merged = changes.merge_changes_into_table(spark, t.receipts(), t.changes(), table)
    expected = changes.apply_receipt_changes(t.receipts(), t.changes())
    assert normalized(rows_of(merged)) == normalized(rows_of(expected))


def test_change_merge_is_idempotent_and_order_free(spark, scratch_dir):
    t = Tables(spark, tables_dir("sf0.01"))
    expected = normalized(rows_of(changes.apply_receipt_changes(t.receipts(), t.changes())))
    table = os.path.join(scratch_dir, "current")
    ch = t.changes()
    late = ch.where(F.col("changed_at") >= "2026-01-01")
    early = ch.where(F.col("changed_at") < "2026-01-01")
    # Newer corrections first, older ones after: the older ones must not win.
    changes.merge_changes_into_table(spark, t.receipts(), late, table)
    once = changes.merge_changes_into_table(spark, t.receipts(), early, table)
    assert normalized(rows_of(once)) == expected
    again = changes.merge_changes_into_table(spark, t.receipts(), ch, table)
    assert normalized(rows_of(again)) == expected


def test_split_bad_receipts_keeps_every_row_once(spark, scratch_dir):
    r = Tables(spark, tables_dir("odd")).receipts()
    bad_path, good_path = receipts.split_bad_receipts(
        r, os.path.join(scratch_dir, "quarantine"), os.path.join(scratch_dir, "clean"))
    bad = spark.read.parquet(bad_path)
    good = spark.read.parquet(good_path)
    assert normalized(rows_of(bad)) == normalized(rows_of(receipts.quarantine_bad_receipts(r)))
    failing = receipts.receipt_problems(r).where(F.size("problems") > 0).count()
    assert good.count() + failing == r.count()
    assert good.where(F.col("purchase_time").isNull() | F.col("store_id").isNull()
                      | F.col("receipt_total").isNull()).count() == 0


def test_reloading_a_day_without_rows_empties_it(spark, scratch_dir):
    r = Tables(spark, tables_dir("sf0.001")).receipts()
    day = r.agg(F.max(F.to_date("receipt_scanned_at"))).first()[0]
    path = f"{scratch_dir}/by-day"
    receipts.ingest_receipts_by_scan_day(spark, r, path)
    rest = r.where(F.to_date("receipt_scanned_at") != day)
    receipts.ingest_receipts_by_scan_day(spark, rest, path, days=[day])
    assert receipts.read_ingested(spark, path).count() == rest.count() < r.count()
