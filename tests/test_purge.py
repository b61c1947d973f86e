"""A purge removes expired consumers from all tables at once, also after a stop half-way."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.conftest import tables_dir
from tests.util import rows_of
from tillroll.plans.base import Tables
from tillroll.plans.retention import TABLES, expired_consumers, purge_expired_consumers, read_stored_tables


@pytest.fixture()
def tables(spark):
    t = Tables(spark, tables_dir("odd"))
    return {"receipts": t.receipts(), "receipt_items": t.items(), "receipt_changes": t.changes()}


def kept_rows(spark, store):
    return {name: sorted(map(str, df.collect())) for name, df in read_stored_tables(spark, store).items()}


def test_a_second_purge_removes_nothing(spark, scratch_dir, tables):
    first = {r.table_name: r for r in purge_expired_consumers(spark, tables, scratch_dir).collect()}
    assert first.keys() == TABLES.keys() and first["receipts"].removed > 0
    assert all(r.removed + r.kept == r.rows_before for r in first.values())
    stored = read_stored_tables(spark, scratch_dir)
    assert expired_consumers(stored["receipts"]).isEmpty()
    again = purge_expired_consumers(spark, stored, scratch_dir).collect()
    assert all(r.removed == 0 and r.rows_before == first[r.table_name].kept for r in again)


@pytest.mark.parametrize("stop_at", ["receipts", "receipt_items", "receipt_changes"])
def test_a_stopped_purge_shows_nothing_and_completes_on_restart(spark, scratch_dir, tables, monkeypatch, stop_at):
    purge_expired_consumers(spark, tables, f"{scratch_dir}/whole")
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if path.endswith(f"/{stop_at}"):
            raise InterruptedError(path)
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        purge_expired_consumers(spark, tables, f"{scratch_dir}/stopped")
    assert read_stored_tables(spark, f"{scratch_dir}/stopped") is None
    monkeypatch.undo()
    purge_expired_consumers(spark, tables, f"{scratch_dir}/stopped")
    assert kept_rows(spark, f"{scratch_dir}/stopped") == kept_rows(spark, f"{scratch_dir}/whole")


def test_shared_receipts_of_active_consumers_stay(spark, scratch_dir):
    rows = [("r1", "old", 2024), ("r1", None, 2026), ("r2", "old", 2024), ("r2", "new", 2026), ("r3", None, 2020)]
    receipts = spark.createDataFrame([(r, u, datetime(y, 5, 1)) for r, u, y in rows],
                                     "receipt_id string, user_id string, receipt_scanned_at timestamp")
    lines = spark.createDataFrame([("r1",), ("r2",), (None,), ("R1",)], "rewards_receipt_id string")
    changes = spark.createDataFrame([("r1",), ("r7",)], "receipt_id string")
    purge_expired_consumers(spark, {"receipts": receipts, "receipt_items": lines, "receipt_changes": changes}, scratch_dir)
    stored = read_stored_tables(spark, scratch_dir)
    assert {(r.receipt_id, r.user_id) for r in stored["receipts"].collect()} == {("r2", "new"), ("r3", None)}
    assert set(rows_of(stored["receipt_items"])) == {("r2",), (None,), ("R1",)}
    assert rows_of(stored["receipt_changes"]) == [("r7",)]
