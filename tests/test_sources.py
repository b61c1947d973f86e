"""Typed readers never fail on dirty text and bind columns by name."""

import os
from decimal import Decimal

from tillroll.sources import read_items, read_receipts


def test_receipt_csv_with_dirty_values_and_odd_header(spark, scratch_dir):
    # Made-up upload rows: upper-case header, extra column, no store_city column,
    # and totals or times that are not numbers or not timestamps.
    path = os.path.join(scratch_dir, "receipts.csv")
    with open(path, "w") as fh:
        fh.write("EXTRA,RECEIPT_TOTAL,RECEIPT_ID,STORE_NUMBER,RECEIPT_SCANNED_AT,RECEIPT_PURCHASE_DATE\n")
        fh.write("x,12.50,r1,0042,2026-03-01T10:00:00Z,2026-03-01 09:00:00.000\n")
        fh.write("y,twelve,r2,7,not a time,unknown\n")
        fh.write("z,,r3,,,\n")
    df = read_receipts(spark, path, fmt="csv")
    rows = {r.receipt_id: r for r in df.collect()}
    assert df.columns[0] == "receipt_id" and "store_city" in df.columns
    assert rows["r1"].receipt_total == Decimal("12.50") and rows["r1"].store_number == "0042"
    assert rows["r1"].receipt_scanned_at is not None
    assert rows["r2"].receipt_total is None and rows["r2"].receipt_scanned_at is None
    assert rows["r3"].store_number is None and rows["r3"].store_city is None


def test_item_csv_with_dirty_numbers(spark, scratch_dir):
    # Made-up receipt lines with a quantity and price that are not numbers.
    path = os.path.join(scratch_dir, "items.csv")
    with open(path, "w") as fh:
        fh.write("rewards_receipt_id,item_index,quantity,final_price,category\n")
        fh.write("r1,1,1.5,3.25,Dairy|Milk\n")
        fh.write("r1,x,one,free,Food|\n")
    rows = read_items(spark, path, fmt="csv").collect()
    assert rows[0].quantity == 1.5 and rows[0].final_price == Decimal("3.25")
    assert rows[1].item_index is None and rows[1].quantity is None and rows[1].final_price is None
    assert rows[1].category == "Food|"
