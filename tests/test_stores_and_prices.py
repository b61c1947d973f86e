"""Store master, product catalogue, price index and chain moves on hand-made rows."""

import math
from datetime import datetime

from tillroll.plans.consumers import chain_switching
from tillroll.plans.entities import store_master
from tillroll.plans.products import price_index_by_department, product_catalogue
from tillroll.sources import ITEMS_SCHEMA, RECEIPTS_SCHEMA


def receipts(spark, rows):
    """Made-up uploads from dicts; missing fields are NULL."""
    names = RECEIPTS_SCHEMA.fieldNames()
    full = [{"receipt_id": f"r{i}", "receipt_scanned_at": datetime(2026, 1, 1), **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in full], RECEIPTS_SCHEMA)


def lines(spark, rows):
    """Made-up lines (receipt, barcode, description, category, quantity, price)."""
    from decimal import Decimal
    return spark.createDataFrame([(r, 1, b, d, c, q, None if p is None else Decimal(p)) for r, b, d, c, q, p in rows], ITEMS_SCHEMA)


def test_a_long_chain_of_keys_is_one_store(spark):
    rows = [{"store_address": f"{i} Elm St" if i % 2 else f" {i} ELM ST ", "store_phone": f"(555) 010-{i:04}"} for i in range(40)]
    rows += [{"store_address": f"{i + 1} elm st", "store_phone": f"555.010.{i:04}", "store_name": "Elm"} for i in range(39)]
    rows += [{"store_address": "  ", "store_phone": "-"}, {"store_number": "7"}, {"store_phone": "555 999", "store_city": "Ulm"}]
    found = {r.store: r for r in store_master(receipts(spark, rows)).collect()}
    assert found.keys() == {"address:0 elm st", "phone:555999"}
    elm, other = found["address:0 elm st"], found["phone:555999"]
    assert (elm.receipts, elm.keys, elm.store_name, elm.store_city) == (79, 80, "Elm", None)
    assert (other.receipts, other.keys, other.store_city, other.store_phone) == (1, 1, "Ulm", "555 999")


def test_catalogue_ties_and_missing_values(spark):
    rows = [("x", "1", "b", "Food | MILK|", 2.0, "4.00"), ("x", "1", "a", " food|milk", 1.0, "3.00"), ("x", "1", None, "Soap", 0.0, "1.00"),
            ("x", "1", None, None, float("nan"), "1.00"), ("x", "2", None, " | ", None, "1.00"), ("x", None, "c", "d", 1.0, "1.00")]
    found = {r.barcode: tuple(r)[1:] for r in product_catalogue(lines(spark, rows)).collect()}
    assert found == {"1": (4, "a", "food|milk", 2 / 3, 2.5), "2": (1, None, None, None, None)}


def test_price_index_stays_in_months_without_matches(spark):
    bought = receipts(spark, [{"receipt_id": f"m{m}", "receipt_purchase_date": f"2026-{m:02}-05 10:00:00.000"} for m in (8, 9, 11, 12)])
    rows = [("m8", "1", None, "Food|A", 1.0, "2.00"), ("m8", "2", None, "food", 2.0, "2.00"), ("m9", "1", None, "FOOD ", 1.0, "4.00"),
            ("m9", "2", None, "Food", 1.0, "2.00"), ("m11", "1", None, "Food", 1.0, "9.00"), ("m12", "1", None, "Food", 1.0, "3.00")]
    found = price_index_by_department(bought, lines(spark, rows)).orderBy("month").collect()
    assert [(r.department, r.month.month, r.matched) for r in found] == [
        ("food", 8, 0), ("food", 9, 2), ("food", 10, 0), ("food", 11, 0), ("food", 12, 1)]
    assert all(math.isclose(r.price_index, x) for r, x in zip(found, [100, 200, 200, 200, 200 / 3]))


def test_moves_cross_midnight_and_follow_receipt_ids_on_ties(spark):
    visits = [("b", "01 08:00", "Acme #2"), ("a", "01 08:00", "bolt"), ("c", "01 20:00", " ACME "), ("d", "03 20:00", "Bolt"), ("e", "04 08:00", "#9")]
    rows = [{"receipt_id": i, "user_id": "u", "receipt_purchase_date": f"2026-05-{t}:00.000", "store_name": name} for i, t, name in visits]
    found = {(r.from_chain, r.to_chain): (r.moves, r.share, r.avg_days) for r in chain_switching(receipts(spark, rows)).collect()}
    assert found == {("bolt", "acme"): (1, 1.0, 0.0), ("acme", "acme"): (1, 0.5, 0.5), ("acme", "bolt"): (1, 0.5, 2.0)}
