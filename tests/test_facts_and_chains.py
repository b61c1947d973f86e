"""Fact table, restated days, chain figures, nowcast, profile and the nightly run on hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.fixtures import AS_OF, EDGE_ITEMS, EDGE_RECEIPTS, items_df, receipts_df
from tests.test_stores_and_prices import lines, receipts
from tillroll.plans.chains import chain_market_share_by_month, consumer_department_spend, releasable_spend, withheld_spend
from tillroll.plans.consumers import repurchase_cycles
from tillroll.plans.facts import purchase_line_facts, replace_line_facts, restated_store_days
from tillroll.plans.jobs import run_all_reports
from tillroll.plans.nowcast import nowcast_store_days
from tillroll.plans.profile import profile_tables
from tillroll.sources import CHANGES_SCHEMA

MAY = "2026-05-{:02} 10:00:00.000"


def changes(spark, rows):
    """Made-up corrections (receipt, type, new address, new total, new purchase text)."""
    return spark.createDataFrame([(i, r, kind, datetime(2026, 6, 1), None, address, None, None, total and Decimal(total), text)
                                  for i, (r, kind, address, total, text) in enumerate(rows)], CHANGES_SCHEMA)


def test_facts_follow_corrections_and_a_rerun_replaces_them(spark, scratch_dir):
    bought = receipts(spark, [{"receipt_id": r, "store_address": "1 Elm St", "receipt_purchase_date": MAY.format(1)} for r in "aabc"])
    rows = lines(spark, [("a", "1", None, "Food|Milk|", 1.0, "2.00")] * 2 + [("b", "2", None, None, 1.0, None), ("c", "3", None, "x", 1.0, "1.00"),
                                                                           (None, "4", None, "x", 1.0, "1.00")])
    fixes = changes(spark, [("b", "update", None, None, "soon"), ("c", "delete", None, None, None)])
    for _ in range(2):
        stored = replace_line_facts(purchase_line_facts(bought, rows, fixes), scratch_dir)
        found = {r.receipt_id: (r.store_id, r.purchase_time, r.last_elm) for r in stored.collect()}
        assert stored.count() == 2
        assert found == {"a": ("1 Elm St", datetime(2026, 5, 1, 10), ""), "b": (None, None, None)}


def test_only_days_that_move_are_restated(spark):
    rows = [("a", 1, "5.00"), ("a", 1, "5.00"), ("b", 2, "1.00"), ("c", 3, "7.00"), ("d", 4, None)]
    bought = receipts(spark, [{"receipt_id": r, "store_number": "7", "receipt_total": total and Decimal(total),
                               "receipt_purchase_date": MAY.format(day)} for r, day, total in rows])
    fixes = changes(spark, [("c", "update", "1 Elm St", "7.00", MAY.format(3)), ("d", "delete", None, None, None)])
    found = {(r.store_id, r.purchase_date.day): tuple(r)[2:] for r in restated_store_days(bought, fixes).collect()}
    assert found == {("7", 1): (10, 5, -5, 2, 1), ("7", 3): (7, None, -7, 1, 0), ("1 Elm St", 3): (None, 7, 7, 0, 1),
                     ("7", 4): (None, None, 0, 1, 0)}


def test_market_shares_join_spellings_and_survive_months_without_spend(spark):
    rows = [("u", "Acme #1", "6.00", 5), ("v", " ACME", "2.00", 5), ("u", "Bolt", "-4.00", 5), (None, "#3", "9.00", 5),
            ("u", "Bolt", None, 6), (None, "Acme", "0.00", 6)]
    bought = receipts(spark, [{"user_id": u, "store_name": name, "receipt_total": total and Decimal(total),
                               "receipt_purchase_date": f"2026-{month:02}-05 10:00:00.000"} for u, name, total, month in rows])
    found = {(r.month.month, r.chain): tuple(r)[2:] for r in chain_market_share_by_month(bought).collect()}
    assert found == {(5, "acme"): (2, 8.0, 2.0, 2, 1.0), (5, "bolt"): (1, -4.0, -1.0, 1, 0.5),
                     (6, "bolt"): (1, None, None, 1, 1.0), (6, "acme"): (1, 0.0, None, 0, 0.0)}


def test_partner_spend_never_rests_on_few_consumers(spark):
    shops = ["Big"] * 3 + ["Small"] * 2 + [None]
    bought = receipts(spark, [{"receipt_id": f"{i}", "user_id": f"u{i}", "store_name": shops[i % 6],
                               "receipt_purchase_date": MAY.format(3)} for i in range(18)] +
                      [{"receipt_id": "again", "user_id": "u0", "store_name": "Big", "receipt_purchase_date": MAY.format(4)}])
    rows = lines(spark, [(r, "1", None, c, 1.0, "1.00") for r in [*map(str, range(18)), "again"] for c in ("Food|Milk", " ")])
    spend = consumer_department_spend(bought, rows)
    least = lambda n: {r.chain: (r.department, r.consumers, r.spend) for r in releasable_spend(spend, n).collect()}
    assert least(9) == {"big": ("food", 9, 10), None: ("food", 9, 9)}
    assert least(6) == {"big": ("food", 9, 10), "small": ("food", 6, 6)}  # three consumers without a chain stay out
    assert least(10) == {None: ("food", 18, 19)}
    assert least(19) == {}
    assert [tuple(r) for r in withheld_spend(spend, releasable_spend(spend, 6)).collect()] == [(date(2026, 5, 1), 3)]


def test_nowcast_scales_young_days_and_ignores_later_uploads(spark):
    def upload(receipt, bought, scanned, total="1.00", store="7"):
        return {"receipt_id": receipt, "store_number": store, "receipt_total": Decimal(total),
                "receipt_purchase_date": f"{bought} 10:00:00.000", "receipt_scanned_at": datetime.fromisoformat(scanned)}
    rows = [upload("a", "2026-03-01", "2026-03-01 12:00", store=None), upload("b", "2026-03-01", "2026-03-03 12:00"),
            upload("b", "2026-03-01", "2026-04-03 12:00"),  # the first upload of a receipt tells its delay
            upload("c", "2026-12-31", "2026-12-31 12:00", "3.00"), upload("d", "2026-12-29", "2026-12-30 12:00", "4.00"),
            upload("e", "2026-12-31", "2027-01-01 00:00", "9.00")]
    found = {r.purchase_date.day: tuple(r)[2:] for r in nowcast_store_days(receipts(spark, rows)).collect()}
    assert found == {31: (1, 3.0, 0.5, 6.0), 29: (1, 4.0, 1.0, 4.0)}
    assert [tuple(r)[2:] for r in nowcast_store_days(receipts(spark, rows[3:4])).collect()] == [(1, 3.0, None, None)]


def test_repurchase_gaps_round_half_days_up(spark):
    days = {"a": 1, "b": 1, "c": 3, "d": 8, "e": 9}
    bought = receipts(spark, [{"receipt_id": r, "user_id": "u", "receipt_purchase_date": MAY.format(day)} for r, day in days.items()])
    rows = [(r, "1", None, None, 1.0, None) for r in "abcd"] + [(r, "2", None, None, 1.0, None) for r in "abc"]
    assert [tuple(r) for r in repurchase_cycles(bought, lines(spark, rows)).collect()] == [
        ("u", "1", 3, date(2026, 5, 8), 3.5, date(2026, 5, 12))]


def test_profile_of_odd_values_and_empty_tables(spark):
    odd = spark.createDataFrame([("A-1", 0.0), ("b-2", -0.0), ("  ", float("nan")), ("é9", float("nan")), (None, None), ("b-2", 1.0)],
                                "word string, `a number` double")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_tables({"odd": odd, "none": odd.limit(0)}).collect()}
    assert found == {("odd", "word"): (6, 1, 4, 2, 1, 3, "a-9", 3), ("odd", "a number"): (6, 1, 3, 2, None, None, None, None),
                     ("none", "word"): (0, 0, 0, 0, 0, 0, None, 0), ("none", "a number"): (0, 0, 0, 0, None, None, None, None)}


def test_all_reports_from_csv_files_refuse_to_overwrite(spark, scratch_dir):
    paths = {"receipts": f"{scratch_dir}/heads.csv", "receipt_items": f"{scratch_dir}/lines.csv"}
    receipts_df(spark, EDGE_RECEIPTS).write.csv(paths["receipts"], header=True, sep=";")
    items_df(spark, EDGE_ITEMS).write.csv(paths["receipt_items"], header=True, sep=";")
    run = lambda: run_all_reports(spark, paths, f"{scratch_dir}/out", as_of=AS_OF, input_options={"sep": ";"})
    sheet = {r.report: (r.rows, r.total) for r in run().collect()}
    assert sheet["total_purchase_by_store"][0] == spark.read.json(f"{scratch_dir}/out/total_purchase_by_store").count() > 0
    assert sheet["category_popularity_by_store"][1] == 8  # lines of dated receipts with an address or phone
    assert sheet["device_by_year"][0] == spark.read.json(f"{scratch_dir}/out/device_by_year").count() > 0
    with pytest.raises(FileExistsError):
        run()
