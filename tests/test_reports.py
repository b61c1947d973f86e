import datetime

from tests.fixtures import AS_OF, EDGE_ITEMS, EDGE_RECEIPTS, items_df, receipts_df
from tests.util import normalized, rows_of
from tillroll.plans import reports

D = datetime.date


def test_total_purchase_by_store_counts_each_name_slot(spark):
    got = reports.total_purchase_by_store(receipts_df(spark, EDGE_RECEIPTS), AS_OF)
    assert normalized(rows_of(got)) == normalized([
        ("1 Oak St", D(2021, 3, 1), 31.0), ("1 Oak St", D(2021, 3, 2), 8.0),
        ("2 Elm St", D(2021, 3, 3), -2.0), ("22", D(2021, 3, 1), 7.0),
        ("44", D(2021, 1, 1), None), ("555-0103", D(2020, 8, 1), 3.0)])


def test_total_purchase_by_store_deduped_ranks_keys(spark):
    got = reports.total_purchase_by_store(receipts_df(spark, EDGE_RECEIPTS), AS_OF,
                                          dedupe_stores=True)
    rows = dict(((r[0], r[1]), r[2]) for r in rows_of(got))
    assert rows[("1 Oak St", D(2021, 3, 1))] == 15.5
    assert rows[("1 Oak St", D(2021, 3, 2))] == 4.0


def test_category_popularity_ranks_with_gaps(spark):
    got = reports.category_popularity_by_store(receipts_df(spark, EDGE_RECEIPTS),
                                               items_df(spark, EDGE_ITEMS), AS_OF)
    assert normalized(rows_of(got)) == normalized([
        ("1 Oak St", "Chips", D(2021, 3, 1), 2, 1), ("1 Oak St", "Milk", D(2021, 3, 1), 2, 1),
        ("1 Oak St", "Soap", D(2021, 3, 1), 1, 3), ("1 Oak St", "", D(2021, 3, 2), 1, 1),
        ("44", "Soap", D(2021, 1, 1), 1, 1), ("555-0103", "Milk", D(2020, 8, 1), 1, 1)])


def test_category_popularity_is_sorted(spark):
    got = rows_of(reports.category_popularity_by_store(
        receipts_df(spark, EDGE_RECEIPTS), items_df(spark, EDGE_ITEMS), AS_OF))
    keys = [(r[0], r[2], r[4]) for r in got]
    assert keys == sorted(keys)


def test_category_popularity_keep_number_only_adds_number_stores(spark):
    got = reports.category_popularity_by_store(receipts_df(spark, EDGE_RECEIPTS),
                                               items_df(spark, EDGE_ITEMS), AS_OF,
                                               keep_number_only=True)
    assert ("22", "Chips", D(2021, 3, 1), 1, 1) in rows_of(got)
    assert len(rows_of(got)) == 7


def test_device_by_year(spark):
    got = rows_of(reports.device_by_year(receipts_df(spark, EDGE_RECEIPTS), AS_OF))
    assert got[0] == (2021, "iPhone", 2)
    assert normalized(got) == normalized([
        (2021, "iPhone", 2), (2021, "Pixel 4", 1), (2021, "7) power", 1), (2021, None, 1),
        (2020, "Mozilla/5.0 (Linux", 1)])


def test_device_by_year_is_sorted_by_count(spark):
    got = rows_of(reports.device_by_year(receipts_df(spark, EDGE_RECEIPTS), AS_OF))
    counts = [r[2] for r in got]
    assert counts == sorted(counts, reverse=True)


def _stores(values, extra=()):
    rows = [(f"x{i}", f"s{i + 1:02d}", f"s{i + 1:02d}", None, None, f"{v}.00",
             "2021-03-01 09:00:00.000", None) for i, v in enumerate(values)]
    return rows + list(extra)


def test_top_ten_tie_goes_to_smaller_key(spark):
    rows = _stores([120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10])
    got = reports.total_purchase_by_store(receipts_df(spark, rows), AS_OF)
    assert sorted(r[0] for r in rows_of(got)) == [f"s{i:02d}" for i in range(1, 11)]


def test_top_ten_slot_taken_twice_multiplies(spark):
    rows = _stores([120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10],
                   [("y1", "other name", "s01", None, None, "115.00", "2021-03-01 10:00:00.000", None)])
    got = dict((r[0], r[2]) for r in rows_of(reports.total_purchase_by_store(
        receipts_df(spark, rows), AS_OF)))
    assert sorted(got) == [f"s{i:02d}" for i in range(1, 10)]
    assert got["s01"] == 470.0


def test_top_stores_lists_pairs_in_rank_order(spark):
    got = rows_of(reports.top_stores(receipts_df(spark, EDGE_RECEIPTS), AS_OF))
    assert [r[0] for r in got] == list(range(1, 7))
    assert got[0][1:3] == ("1 Oak St", "Acme")


def test_empty_window_keeps_schema(spark):
    df = reports.total_purchase_by_store(receipts_df(spark, EDGE_RECEIPTS), "2040-01-01 00:00:00")
    assert rows_of(df) == []
    assert [f.name for f in df.schema.fields] == ["store_id", "receipt_purchase_date", "daily_total"]
