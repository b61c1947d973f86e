"""The report steps compose into the reports, and the sorted steps are sorted."""

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.util import normalized, rows_of
from tillroll.plans import reports, steps
from tillroll.plans.base import Tables


def _tables(spark, name="sf0.01"):
    t = Tables(spark, tables_dir(name))
    return t.receipts(), t.items()


def test_category_counts_sum_to_categorized_joined_lines(spark):
    r, i = _tables(spark)
    joined = steps.join_receipt_items(r, i).where(F.col("last_elm").isNotNull()).count()
    total = steps.category_daily_counts(r, i).agg(F.sum("count")).first()[0]
    assert joined == total


def test_device_counts_sum_to_distinct_events(spark):
    r, _ = _tables(spark)
    events = steps.distinct_device_events(r).count()
    assert steps.device_year_counts(r).agg(F.sum("count")).first()[0] == events


def test_ranked_steps_equal_the_report(spark):
    r, i = _tables(spark)
    report = rows_of(reports.category_popularity_by_store(r, i))
    assert normalized(rows_of(steps.rank_categories(r, i))) == normalized(report)
    sorted_rows = rows_of(steps.sort_category_ranks(r, i))
    assert normalized(sorted_rows) == normalized(report)
    # Leaves tied on (store, day, rank) may come in either order.
    keys = [(row[0], row[2], row[4]) for row in sorted_rows]
    assert keys == sorted(keys) == [(row[0], row[2], row[4]) for row in report]


def test_sorted_device_counts_descend(spark):
    r, _ = _tables(spark)
    counts = [row["count"] for row in steps.sort_device_counts(r).collect()]
    assert counts == sorted(counts, reverse=True)


def test_top_store_join_rebuilds_daily_totals(spark):
    r, _ = _tables(spark)
    rebuilt = (steps.join_top_stores(r)
               .groupBy("store_id", F.to_date("purchase_time").alias("receipt_purchase_date"))
               .agg(F.sum("receipt_total").cast("double").alias("daily_total")))
    assert normalized(rows_of(rebuilt)) == normalized(rows_of(reports.total_purchase_by_store(r)))


def test_filters_partition_receipts(spark):
    r, _ = _tables(spark, "odd")
    any_id = steps.filter_any_store_id(r).count()
    addr_phone = steps.filter_address_or_phone(r).count()
    number_only = r.where(F.col("store_number").isNotNull() & F.col("store_address").isNull()
                          & F.col("store_phone").isNull()).count()
    assert any_id == addr_phone + number_only


def test_repartitioning_input_changes_nothing(spark):
    r, i = _tables(spark)
    base = normalized(rows_of(reports.category_popularity_by_store(r, i)))
    shuffled = normalized(rows_of(reports.category_popularity_by_store(
        r.repartition(7), i.repartition(13, "category"))))
    assert base == shuffled


def test_purchase_day_year_and_window_of_single_receipts(spark):
    texts = ["2024-02-29 23:59:59.999", "2026-01-01 00:00:00.000", "2025-12-31 23:59:59.999", "2026-13-01 00:00:00.000", None]
    r = spark.createDataFrame([(str(i), None, None, None, t) for i, t in enumerate(texts)],
                              "receipt_id string, store_address string, store_number string, store_phone string, "
                              "receipt_purchase_date string")
    days = {x.receipt_id: str(x.purchase_day) for x in steps.purchase_day(r).collect()}
    assert days == {"0": "2024-02-29", "1": "2026-01-01", "2": "2025-12-31", "3": "None", "4": "None"}
    years = {x.receipt_id: x.year for x in steps.purchase_year(r).collect()}
    assert years == {"0": 2024, "1": 2026, "2": 2025, "3": None, "4": None}
    inside = {x.receipt_id: x.in_window for x in steps.lookback_months(r, "2027-01-01 00:00:00", 12).collect()}
    assert inside == {"0": False, "1": True, "2": False, "3": False, "4": False}


def test_category_parts_and_leaf_of_single_lines(spark):
    paths = ["Food|Snacks|Chips", "Soap", "Food|", "", None, " Food | Milk "]
    i = spark.createDataFrame([(n, p) for n, p in enumerate(paths)], "item_index int, category string")
    parts = {x.item_index: x.category_parts for x in steps.split_category_path(i).collect()}
    assert parts == {0: ["Food", "Snacks", "Chips"], 1: ["Soap"], 2: ["Food", ""], 3: [""], 4: None, 5: [" Food ", " Milk "]}
    leaves = {x.item_index: x.last_elm for x in steps.filter_categorized_items(i).collect()}
    assert leaves == {0: "Chips", 1: "Soap", 2: "", 3: "", 5: " Milk "}
