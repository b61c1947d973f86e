import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    app_version,
    device_name,
    leaf_category,
    lookback_start,
    purchase_time,
    store_key,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_purchase_time_is_strict(spark):
    texts = ["2026-03-01 09:05:03.123", "2026-03-01 09:05:03.12", "2026-03-01 09:05:03",
             "2026-03-01 09:05:03.123456", "2026-03-01T09:05:03.123Z", "03/01/2026 09:05",
             "", "unknown", "0000-00-00 00:00:00.000", "2026-02-30 10:00:00.000", None,
             " 2026-03-01 09:05:03.123", "2026-03-01 09:05:03.123 ", "2026-03-01 09:05:03.123\n",
             "+2026-03-01 09:05:03.123", "\u0662\u0660\u0662\u0666-03-01 09:05:03.123"]
    got = _one(spark, purchase_time(F.col("v")), texts)
    assert got[0] == datetime.datetime(2026, 3, 1, 9, 5, 3, 123000)
    assert got[1:] == [None] * (len(texts) - 1)


@pytest.mark.parametrize("agent,device", [
    ("Fetch/2.1 (iPhone; iOS 14.4)", "iPhone"),
    ("Fetch/2.1 (moto g(7) power; Android 10)", "7) power"),
    ("Mozilla/5.0 (Linux; Android 12)", "Mozilla/5.0 (Linux"),
    ("Fetch/2.8.1 (iPad)", "iPad)"),
    ("fetch/2.1 (iPhone; iOS 16.2)", "fetch/2.1 (iPhone"),
    ("okhttp/4.9.3", "okhttp/4.9.3"),
    ("Fetch/3.0 no parenthesis; here", "Fetch/3.0 no parenthesis"),
    ("Fetch/2.1 (a\nb; c)", "a\nb"),
    (None, None),
])
def test_device_name(spark, agent, device):
    assert _one(spark, device_name(F.col("v")), [agent]) == [device]


@pytest.mark.parametrize("agent,version", [
    ("Fetch/2.14.1 (Pixel 7; Android 13.2; Scale/3.00)", "2.14.1"),
    ("Fetch/3.0.2", "3.0.2"),
    ("fetch/2.8.1 (iPhone; iOS 16.2)", "other"),
    ("Mozilla/5.0 (Linux)", "other"),
    (" Fetch/2.1 (iPhone)", "other"),
    (None, "unknown"),
])
def test_app_version(spark, agent, version):
    assert _one(spark, app_version(F.col("v")), [agent]) == [version]


def test_leaf_category(spark):
    got = _one(spark, leaf_category(F.col("v")),
               ["Dairy|Cheese|Cheddar", "Soap", "Food|", "", "A | B", None, "Milk "])
    assert got == ["Cheddar", "Soap", "", "", " B", None, "Milk "]


def test_store_key_prefers_address_then_number_then_phone(spark):
    df = spark.createDataFrame(
        [("1 Oak St", "11", "555"), (None, "0042", "555"), (None, None, "555"), (None, None, None)],
        "store_address string, store_number string, store_phone string")
    assert [r[0] for r in df.select(store_key()).collect()] == ["1 Oak St", "0042", "555", None]


def test_store_key_mixes_numeric_number_with_text(spark):
    df = spark.createDataFrame([("2 Elm St", 7, None), (None, 7, None)],
                               "store_address string, store_number int, store_phone string")
    assert [r[0] for r in df.select(store_key(number="store_number")).collect()] == ["2 Elm St", "7"]


@pytest.mark.parametrize("as_of,months,start", [
    ("2027-01-01 00:00:00", 12, datetime.datetime(2026, 1, 1)),
    ("2021-03-31 10:30:00", 1, datetime.datetime(2021, 2, 28, 10, 30)),
    ("2021-03-31 10:30:00", -1, datetime.datetime(2021, 4, 30, 10, 30)),
    ("2024-03-31 00:00:00", 1, datetime.datetime(2024, 2, 29)),
])
def test_lookback_start_keeps_time_and_clamps(spark, as_of, months, start):
    assert spark.range(1).select(lookback_start(as_of, months)).first()[0] == start


def test_text_prefilter_start_equals_spark_window_start(spark):
    # Random cut-off instants and month counts, including month ends and leap days.
    import calendar
    import random

    from tillroll.functions import lookback_start_text

    rng = random.Random(7)
    cases = []
    for _ in range(400):
        at = datetime.datetime(2000, 1, 1) + datetime.timedelta(
            days=rng.randrange(0, 12000), seconds=rng.randrange(0, 86400),
            milliseconds=rng.randrange(0, 1000))
        if rng.random() < 0.3:
            last = calendar.monthrange(at.year, at.month)[1]
            at = at.replace(day=last - rng.randrange(0, 3))
        cases.append((at.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], rng.randrange(-24, 121)))
    df = spark.createDataFrame(cases, "as_of string, months int")
    got = df.select(
        "as_of", "months",
        F.date_format(F.col("as_of").cast("timestamp") - F.make_ym_interval(F.lit(0), F.col("months")),
                      "yyyy-MM-dd HH:mm:ss.SSS").alias("start")).collect()
    for row in got:
        assert lookback_start_text(row.as_of, row.months) == row.start, (row.as_of, row.months)


def test_report_as_of_now(spark):
    from tests.conftest import tables_dir
    from tillroll.plans import reports
    from tillroll.plans.base import Tables

    out = reports.total_purchase_by_store(Tables(spark, tables_dir("sf0.001")).receipts(),
                                          as_of=None)
    start = datetime.date.today().replace(year=datetime.date.today().year - 1)
    assert all(r.receipt_purchase_date >= start - datetime.timedelta(days=1) for r in out.collect())
