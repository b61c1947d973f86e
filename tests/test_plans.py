"""Physical plans of the reports keep their scale properties."""

from tests.conftest import tables_dir
from tillroll.plans import products, reports
from tillroll.plans.base import Tables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tables(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    return t.receipts(), t.items()


def test_daily_spend_uses_top_k_and_small_broadcast(spark):
    r, _ = _tables(spark)
    plan = _plan(reports.total_purchase_by_store(r))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan
    assert "receipt_items" not in plan


def test_reports_run_without_python(spark):
    r, i = _tables(spark)
    for df in (reports.total_purchase_by_store(r), reports.category_popularity_by_store(r, i),
               reports.device_by_year(r)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_filter_reaches_the_scan(spark):
    r, i = _tables(spark)
    for df in (reports.total_purchase_by_store(r), reports.category_popularity_by_store(r, i),
               reports.device_by_year(r)):
        assert "GreaterThanOrEqual(receipt_purchase_date" in _plan(df)


def test_device_report_reads_only_receipts(spark):
    r, _ = _tables(spark)
    plan = _plan(reports.device_by_year(r))
    assert "receipt_items" not in plan


def test_top_products_limit_rows_before_shuffle(spark):
    r, i = _tables(spark)
    plan = _plan(products.product_popularity_by_month(r, i))
    assert "WindowGroupLimit" in plan
