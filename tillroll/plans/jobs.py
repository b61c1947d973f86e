"""The report job: load the raw tables, run one named report, write it.

``run_report`` is the batch entry point that a scheduler or ``spark-submit``
calls. It writes the report to a folder named after the report inside
``output_dir`` and refuses to overwrite an existing folder.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.plans.base import DEFAULT_AS_OF, DEFAULT_MONTHS, Tables
from tillroll.session import work_dir
from tillroll.sources import fs, write_report
from tillroll.sources.tables import CSV_NULL

#: Sort columns of each report, and whether they ascend.
REPORT_ORDER = {
    "total_purchase_by_store": (["store_id", "receipt_purchase_date"], True),
    "category_popularity_by_store": (["store_id", "purchase_date", "rank"], True),
    "device_by_year": (["count"], False),
}


def build_report(tables: Tables, report: str, as_of: str | None = None,
                 num_months: int = DEFAULT_MONTHS, dedupe_stores: bool = False,
                 keep_number_only: bool = False) -> DataFrame:
    """The lazy DataFrame of one named report.

    Only the report that needs receipt lines opens them.
    """
    if report == "total_purchase_by_store":
        return reports.total_purchase_by_store(tables.receipts(), as_of, num_months,
                                               dedupe_stores=dedupe_stores)
    if report == "category_popularity_by_store":
        return reports.category_popularity_by_store(tables.receipts(), tables.items(), as_of,
                                                    num_months,
                                                    keep_number_only=keep_number_only)
    if report == "device_by_year":
        return reports.device_by_year(tables.receipts(), as_of, num_months)
    raise ValueError(f"unknown report {report!r}; expected one of {', '.join(REPORT_ORDER)}")


def run_report(spark: SparkSession, tables_dir: str, output_dir: str,
               report: str = "total_purchase_by_store", output_format: str = "json",
               num_months: int = DEFAULT_MONTHS, as_of: str | None = None,
               input_format: str = "parquet", dedupe_stores: bool = False,
               keep_number_only: bool = False, input_paths: dict[str, str] | None = None,
               input_options: dict[str, str] | None = None) -> str:
    """Run one report over the last ``num_months`` months before ``as_of`` (default: now) and write it.

    The tables ``receipts`` and ``receipt_items`` lie in ``tables_dir``, or
    where ``input_paths`` says by their names; ``input_options`` go to Spark's reader.
    The output folder is ``output_dir/<report>``; ``json`` writes JSON
    Lines, ``csv`` header-less CSV and any other format Parquet. Returns
    the folder written.
    """
    tables = Tables(spark, tables_dir, input_format, input_paths, input_options)
    df = build_report(tables, report, as_of, num_months, dedupe_stores, keep_number_only)
    return write_report(df, os.path.join(output_dir, report), output_format)


def run_all_reports(spark: SparkSession, input_paths: dict[str, str], output_dir: str,
                    output_format: str = "json", num_months: int = DEFAULT_MONTHS, as_of: str | None = None,
                    input_format: str = "csv", input_options: dict[str, str] | None = None) -> DataFrame:
    """Write all reports from the files of ``receipts`` and ``receipt_items`` and return a control sheet.

    The files are parsed once, into typed tables in the shared work folder, from which every
    report reads only its columns. All reports cover the months before the same
    ``as_of`` (default: now), each in its own folder below ``output_dir``; an existing folder
    is an error. The control sheet counts what was written: ``report``,
    ``rows`` and ``total``, the sum of the report's amounts or counts.
    """
    as_of = as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    for report in REPORT_ORDER:
        if fs.exists(spark, os.path.join(output_dir, report)):
            raise FileExistsError(os.path.join(output_dir, report))
    raw, typed = Tables(spark, "", input_format, input_paths, input_options), work_dir(spark, "typed")
    raw.receipts().write.parquet(f"{typed}/receipts")
    raw.items().write.parquet(f"{typed}/receipt_items")
    sheets = []
    for report in REPORT_ORDER:
        out = run_report(spark, typed, output_dir, report, output_format, num_months, as_of)
        schema = build_report(Tables(spark, typed), report, as_of, num_months).schema
        amount = "daily_total" if "daily_total" in schema.names else "count"
        sheets.append(read_report(spark, out, schema, output_format).agg(
            F.lit(report).alias("report"), F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("double").alias("total")))
    return reduce(DataFrame.unionByName, sheets)


def read_report(spark: SparkSession, path: str, schema, output_format: str = "json") -> DataFrame:
    """Read a written report folder back with the report's schema.

    CSV folders have no header and JSON omits NULL fields, so the schema is
    always given; an unused null marker keeps empty strings apart from NULL
    in CSV.
    """
    if output_format == "json":
        return spark.read.schema(schema).json(path)
    if output_format == "csv":
        return (spark.read.schema(schema).option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").option("nullValue", CSV_NULL).csv(path))
    return spark.read.parquet(path)


def run_report_job(spark: SparkSession, tables_dir: str,
                   report: str = "total_purchase_by_store",
                   output_format: str = "json", as_of: str | None = DEFAULT_AS_OF,
                   **options: bool) -> DataFrame:
    """Write a report to a fresh folder and return the written rows in the report's order.

    ``options`` are the corrections that ``build_report`` offers.
    """
    out = run_report(spark, tables_dir, work_dir(spark, "reports"), report, output_format,
                     as_of=as_of, **options)
    schema = build_report(Tables(spark, tables_dir), report, as_of, **options).schema
    columns, ascending = REPORT_ORDER[report]
    return read_report(spark, out, schema, output_format).orderBy(*columns, ascending=ascending)


def total_purchase_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend at the ten highest-grossing (store key, name) pairs, as written."""
    return run_report_job(spark, tables_dir, "total_purchase_by_store")


def total_purchase_by_store_deduped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend at the ten highest-grossing store keys, ranked by key alone, as written."""
    return run_report_job(spark, tables_dir, "total_purchase_by_store", dedupe_stores=True)


def category_popularity_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf categories ranked per store and day (address or phone required), as written."""
    return run_report_job(spark, tables_dir, "category_popularity_by_store")


def category_popularity_keep_number_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ranking that also keeps receipts identified by store number only, as written."""
    return run_report_job(spark, tables_dir, "category_popularity_by_store", keep_number_only=True)


def device_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer devices per purchase year over the window, as written."""
    return run_report_job(spark, tables_dir, "device_by_year")


def sink_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily spend report written as JSON Lines and read back."""
    return run_report_job(spark, tables_dir, output_format="json")


def sink_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily spend report written as header-less CSV and read back."""
    return run_report_job(spark, tables_dir, output_format="csv")


def sink_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily spend report written as Parquet and read back."""
    return run_report_job(spark, tables_dir, output_format="parquet")
