"""Profile the columns of a delivery: gaps, repeated values and text layouts."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.base import Tables

_LETTERS = string.ascii_letters


def _values(table: str, rows: DataFrame) -> DataFrame:
    """One row per value of ``rows``, as text, with the names of its table and column."""
    def as_text(name: str, kind: str):
        value = F.col(f"`{name}`")
        return (value + F.lit(0.0) if kind in ("double", "float") else value).cast("string").alias(name)  # -0.0 is 0.0
    return (rows.select([as_text(*column) for column in rows.dtypes])
            .unpivot([], [f"`{name}`" for name in rows.columns], "column_name", "value")
            .withColumn("table_name", F.lit(table)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column of ``tables``, also for empty ones.

    Equal values are counted first, combined before the shuffle, then the
    layouts of the distinct values, then the layouts of each column. In
    a layout every digit is ``9`` and every letter from A to Z ``a``. Columns that hold no text
    have NULL for blanks and layouts.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(table, name, kind == "string") for table, rows in tables.items()
                                     for name, kind in rows.dtypes], "table_name string, column_name string, is_text boolean")
    key = ["table_name", "column_name"]
    value, n = F.col("value"), F.col("n")
    counts = (reduce(DataFrame.unionByName, [_values(*table) for table in tables.items()])
              .groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n")))
    layout = F.translate("value", string.digits + _LETTERS, "9" * 10 + "a" * len(_LETTERS))
    layouts = (counts.join(F.broadcast(columns), key)
               .groupBy(*key, F.when(F.col("is_text"), layout).alias("layout"))
               .agg(F.sum("n").alias("n"), F.sum(F.when(value.isNull(), n)).alias("nulls"),
                    F.count("value").alias("distinct_values"), F.max(F.when(value.isNotNull(), n)).alias("top_rows"),
                    F.sum(F.when(F.trim("value") == "", n)).alias("blanks")))
    found = layouts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum("nulls").alias("nulls"), F.sum("distinct_values").alias("distinct_values"),
        F.max("top_rows").alias("top_rows"), F.sum("blanks").alias("blanks"), F.count("layout").alias("layouts"),
        F.min(F.when(F.col("layout").isNotNull(), F.struct((-n).alias("n"), "layout"))).alias("top"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    of_text = lambda column: F.when(F.col("is_text"), column)
    return columns.join(found, key, "left").select(
        *key, *[number(name).alias(name) for name in ("rows", "nulls", "distinct_values", "top_rows")],
        of_text(number("blanks")).alias("blanks"), of_text(number("layouts")).alias("layouts"),
        F.col("top.layout").alias("top_layout"),
        of_text(F.coalesce(-F.col("top.n"), F.lit(0))).alias("top_layout_rows"))


def profile_raw_tables_job(spark, tables_dir: str) -> DataFrame:
    """Profile of every column of receipts, lines and corrections."""
    t = Tables(spark, tables_dir)
    return profile_tables({"receipts": t.receipts(), "receipt_items": t.items(), "receipt_changes": t.changes()})
