"""Shared steps of the receipt reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    lookback_start,
    lookback_start_text,
    purchase_time,
    store_key,
)
from tillroll.sources import read_changes, read_items, read_receipts, table_path

# Reporting date of the report jobs when none is given: the close of 2026,
# the last full year covered by the receipt tables. Pass as_of=None to
# report as of the current time instead, as run_report does by default.
DEFAULT_AS_OF = "2027-01-01 00:00:00"
DEFAULT_MONTHS = 12


class Tables:
    """The raw tables below one folder, opened lazily with declared schemas.

    ``paths`` gives the file or folder of tables that lie elsewhere, by table
    name; ``options`` go to Spark's reader.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 paths: dict[str, str] | None = None, options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.paths = paths or {}
        self.options = options or {}

    def _open(self, read: Callable[..., DataFrame], name: str) -> DataFrame:
        path = self.paths.get(name) or table_path(self.spark, self.root, name)
        return read(self.spark, path, self.fmt, **self.options)

    def receipts(self) -> DataFrame:
        return self._open(read_receipts, "receipts")

    def items(self) -> DataFrame:
        return self._open(read_items, "receipt_items")

    def changes(self) -> DataFrame:
        return self._open(read_changes, "receipt_changes")


def with_keys(receipts: DataFrame) -> DataFrame:
    """Add ``purchase_time`` (strictly parsed) and ``store_id`` to raw receipts."""
    return receipts.select("*", purchase_time().alias("purchase_time"),
                           store_key().alias("store_id"))


def cutoff(as_of: str | None = DEFAULT_AS_OF, num_months: int = DEFAULT_MONTHS) -> Column:
    """Start of the last ``num_months`` calendar months before ``as_of``."""
    return lookback_start(as_of, num_months)


def in_window(as_of: str | None = DEFAULT_AS_OF, num_months: int = DEFAULT_MONTHS,
              inclusive: bool = True) -> Column:
    """Purchase time at (or, when not ``inclusive``, after) the window start; no upper bound.

    The raw purchase text is also compared with the start as text, a
    condition every row in the window meets, so the scan can skip Parquet row
    groups that end before the window. Without ``as_of`` the current time is
    read once, when the query is built.
    """
    as_of = as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    start = cutoff(as_of, num_months)
    exact = (F.col("purchase_time") >= start) if inclusive else (F.col("purchase_time") > start)
    return (F.col("receipt_purchase_date") >= F.lit(lookback_start_text(as_of, num_months))) & exact


def dated_stores(receipts: DataFrame) -> DataFrame:
    """Receipts with a store key and a readable purchase time, all time."""
    return (with_keys(receipts)
            .where(F.col("store_id").isNotNull() & F.col("purchase_time").isNotNull()))


def eligible_since(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                   num_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Receipts with a store key bought at or after the window start (no upper bound)."""
    return (with_keys(receipts)
            .where(F.col("store_id").isNotNull() & in_window(as_of, num_months)))


def money(c: str | Column) -> Column:
    """Sum of a decimal money column as double; NULL when every value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double")
