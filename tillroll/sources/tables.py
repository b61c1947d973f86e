"""Typed readers for the three raw tables.

Each reader declares its schema instead of inferring it, selects columns by
name (extra or reordered columns are ignored, names match case-insensitively)
and casts with ``try_cast`` so dirty text becomes NULL rather than failing
the job. Parquet, ORC, JSON and CSV folders or files are accepted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import use_utc
from tillroll.sources import fs

RECEIPTS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_address", T.StringType()),
    T.StructField("store_city", T.StringType()),
    T.StructField("store_state", T.StringType()),
    T.StructField("store_number", T.StringType()),
    T.StructField("store_phone", T.StringType()),
    T.StructField("receipt_total", T.DecimalType(18, 2)),
    T.StructField("receipt_purchase_date", T.StringType()),
    T.StructField("receipt_scanned_at", T.TimestampType()),
    T.StructField("consumer_user_agent", T.StringType()),
])

ITEMS_SCHEMA = T.StructType([
    T.StructField("rewards_receipt_id", T.StringType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("final_price", T.DecimalType(18, 2)),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("receipt_id", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_address", T.StringType()),
    T.StructField("store_number", T.StringType()),
    T.StructField("store_phone", T.StringType()),
    T.StructField("receipt_total", T.DecimalType(18, 2)),
    T.StructField("receipt_purchase_date", T.StringType()),
])


#: Marks NULL where CSV text is read. No field holds it, so that ``""`` stays an empty string.
CSV_NULL = "\u0000"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` below ``root``: ``name.parquet`` when present, else ``name``."""
    file_path = os.path.join(root, f"{name}.parquet")
    return file_path if fs.exists(spark, file_path) else os.path.join(root, name)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read one raw table with a declared schema, by column name.

    Columnar files carry their types. CSV is read as text with a header (an
    explicit CSV schema would bind by position) and then cast by name; an
    empty field is NULL and ``""`` an empty string. ``options`` are those of
    Spark's reader, such as ``escape`` or ``multiLine``.
    """
    use_utc(spark)
    reader = spark.read
    if fmt == "csv":
        reader = reader.options(header="true", inferSchema="false", nullValue=CSV_NULL)
    return _conform(reader.options(**options).format(fmt).load(path), schema)


def read_receipts(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Receipt headers: one row per upload, typed as ``RECEIPTS_SCHEMA``."""
    return read_table(spark, path, RECEIPTS_SCHEMA, fmt, **options)


def read_items(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Receipt lines, typed as ``ITEMS_SCHEMA``."""
    return read_table(spark, path, ITEMS_SCHEMA, fmt, **options)


def read_changes(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Correction feed, typed as ``CHANGES_SCHEMA``."""
    return read_table(spark, path, CHANGES_SCHEMA, fmt, **options)
