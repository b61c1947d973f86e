"""Readers for the raw receipt tables and writers for reports."""

from tillroll.sources.sinks import stored_table, write_report
from tillroll.sources.tables import (
    CHANGES_SCHEMA,
    ITEMS_SCHEMA,
    RECEIPTS_SCHEMA,
    read_changes,
    read_items,
    read_receipts,
    read_table,
    table_path,
)

__all__ = [
    "CHANGES_SCHEMA",
    "ITEMS_SCHEMA",
    "RECEIPTS_SCHEMA",
    "read_changes",
    "read_items",
    "read_receipts",
    "read_table",
    "stored_table",
    "table_path",
    "write_report",
]
