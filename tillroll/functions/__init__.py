"""Column expressions shared by every job."""

from tillroll.functions.columns import (
    PURCHASE_TIME_FORMAT,
    app_version,
    device_name,
    has_any,
    leaf_category,
    lookback_start,
    lookback_start_text,
    month_start,
    purchase_time,
    store_key,
    timestamp_literal,
)

__all__ = [
    "PURCHASE_TIME_FORMAT",
    "app_version",
    "device_name",
    "has_any",
    "leaf_category",
    "lookback_start",
    "lookback_start_text",
    "month_start",
    "purchase_time",
    "store_key",
    "timestamp_literal",
]
