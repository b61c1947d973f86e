"""Forecast daily spend of large stores.

For each store with purchases on enough days, a small linear model is fitted to its daily totals (days without receipts count as zero):
a level, a linear trend and a weekday profile, by least squares. The model
then projects the next ``horizon`` days. Daily totals are aggregated by
Spark first, so each store's fit sees at most one row per day (a bounded
group), and the fits run in parallel, one store per pandas call.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import timestamp_literal
from tillroll.plans.base import DEFAULT_AS_OF, Tables, with_keys
from tillroll.session import ship_to_workers

#: Days before so long a pause without purchases say nothing about a store's present trade;
#: most of them come from mistyped purchase years.
LONGEST_PAUSE_DAYS = 365

FORECAST_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("history_days", T.IntegerType()),
])


def _design(days: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    onehot = np.zeros((len(days), 6))
    for w in range(1, 7):
        onehot[:, w - 1] = (weekdays == w).astype(float)
    return np.column_stack([np.ones(len(days)), days, onehot])


def fit_and_project(history: pd.DataFrame, start: datetime.date, horizon: int) -> pd.DataFrame:
    """Fit level + trend + weekday profile to one store's daily totals and project."""
    store = history["store_id"].iloc[0]
    days = pd.to_datetime(history["purchase_date"]).sort_values()
    first = days[days.diff().dt.days.fillna(np.inf) > LONGEST_PAUSE_DAYS].iloc[-1]
    calendar = pd.date_range(first, start - datetime.timedelta(days=1), freq="D")
    totals = (history.assign(purchase_date=pd.to_datetime(history["purchase_date"]))
              .set_index("purchase_date")["daily_total"].astype(float))
    y = totals.reindex(calendar, fill_value=0.0).fillna(0.0).to_numpy()
    t = np.arange(len(calendar), dtype=float)
    x = _design(t, calendar.weekday.to_numpy())
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    future = pd.date_range(start, periods=horizon, freq="D")
    tf = np.arange(len(calendar), len(calendar) + horizon, dtype=float)
    pred = np.maximum(_design(tf, future.weekday.to_numpy()) @ coef, 0.0)
    return pd.DataFrame({"store_id": store, "forecast_date": future.date, "forecast": pred,
                         "history_days": len(totals)})


def forecast_store_daily_revenue(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                                 horizon: int = 28, min_days: int = 90) -> DataFrame:
    """Daily spend forecasts for the next ``horizon`` days.

    Covers every store with purchases on at least ``min_days`` days before
    ``as_of``; ``history_days`` is their number. The fit starts after the last
    pause of more than ``LONGEST_PAUSE_DAYS`` days.
    """
    daily = (with_keys(receipts)
             .where(F.col("store_id").isNotNull() & (F.col("purchase_time") < timestamp_literal(as_of)))
             .groupBy("store_id", F.to_date("purchase_time").alias("purchase_date"))
             .agg(F.sum("receipt_total").cast("double").alias("daily_total")))
    large = daily.groupBy("store_id").count().where(F.col("count") >= min_days).select("store_id")
    start = (datetime.datetime.fromisoformat(as_of) if as_of
             else datetime.datetime.now(datetime.timezone.utc)).date()
    return (daily.join(large, "store_id").groupBy("store_id")
            .applyInPandas(lambda pdf: fit_and_project(pdf, start, horizon), FORECAST_SCHEMA))


def forecast_store_daily_revenue_job(spark, tables_dir: str) -> DataFrame:
    """28-day daily spend forecasts for every large store."""
    ship_to_workers(spark)
    return forecast_store_daily_revenue(Tables(spark, tables_dir).receipts())
