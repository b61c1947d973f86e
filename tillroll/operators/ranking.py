"""Ranking and top-k helpers.

Ranking windows always run on aggregated rows (one per group and item), so
a busy store holds at most one row per category per partition key rather
than all of its raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add a competition rank (1, 1, 3) within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def dense_top_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                        k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per partition, numbered 1..k without gaps."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` by ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own best
    ``k`` rows, so at most ``k`` rows per task cross the network and the
    result has a proven size bound of ``k`` rows.
    """
    return df.orderBy(*order).limit(k)
