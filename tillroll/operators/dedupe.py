"""Pick one row per key without sorting whole groups.

``max`` over a struct compares the struct field by field, text by code
point and NULL below any value. It is an ordinary aggregate, so Spark
combines it map-side before the shuffle: a key holding a third of all rows
still reaches the reducer as one partial row per map task, where a window
function would have to sort that whole group in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_struct(df: DataFrame, first: Sequence[Column] = (), name: str = "_pick") -> Column:
    """Struct of the ordering columns ``first`` followed by every column of ``df`` in table order."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(first)]
    fields += [F.col(f"`{c}`") for c in df.columns]
    return F.struct(*fields).alias(name)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` and then by the whole row.

    ``order`` holds columns compared first, largest wins (negate a column to
    let its smallest value win). Remaining ties go to the greatest whole row
    compared column by column in table order, NULL smallest, so the choice
    never depends on partitioning. Exact repeats collapse into one row.
    """
    picked = df.groupBy(*keys).agg(F.max(row_struct(df, order)).alias("_pick"))
    return picked.select(*[F.col(f"_pick.`{c}`").alias(c) for c in df.columns])
