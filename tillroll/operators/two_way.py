"""Split values of pairs into an effect of each side by least squares.

For values ``y`` of (group, item) pairs, find ``a`` for each group and ``b`` for
each item so that the sum of ``(y - a - b)²`` is smallest. For given groups
the best ``b`` is an average, which leaves one equation for each group. These are
solved by conjugate gradients: every step is one pass over the pairs, and only
four sums reach the driver, so neither groups nor items need to fit in one place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components, materialize
from tillroll.session import checkpoint_root, shuffle_partitions


def _sum_of_deviations(pairs: DataFrame, column: str, name: str) -> DataFrame:
    """For each group, the sum over its items of how far ``column`` is from the item's average."""
    off = F.col(column) - F.avg(column).over(Window.partitionBy("item"))
    return pairs.select("group", off.alias("_off")).groupBy("group").agg(F.sum("_off").alias(name))


def linked_groups(pairs: DataFrame) -> DataFrame:
    """``group`` and ``network``: the smallest group that it is linked to by common items, directly or not."""
    lowest = pairs.groupBy("item").agg(F.min("group").alias("dst"))
    edges = pairs.join(lowest, "item").select(F.col("group").alias("src"), "dst").distinct()
    return (connected_components(edges, pairs.select(F.col("group").alias("node")).distinct())
            .select(F.col("node").alias("group"), F.col("component").alias("network")))


def group_effects(pairs: DataFrame, tolerance: float = 1e-11, max_steps: int = 500) -> DataFrame:
    """``group``, ``network`` and ``effect`` for distinct pairs ``group``, ``item`` and their ``value``.

    Only groups linked by common items can be compared, so the effects average
    zero within each network. A group without common items gets zero. Stops
    once the equations hold to ``tolerance`` of what they started with.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    networks = linked_groups(pairs)
    with shuffle_partitions(spark):
        shared = materialize(pairs.withColumn("sellers", F.count(F.lit(1)).over(Window.partitionBy("item")))
                             .where("sellers > 1"))
        scale = shared.groupBy("group").agg(F.sum(1 - 1 / F.col("sellers")).alias("scale"))
        state = (_sum_of_deviations(shared, "value", "rest").join(scale, "group")
                 .select("group", "scale", F.lit(0.0).alias("effect"), "rest",
                         (F.col("rest") / F.col("scale")).alias("direction")))
        first = None
        for step in range(max_steps):
            pushed = _sum_of_deviations(shared.join(state.select("group", "direction"), "group"), "direction", "push")
            state = materialize(state.join(pushed, "group"))
            rest, push, along, both = state.agg(
                F.sum(F.col("rest") ** 2 / F.col("scale")), F.sum(F.col("push") ** 2 / F.col("scale")),
                F.sum(F.col("direction") * F.col("push")), F.sum(F.col("rest") * F.col("push") / F.col("scale"))).first()
            first = rest if first is None else first
            if not rest or rest <= tolerance ** 2 * first or along <= 0:
                break
            length = rest / along
            turn = max(rest - 2 * length * both + length ** 2 * push, 0.0) / rest
            state = (state.withColumn("effect", F.col("effect") + length * F.col("direction"))
                     .withColumn("rest", F.col("rest") - length * F.col("push"))
                     .withColumn("direction", F.col("rest") / F.col("scale") + turn * F.col("direction"))
                     .drop("push"))
        else:
            logging.getLogger(__name__).warning("group effects stopped after %d steps at %.1e of the start",
                                                max_steps, (rest / first) ** 0.5)
    found = networks.join(state.select("group", "effect"), "group", "left").fillna(0.0, ["effect"])
    return found.withColumn("effect", F.col("effect") - F.avg("effect").over(Window.partitionBy("network")))
