"""Connected components of an undirected graph held as DataFrames.

Every round, each component hooks onto the smallest component next to it if
that is smaller than itself, and the chains of hooks are followed to their
ends by pointer jumping. The merged components are the nodes of the next,
much smaller graph. Only components without a smaller neighbour remain after
a round, so the number of rounds grows with the logarithm of the graph and
the result is exact for components of any size and shape. What each round
leaves is checkpointed to the shared checkpoint folder, which keeps plans
short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, shuffle_partitions


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    Persisting first lets the checkpoint write reuse the rows of the job
    that computes them instead of running the plan a second time.
    """
    df = df.persist()
    out = df.checkpoint()
    df.unpersist()
    return out


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; ``nodes`` (column
    ``node``) may add isolated nodes. Edges with a null end are left out.
    Returns ``node`` and ``component``. The rounds shuffle ``partitions``
    ways (default: the cluster's cores), since the graph holds one node per
    distinct identifier, not per row.
    """
    with shuffle_partitions(edges.sparkSession, partitions):
        return _label_components(edges, nodes)


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each parent by the end of its chain; ends are nodes without a row of their own."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
        parents = materialize(parents.join(above, "parent", "left")
                               .select("node", F.coalesce("_next", "parent").alias("parent"),
                                       F.col("_next").isNotNull().alias("_moved")))
        moved = not parents.where("_moved").isEmpty()
        parents = parents.select("node", "parent")
        if not moved:
            return parents


def _label_components(edges: DataFrame, nodes: DataFrame | None) -> DataFrame:
    checkpoint_root(edges.sparkSession)
    graph = materialize(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    labels = graph.select(F.explode(F.array("low", "high")).alias("node"))
    if nodes is not None:
        labels = labels.unionByName(nodes.select("node"))
    labels = labels.distinct().withColumn("component", F.col("node"))
    while not graph.isEmpty():
        parents = _follow(graph.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")))
        for column in ("low", "high"):
            step = parents.select(F.col("node").alias(column), F.col("parent").alias("_to"))
            graph = (graph.join(step, column, "left")
                     .withColumn(column, F.coalesce("_to", column)).drop("_to"))
        graph = materialize(
            graph.where("low <> high")
            .select(F.greatest("low", "high").alias("high"), F.least("low", "high").alias("low"))
            .distinct())
        step = parents.select(F.col("node").alias("component"), F.col("parent").alias("_to"))
        labels = materialize(labels.join(step, "component", "left")
                              .select("node", F.coalesce("_to", "component").alias("component")))
    return labels
