"""Cluster stores by the mix of leaf categories on their receipt lines.

Each store becomes a vector of leaf shares (lines of a leaf divided by all
its categorised lines) and k-means groups stores with similar vectors:
grocers, pharmacies, liquor stores and so on. Lines are first counted per
(store, leaf), so a store with a large share of all lines contributes one
row per leaf, never a row per line.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import leaf_category
from tillroll.plans.base import Tables, with_keys
from tillroll.session import checkpoint_root


def store_leaf_counts(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Joined line counts per (store key, leaf) over all receipts with a store key."""
    heads = (with_keys(receipts).where(F.col("store_id").isNotNull())
             .groupBy("receipt_id", "store_id").agg(F.count(F.lit(1)).alias("copies")))
    lines = (items.where(F.col("rewards_receipt_id").isNotNull() & F.col("category").isNotNull())
             .groupBy(F.col("rewards_receipt_id").alias("receipt_id"),
                      leaf_category("category").alias("leaf"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (heads.join(lines, "receipt_id")
            .groupBy("store_id", "leaf").agg(F.sum(F.col("n") * F.col("copies")).alias("lines")))


def store_mix_vectors(counts: DataFrame) -> DataFrame:
    """Leaf-share vectors of all stores with categorised lines, one dimension for each leaf.

    The shares are the mean of the leaves' one-hot vectors, weighted by lines.
    """
    named = counts.withColumn("_name", F.concat(F.lit("leaf "), "leaf"))  # a leaf may be empty text
    indexed = StringIndexer(inputCol="_name", outputCol="idx").fit(named).transform(named)
    encoder = OneHotEncoder(inputCol="idx", outputCol="one_hot", dropLast=False).fit(indexed)
    return encoder.transform(indexed).groupBy("store_id").agg(
        F.sum("lines").alias("store_lines"),
        Summarizer.mean(F.col("one_hot"), F.col("lines").cast("double")).alias("features"))


def cluster_stores_by_category_mix(receipts: DataFrame, items: DataFrame, k: int = 8,
                                   seed: int = 7) -> DataFrame:
    """Assign every store with categorised lines to one of ``k`` category-mix clusters."""
    vectors = store_mix_vectors(store_leaf_counts(receipts, items).checkpoint()).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("store_id", F.col("store_lines").alias("lines"),
                                           F.col("cluster").cast("int").alias("cluster"))


def cluster_stores_by_category_mix_job(spark, tables_dir: str) -> DataFrame:
    """Category-mix clusters of stores."""
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    return cluster_stores_by_category_mix(t.receipts(), t.items())
