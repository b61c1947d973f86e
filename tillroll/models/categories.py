"""Predict the leaf category of receipt lines from their description.

About one line in twenty arrives without a category. A multinomial naive
Bayes model over character trigrams of the whole description (robust to
the characters that receipt scanning drops) learns the leaf from labelled
lines and fills it in for the rest. Training is one distributed
aggregation over the labelled lines; prediction is a map over the lines.

A fixed tenth of the labelled lines, chosen by a hash of the line key and
not by content, is held out from training to measure accuracy.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import leaf_category
from tillroll.plans.base import Tables
from tillroll.session import checkpoint_root, work_dir

HELD_OUT_BUCKETS = 10
# Hashed trigram buckets. The naive Bayes model keeps a dense matrix of
# classes x buckets that every executor receives, so the space is kept small;
# 2^14 buckets lose no accuracy against 2^15 on receipt descriptions.
TRIGRAM_FEATURES = 1 << 14


def _held_out() -> F.Column:
    key = F.xxhash64("rewards_receipt_id", "item_index")
    return F.pmod(key, F.lit(HELD_OUT_BUCKETS)) == 0


def description_trigrams(description: str = "description") -> F.Column:
    """Character trigrams of the lower-cased, space-padded description (all of it)."""
    padded = F.concat(F.lit("  "), F.lower(F.col(description)), F.lit("  "))
    # Bound to a name by the outer transform; otherwise the text would be padded again for every trigram.
    return F.flatten(F.transform(F.array(padded), lambda text: F.transform(
        F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, 3))))


def labelled_lines(items: DataFrame) -> DataFrame:
    """Lines with a description and a non-empty trimmed leaf, marked held out or not."""
    leaf = F.trim(leaf_category("category"))
    return (items.where(F.col("description").isNotNull() & F.col("category").isNotNull())
            .select("rewards_receipt_id", "item_index", "description", leaf.alias("leaf"))
            .where(F.col("leaf") != "")
            .withColumn("label_text", F.lower("leaf"))
            .withColumn("held_out", _held_out()))


def leaf_spellings(labelled: DataFrame) -> DataFrame:
    """The commonest spelling of every case-folded leaf, used to name predictions."""
    counts = labelled.groupBy("label_text", "leaf").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("label_text").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("leaf"))).alias("_b"))
    return best.select("label_text", F.col("_b.leaf").alias("predicted_leaf"))


def train_leaf_model(labelled: DataFrame, smoothing: float = 0.1) -> PipelineModel:
    """Fit trigram TF-IDF and naive Bayes on the lines not held out.

    The hashed trigrams are stored, as both the weights and the classifier read them.
    """
    spark = labelled.sparkSession
    hashing = HashingTF(inputCol="trigrams", outputCol="tf", numFeatures=TRIGRAM_FEATURES)
    folder = work_dir(spark, "leaf-trigrams")
    train = labelled.where(~F.col("held_out")).withColumn("trigrams", description_trigrams())
    hashing.transform(train).select("label_text", "tf").write.parquet(folder)
    indexer, weights, classifier = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ]).fit(spark.read.parquet(folder)).stages
    return PipelineModel([indexer, hashing, weights, classifier])


def predict_leaves(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``predicted_text`` (a case-folded training leaf) to lines with a description."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(lines.withColumn("trigrams", description_trigrams())
                             .withColumn("label_text", F.lit(labels[0])))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels)
    return to_text.transform(scored)


def predict_item_category(items: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Predicted leaves for unlabelled and held-out lines, and held-out accuracy.

    Returns one row per line without a category (and with a description)
    and per held-out labelled line, repeats kept, with ``predicted_leaf``
    one of the training leaves. The model is saved to ``model_path``, a
    new folder, when given.
    """
    labelled = labelled_lines(items).checkpoint()
    model = train_leaf_model(labelled)
    if model_path:
        model.save(model_path)
    targets = (items.where(F.col("category").isNull() & F.col("description").isNotNull())
               .select("rewards_receipt_id", "item_index", "description",
                       F.lit(None).cast("string").alias("label_text_true"),
                       F.lit(False).alias("held_out")))
    held = (labelled.where("held_out")
            .select("rewards_receipt_id", "item_index", "description",
                    F.col("label_text").alias("label_text_true"), "held_out"))
    scored = predict_leaves(model, targets.unionByName(held))
    spellings = leaf_spellings(labelled.where(~F.col("held_out"))).withColumnRenamed(
        "label_text", "predicted_text")
    named = scored.drop("label_text").join(spellings, "predicted_text", "left")
    out = named.select("rewards_receipt_id", "item_index", "description", "predicted_leaf",
                       "held_out", "label_text_true").checkpoint()
    accuracy = (out.where("held_out")
                .agg(F.avg((F.lower("predicted_leaf") == F.col("label_text_true")).cast("double")))
                .first()[0])
    return out.drop("label_text_true"), float(accuracy or 0.0)


def write_accuracy(spark, accuracy: float, path: str) -> None:
    """Record the held-out accuracy as a one-row JSON table beside the model."""
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").coalesce(1).write.json(path)


def predict_item_category_job(spark, tables_dir: str) -> DataFrame:
    """Fill in leaf categories for lines without one; prints held-out accuracy."""
    checkpoint_root(spark)
    model_dir = work_dir(spark, "leaf_model")
    predictions, accuracy = predict_item_category(Tables(spark, tables_dir).items(),
                                                  os.path.join(model_dir, "model"))
    write_accuracy(spark, accuracy, os.path.join(model_dir, "metrics"))
    logging.getLogger(__name__).info("held-out accuracy %.3f", accuracy)
    return predictions
