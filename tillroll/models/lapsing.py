"""Predict which active consumers will stop uploading receipts.

A logistic regression sees how often and how recently a consumer uploaded. It
learns from the last period whose outcome is already known: habits up to one
``horizon`` before ``until``, and whether an upload followed before ``until``. The same
habits taken at ``until`` then give the chance of lapsing in the period after it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import timestamp_literal
from tillroll.plans.base import Tables
from tillroll.session import work_dir

HORIZON_DAYS = 90
#: A consumer is active if they uploaded within so many days.
ACTIVE_DAYS = 365
_HABITS = ["uploads", "uploads_year", "uploads_quarter", "quiet", "age"]


def _shift(time: str, days: int) -> str:
    return str(datetime.fromisoformat(time) + timedelta(days))


def distinct_uploads(receipts: DataFrame) -> DataFrame:
    """``user_id``, ``receipt_id`` and upload time ``at``, repeated rows once."""
    return (receipts.where(F.col("user_id").isNotNull())
            .select("user_id", "receipt_id", F.col("receipt_scanned_at").alias("at")).distinct())


def upload_habits(uploads: DataFrame, until: str, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """One row per consumer active before ``until``: ``receipts`` in all, and habits on a logarithmic scale.

    A receipt uploaded again counts once, at its first upload; activity is judged by the last.
    """
    end = timestamp_literal(until)
    receipts = (uploads.where(F.col("at") < end).groupBy("user_id", "receipt_id")
                .agg(F.min("at").alias("first"), F.max("at").alias("last")))

    def days_before(time: str) -> F.Column:
        return (F.unix_micros(end) - F.unix_micros(time)) / 86_400e6

    def since(days: int) -> F.Column:
        return F.count(F.when(days_before("first") <= days, 1))

    habits = receipts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("receipts"), since(ACTIVE_DAYS).alias("uploads_year"),
        since(HORIZON_DAYS).alias("uploads_quarter"), F.min(days_before("last")).alias("quiet"),
        F.max(days_before("first")).alias("age"))
    return (habits.where(F.col("quiet") <= active_days).withColumn("uploads", F.col("receipts"))
            .select("user_id", "receipts", *[F.log1p(name).alias(name) for name in _HABITS]))


def with_outcome(habits: DataFrame, uploads: DataFrame, start: str, days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``lapsed``: 1.0 for consumers without an upload in the ``days`` from ``start`` on, else 0.0."""
    back = (uploads.where((F.col("at") >= timestamp_literal(start)) & (F.col("at") < timestamp_literal(_shift(start, days))))
            .select("user_id").distinct().withColumn("_back", F.lit(0.0)))
    return habits.join(back, "user_id", "left").select(*habits.columns, F.coalesce("_back", F.lit(1.0)).alias("lapsed"))


def fit_lapse_model(known: DataFrame) -> PipelineModel:
    """Fit the regression to habits with a known ``lapsed``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=_HABITS, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="lapsed", regParam=1e-3, maxIter=50)]).fit(known)


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: of all pairs of a lapsed and another consumer, the share in which the lapsed one scores higher.

    ``model`` is that share by ``lapse_probability``, ``by_receipts`` by calling consumers with
    fewer receipts likelier to lapse. Ties count half. Also the mean of both outcome and prediction.
    """
    spark = scored.sparkSession
    scored = scored.withColumn("few", -F.col("receipts").cast("double"))
    shares = [BinaryClassificationEvaluator(rawPredictionCol=by, labelCol="lapsed", numBins=0).evaluate(scored)
              for by in ("lapse_probability", "few")]
    means = scored.agg(F.avg("lapse_probability"), F.avg("lapsed")).first()
    return spark.createDataFrame([(*shares, *means)],
                                 "model double, by_receipts double, mean_probability double, lapsed_share double")


def predict_lapsing_consumers(spark: SparkSession, receipts: DataFrame, folder: str,
                              until: str = "2026-10-01 00:00:00", active_since: str = "2025-10-01 00:00:00") -> DataFrame:
    """``user_id`` and ``lapse_probability`` for the ``HORIZON_DAYS`` after ``until``.

    Covers consumers with an upload from ``active_since`` until ``until``. Uploads from
    ``until`` on only serve to measure. Writes the ``model``, the ``consumers`` with their
    probability and the ``quality`` below ``folder``. Where all consumers of the learning
    period did the same, or there were none, everyone gets the share that lapsed then (0.5 without any).
    """
    distinct_uploads(receipts).write.parquet(f"{folder}/uploads")
    uploads = spark.read.parquet(f"{folder}/uploads")
    active_days = (datetime.fromisoformat(until) - datetime.fromisoformat(active_since)).days
    before = _shift(until, -HORIZON_DAYS)
    known = with_outcome(upload_habits(uploads, before, active_days), uploads, before)
    known.write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    lapsed = known.agg(F.avg("lapsed")).first()[0]
    consumers = with_outcome(upload_habits(uploads, until, active_days), uploads, until)
    if lapsed in (None, 0.0, 1.0):
        scored = consumers.withColumn("lapse_probability", F.lit(0.5 if lapsed is None else lapsed))
    else:
        model = fit_lapse_model(known)
        model.save(f"{folder}/model")
        scored = model.transform(consumers).withColumn("lapse_probability", vector_to_array("probability")[1])
    scored.select("user_id", "lapse_probability", "receipts", "lapsed").write.parquet(f"{folder}/consumers")
    scored = spark.read.parquet(f"{folder}/consumers")
    if not scored.isEmpty():
        ranking_quality(scored).write.parquet(f"{folder}/quality")
    return scored.select("user_id", "lapse_probability")


def predict_lapsing_consumers_job(spark, tables_dir: str) -> DataFrame:
    """The chance that each active consumer uploads nothing in the last quarter of 2026."""
    return predict_lapsing_consumers(spark, Tables(spark, tables_dir).receipts(), work_dir(spark, "lapsing"))
