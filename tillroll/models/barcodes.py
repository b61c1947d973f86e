"""Identify the product on receipt lines printed without a barcode.

Lines that carry both a barcode and a description teach which product a
description stands for. A description seen before is looked up as it is. Any other
is compared without case, spaces, signs and the offers printed after `` ; ``, and
may lack one character of a known description, or have one that the known one lacks.

Such neighbours are found by an equality join: every text is listed under its
own hash and under the hash of each text that dropping one character leaves. Texts
are first reduced to distinct ones, so a product on a large share of all lines is
one row in these joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.base import Tables
from tillroll.session import ship_to_workers, work_dir

#: Shorter texts (letters and digits) have too many neighbours to tell products apart.
MIN_TEXT = 4
#: Lines from this index on are coupons.
FIRST_COUPON = 1000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def text_hashes(text: str) -> np.ndarray:
    """Hash of ``text``, then the distinct hashes of what is left when any one character is dropped.

    The hash is a polynomial in the characters, so each follows from sums before and after the gap.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    dropped = np.unique(sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE)
    return np.concatenate([sums[-1:], dropped]).view(np.int64)


def product_text(description: str = "description") -> Column:
    """Letters and digits of a description in lower case, without offers printed after `` ; ``."""
    return F.regexp_replace(F.lower(F.substring_index(description, " ; ", 1)), r"[^\p{L}\p{N}]", "")


def held_out() -> Column:
    """Lines kept for measuring: those of receipts whose id ends in 0 or 1."""
    return F.coalesce(F.substring("rewards_receipt_id", -1, 1).isin("0", "1"), F.lit(False))


def usual_barcode(counts: DataFrame, key: str) -> DataFrame:
    """The most frequent barcode of each ``key``, its ``lines`` and the ``total`` of all barcodes."""
    summed = counts.groupBy(key, "barcode").agg(F.sum("lines").alias("lines"))
    return (summed.groupBy(key).agg(F.max(F.struct("lines", "barcode")).alias("_best"), F.sum("lines").alias("total"),
                                    F.count(F.lit(1)).alias("barcodes"))
            .select(key, "_best.barcode", "_best.lines", "total", "barcodes"))


def _listed(texts: DataFrame) -> DataFrame:
    """Each row once for every hash of its ``text``; ``whole`` marks the hash of the text itself."""
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(text_hashes)

    listed = F.pandas_udf(hashes, "array<long>")
    return texts.select("*", F.posexplode(listed("text")).alias("_at", "hash")).withColumn(
        "whole", F.col("_at") == 0).drop("_at")


def match_descriptions(wanted: DataFrame, counts: DataFrame, certainty: float = 0.8) -> DataFrame:
    """Find the product of each distinct ``description``: ``description`` and ``matched_barcode``.

    ``counts`` holds learned ``lines`` by ``description`` and ``barcode``. A
    product is named only if it has at least ``certainty`` of the learned lines
    that fit; other descriptions are left out.
    """
    ship_to_workers(wanted.sparkSession)
    sure = F.col("lines") >= certainty * F.col("total")
    seen = usual_barcode(counts, "description")
    exact = wanted.join(seen, "description").where(sure).select("description", F.col("barcode").alias("matched_barcode"))

    long_enough = F.length("text") >= MIN_TEXT
    known = usual_barcode(counts.withColumn("text", product_text()).where(long_enough), "text").drop("barcodes")
    unseen = wanted.join(seen, "description", "left_anti").withColumn("text", product_text()).where(long_enough)
    mine = _listed(unseen.select("text").distinct()).withColumnRenamed("whole", "_whole")
    theirs = _listed(known).withColumnRenamed("text", "known_text")
    near = (mine.join(theirs, "hash").where(F.col("whole") | F.col("_whole"))
            .where(F.levenshtein("text", "known_text", 1) >= 0)
            .select("text", "known_text", "barcode", "lines", "total").distinct())
    votes = near.groupBy("text", "barcode").agg(F.sum("lines").alias("lines"), F.sum("total").alias("all"))
    best = (votes.groupBy("text").agg(F.max(F.struct("lines", "barcode")).alias("_best"), F.sum("all").alias("total"))
            .select("text", F.col("_best.barcode").alias("matched_barcode"), F.col("_best.lines").alias("lines"), "total"))
    return exact.unionByName(unseen.join(best.where(sure), "text").select("description", "matched_barcode"))


def match_quality(matched: DataFrame, counts: DataFrame) -> DataFrame:
    """One row of shares over held-out lines, which carry their true ``barcode``.

    ``right_if_matched``: of lines given a match. ``found_if_seen``: of lines whose
    description was learned with their barcode only. ``found_if_misread``: of lines
    whose barcode was learned, but not with this description.
    """
    seen = usual_barcode(counts, "description").select("description", F.col("barcode").alias("_seen"), "barcodes")
    learned = counts.select("barcode").distinct().withColumn("_learned", F.lit(True))
    lines = (matched.where(F.col("barcode").isNotNull()).groupBy("description", "barcode", "matched_barcode")
             .agg(F.count(F.lit(1)).alias("lines")).join(seen, "description", "left").join(learned, "barcode", "left"))
    right = F.coalesce(F.col("matched_barcode") == F.col("barcode"), F.lit(False))

    def share(among: Column) -> Column:
        return F.try_divide(F.sum(F.when(among & right, F.col("lines")).otherwise(0)), F.sum(F.when(among, F.col("lines"))))

    return lines.agg(share(F.col("matched_barcode").isNotNull()).alias("right_if_matched"),
                     share((F.col("_seen") == F.col("barcode")) & (F.col("barcodes") == 1)).alias("found_if_seen"),
                     share(F.col("_learned") & F.col("_seen").isNull()).alias("found_if_misread"))


def fill_missing_barcodes(spark: SparkSession, items: DataFrame, folder: str) -> DataFrame:
    """Match lines without a barcode, and held-out lines with one, to learned products.

    Writes the learned ``counts``, the ``lines`` with their match and its ``quality``
    below ``folder`` and returns the lines. Coupons and lines without a description have no row.
    """
    described = items.where(F.col("description").isNotNull())
    (described.where(F.col("barcode").isNotNull() & ~held_out()).groupBy("description", "barcode")
     .agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    lines = (described.where(F.when(F.col("barcode").isNull(), F.col("item_index") < FIRST_COUPON).otherwise(held_out()))
             .select("rewards_receipt_id", "item_index", "description", "barcode"))
    found = match_descriptions(lines.select("description").distinct(), counts)
    lines.join(found, "description", "left").select(*lines.columns, "matched_barcode").write.parquet(f"{folder}/lines")
    matched = spark.read.parquet(f"{folder}/lines")
    match_quality(matched, counts).write.parquet(f"{folder}/quality")
    return matched


def fill_missing_barcodes_job(spark, tables_dir: str) -> DataFrame:
    """The product of every line without a barcode, as far as its description tells."""
    return fill_missing_barcodes(spark, Tables(spark, tables_dir).items(), work_dir(spark, "barcodes"))
