"""Turn a raw table of documents into packed training sequences.

``STAGES`` lists the stages in order. Each takes a session, the documents
that the stage before kept and the folder of the stored tables, and returns
documents with the same columns; the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import lines, packing, quality, rules, similar
from tillroll.llm.queries import table
from tillroll.llm.tokens import tokenizer_path
from tillroll.session import work_dir

#: A remainder of a document under so many words is too short to stand alone.
TORN_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the stored labels, scores as bad."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality.keep_good(docs, model)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the writing counts or read unlike well-rated ones."""
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    return rules.keep_well_written(docs, rules.fit_trigram_ratios(docs, trusted))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated runs of lines, and drop documents that were little else.

    A document goes if nothing remains of its text, or under ``TORN_WORDS``
    words that make up less than a fifth of it: the rest stands in earlier documents.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    cut = lines.remove_repeated_lines(docs.withColumn("_words", words)).withColumn("_left", words)
    torn = (F.col("_left") < TORN_WORDS) & (5 * F.col("_left") < F.col("_words"))
    return cut.where(~torn).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return similar.keep_one_of_each(docs, similar.link_similar(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each reading what the one before has written."""
    folder = work_dir(spark, "pipeline")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
