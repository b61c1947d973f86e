"""The corpus operations applied to whole stored tables.

Each function takes a session and a folder with the tables ``documents``,
``labels``, ``pages`` and ``embeddings``. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    centroids,
    infilling,
    lines,
    neighbours,
    packing,
    personal,
    pieces,
    quality,
    rules,
    similar,
    token_files,
    toxicity,
)
from tillroll.llm.sampling import fold
from tillroll.llm.tokens import tokenizer_path
from tillroll.session import work_dir
from tillroll.sources import stored_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the fold that ``held_out`` marks.

    The share of toxic rows among the labels of the other folds is the class prior.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    known = table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    toxic = known.where("toxic = 1")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity(docs.where(~held_out), toxic, prior)
    return toxicity.score_toxicity(docs, model).withColumn("held_out", held_out)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every token of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"),
                                  tokenizer_path("byte_bpe_50k.json"), end_id=1)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with later copies of repeated runs of lines removed from their texts."""
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt without the fold that ``held_out`` marks."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).withColumn("held_out", held_out)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to token files and read every document's ids back from them."""
    folder = work_dir(spark, "token-files")
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), folder,
                                          tokenizer_path("word_bpe_49k.json"), end_id=2)
    return (token_files.read_token_files(files)
            .select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of near-duplicates of every document."""
    return similar.link_similar(table(spark, tables_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writing counts and verdict of every document, with well-rated documents as trusted text."""
    docs = table(spark, tables_dir, "documents")
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    return rules.apply_quality_rules(docs, rules.fit_trigram_ratios(docs, trusted))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text decoded from them."""
    return pieces.encode_pieces(table(spark, tables_dir, "documents"),
                                tokenizer_path("piece_bpe_32k.model"), ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"),
                                         F.col("vec_id") % 50 == 0)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document, reordered for infilling, and of the text restored from that."""
    done = infilling.reorder_for_infilling(table(spark, tables_dir, "documents"))
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what needs no telling word, and all spans."""
    kinds = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind))

    found = personal.find_personal_data(table(spark, tables_dir, "documents")).withColumn(
        "base", F.filter("spans", lambda s: s["certain"] & s["kind"].isin(*kinds)))
    counts = [number(kind).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, its squared distance from the centroid, and their sums."""
    found, centres = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    found = stored_table(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = (sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
            .crossJoin(found.agg(F.sum("distance").alias("inertia"))))  # one row for each cluster
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
