"""Find near-duplicate documents by a similarity join on five-word sequences.

Two texts are linked if the sets of their word sequences have a Jaccard
similarity of 0.8 or more. Documents with the same set form a class, and one
of each class joins. The join follows chosen paths: each run splits
the classes by a sampled element of their sets, so that similar ones tend to
stay together, splits large buckets again by another element, and compares
what shares a small bucket by short signatures. Enough runs are made to find
a linked pair with the wanted probability. Whatever may be connected is then
compared exactly, set by set.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.grouping import each_group
from tillroll.operators.components import connected_components
from tillroll.session import ship_to_workers, work_dir

#: Elements sampled from each set, one by each of so many random orders.
SAMPLES = 64
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all sequences of ``words`` words; a shorter text is one sequence."""
    found = np.fromiter(map(zlib.crc32, text.lower().encode().split()), np.uint64)
    if not len(found):
        return found
    width = min(words, len(found))
    mixed = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ found[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sampled_elements(elements: np.ndarray) -> np.ndarray:
    """The smallest element in each random order; two sets agree as often as their similarity."""
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(elements), 4096):
        least = np.minimum(least, (elements[at:at + 4096, None] * _MULTIPLIERS).min(axis=0))
    return (least >> np.uint64(20)).astype(np.int64)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(linked)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower


def agreeing(signatures: np.ndarray, share: float) -> np.ndarray:
    """Pairs of rows that agree in at least ``share`` of their columns."""
    step = max(1, 100_000 // len(signatures))  # rows compared at once
    same = [(signatures[at:at + step, None] == signatures).sum(axis=2)
            for at in range(0, len(signatures), step)]
    return np.concatenate(same) >= share * signatures.shape[1]


def jaccard(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Exact similarity of all pairs of sets, from products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[element] > 1  # other elements are in no intersection
    number = (np.cumsum(seen > 1) - 1)[element[shared]]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[shared][order]
    common = np.zeros((len(sets),) * 2, np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, columns):
        low, high = np.searchsorted(number, [at, at + columns])
        member = np.zeros((len(sets), columns), np.float32)
        member[owner[low:high], number[low:high] - at] = 1
        common += member @ member.T
    sizes = np.array([len(s) for s in sets], np.float32)
    found = common / np.maximum(sizes[:, None] + sizes - common, 1)
    np.fill_diagonal(found, 1)
    return found


def _in_cells(rows: DataFrame, key: str, size: Column, block: int) -> DataFrame:
    """Deal groups of any size to cells of at most about two blocks, so that every pair meets once.

    Adds ``cell`` and ``block``. A group of one block has one cell; a larger
    one has a cell for each two of its blocks and for each block alone.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.withColumn("_blocks", blocks).withColumn("block", own).withColumn("_other", other)
            .withColumn("cell", F.xxhash64(key, F.least("block", "_other"), F.greatest("block", "_other")))
            .withColumn("alone", F.col("block") == F.col("_other")).drop("_blocks", "_other"))


def _links(rows: pd.DataFrame, linked: np.ndarray) -> np.ndarray:
    """Links that count in a cell: all in a cell of one block, else those between its two blocks."""
    np.fill_diagonal(linked, False)
    if not rows.alone.all():
        side = rows.block.to_numpy()
        linked &= side[:, None] != side
    return linked


def link_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.995,
                 bucket: int = 1000, depth: int = 3) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``group_id`` and ``n_links``.

    Reads ``doc_id`` and ``text``. ``group_id`` is the smallest ``doc_id``
    that links lead to, ``n_links`` the number of other documents at
    ``threshold`` or more. Words are compared without case. A document
    without words, or with a null text, is alone. ``depth`` bounds how often
    a bucket of more than ``bucket`` classes is split again; the number of
    runs follows from it and ``recall``. Groups larger than that are compared
    block by block in separate tasks.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    folder = work_dir(spark, "similar")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch.text]
            least = np.array([sampled_elements(s) for s in sets]).reshape(-1, SAMPLES)
            yield pd.DataFrame({"doc_id": batch.doc_id, "elements": list(map(len, sets)),
                                "set_key": [xxh64_intdigest(s.tobytes()) >> 1 for s in sets],
                                "starts": list(least[:, :runs]),
                                "signature": [row.tobytes() for row in least.astype(np.uint8)]})

    signed = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        sign, "doc_id long, elements int, set_key long, starts array<long>, signature binary"), "signed")
    classes = stored(signed.where("elements > 0").groupBy("set_key", "elements").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"),
        F.first("starts").alias("starts"), F.first("signature").alias("signature")), "classes")

    paths = (classes.select("class_id", F.posexplode("starts").alias("run", "start"))
             .select("class_id", F.xxhash64("run", "start").alias("path")))
    signatures, leaves = classes.select("class_id", "signature"), []
    for level in range(depth):
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        met = stored(paths.join(sizes, "path").join(signatures, "class_id"), f"paths-{level}")
        large = F.col("size") > bucket if level < depth - 1 else F.lit(False)
        leaves.append(met.where(~large))
        column = F.pmod(F.xxhash64("path", F.lit(level)), F.lit(SAMPLES - runs)) + runs + 1
        paths = met.where(large).select("class_id", F.xxhash64(
            "path", F.expr("signature").substr(column.cast("int"), F.lit(1))).alias("path"))
        if level < depth - 1 and met.where(large).isEmpty():
            break
    leaves = leaves[0] if len(leaves) == 1 else leaves[0].unionByName(leaves[1]) if len(leaves) == 2 \
        else leaves[0].unionByName(leaves[1]).unionByName(leaves[2])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        signature = np.frombuffer(b"".join(rows.signature), np.uint8).reshape(len(rows), -1)
        first = lowest_reachable(_links(rows, agreeing(signature, threshold - 0.2)))
        ids = rows.class_id.to_numpy()
        return pd.DataFrame({"src": ids, "dst": ids[first]})[first != np.arange(len(rows))]

    maybe = _per_cell(_in_cells(leaves, "path", F.col("size"), bucket), meet, "src long, dst long")
    parts = connected_components(maybe.distinct())
    parts = parts.join(parts.groupBy("component").agg(F.count("*").alias("size")), "component")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        linked = _links(rows, jaccard([shingles(t, words) for t in rows.text]) >= np.float32(threshold) - 1e-6)
        ids = rows.class_id.to_numpy()
        return pd.DataFrame({"class_id": ids, "links": linked @ rows.copies.to_numpy(),
                             "first": ids[lowest_reachable(linked)]})

    texts = docs.select(F.col("doc_id").alias("class_id"), "text")
    compared = (parts.withColumnRenamed("node", "class_id")
                .join(classes.select("class_id", "copies"), "class_id").join(texts, "class_id"))
    links = stored(_per_cell(_in_cells(compared, "component", F.col("size"), bucket), compare,
                             "class_id long, links long, first long"), "links")
    groups = connected_components(links.select(F.col("class_id").alias("src"), F.col("first").alias("dst")))
    found = (classes.select("set_key", "elements", "class_id", "copies")
             .join(links.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
             .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left"))
    return (signed.select("doc_id", "set_key", "elements").join(found, ["set_key", "elements"], "left")
            .select("doc_id", F.coalesce("component", "class_id", "doc_id").alias("group_id"),
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links")))


def _per_cell(rows: DataFrame, apply: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(apply, each_group(batches, "cell"))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, schema)


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop all documents but the one that names its group; the columns of ``docs`` stay as they are.

    Rows without a ``doc_id`` stay.
    """
    return docs.join(groups.where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti")
