"""Nearest neighbours by cosine with an early-abandoning scan of inverted lists.

Vectors are scaled to length one, turned by one random rotation and dealt to
the list of their nearest centre. Each query visits the lists of its nearest
centres. There the rotated vectors are read in blocks of columns: after a
rotation, the distance over the first columns estimates the whole distance
with known error, so a candidate whose partial distance is significantly
beyond the worst neighbour found so far is abandoned. Survivors are measured
exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.sampling import sample_keys
from tillroll.session import ship_to_workers


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with a query; equal rows get equal results to the last bit."""
    return ((vectors * query).sum(axis=1)
            / np.sqrt((vectors * vectors).sum(axis=1)) / np.sqrt((query * query).sum()))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def random_rotation(size: int, seed: int = 0) -> np.ndarray:
    turned, scale = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return turned * np.sign(np.diag(scale))


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of unit vectors by spherical k-means."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:count]].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        sizes = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)
    return centres


class ColumnBlocks:
    """Vectors stored as blocks of columns, for squared distances over one block at a time."""

    def __init__(self, vectors: np.ndarray, width: int):
        self.rows, self.size = vectors.shape
        self.ends = [*range(width, self.size, width), self.size]
        self._blocks = [np.ascontiguousarray(vectors[:, start:start + width])
                        for start in range(0, self.size, width)]
        self._squares = [(b * b).sum(axis=1) for b in self._blocks]

    def distances(self, i: int, query: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Squared distances over block ``i`` between the chosen rows and a query."""
        block = self._blocks[i]
        part = query[self.ends[i] - block.shape[1]:self.ends[i]]
        return self._squares[i][rows] + part @ part - 2 * (block[rows] @ part)


def scan(vectors: ColumnBlocks, query: np.ndarray, k: int, looseness: float) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to a rotated query.

    After ``d`` of ``D`` columns a row goes if its partial squared distance exceeds
    ``(1 + looseness / sqrt(d))**2 * d / D`` times the ``k``-th smallest
    whole one among the rows that the first block ranks best.
    """
    rows = np.arange(vectors.rows)
    if len(rows) <= k:
        return rows
    partial = vectors.distances(0, query)
    best = np.argpartition(partial, min(len(rows) - 1, 8 * k))[:8 * k]
    whole = sum(vectors.distances(i, query, best) for i in range(len(vectors.ends)))
    bound = np.partition(whole, k - 1)[k - 1] + 1e-9
    for i, done in enumerate(vectors.ends[:-1], start=1):
        near = partial <= bound * min(1.0, done / vectors.size * (1 + looseness / np.sqrt(done)) ** 2)
        rows, partial = rows[near], partial[near]
        partial = partial + vectors.distances(i, query, rows)
    return rows[partial <= bound]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, lists: int = 16,
                       probes: int = 12, list_rows: int = 20_000, list_queries: int = 20_000, max_sample: int = 20_000,
                       block: int = 16, looseness: float = 2.1) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by cosine in double precision.

    ``vectors`` has a unique ``vec_id`` and an ``embedding`` of one length;
    rows where that is null, zero or holds a null or non-finite component
    take no part, and other columns are ignored. Centres are fitted on a
    sample of about ``max_sample`` rows; every row is indexed. Each query
    visits ``probes`` of the ``lists``; a list is scanned in parts of about
    ``list_rows`` rows for about ``list_queries`` queries at a time, so neither many
    copies of one vector nor many queries meet in a single task.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first, equal scores by ``vec_id``; fewer rows where fewer exist, none for
    an empty table.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    number = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    valid = (vectors.select("vec_id", number.alias("embedding"), is_query.alias("is_query"))
             .where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad)
                    & F.exists("embedding", lambda x: x != 0)))
    sample = sample_keys(valid.select("vec_id", "embedding"), "vec_id", max_sample).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = unit_rows(np.stack(sample.sort_values("vec_id").embedding.to_numpy()))
    centres = fit_centres(sample, lists)
    rotation, probes = random_rotation(sample.shape[1]), min(probes, len(centres))
    size = valid.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    parts = max(1, -(-size.rows // (len(centres) * list_rows)) * 2)
    blocks = max(1, -(-size.queries * probes // (len(centres) * list_queries)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for every block of queries of its own list, and for a query one for every part of the lists it visits."""
        for batch in batches:
            if batch.empty:
                continue
            near = np.argsort(-(unit_rows(np.stack(batch.embedding)) @ centres.T), axis=1, kind="stable")
            part = near[:, 0] * parts + batch.vec_id % parts
            for block_number in range(blocks):
                yield pd.DataFrame({"vec_id": batch.vec_id, "embedding": batch.embedding,
                                    "list": part * blocks + block_number, "asks": False})
            asking = batch[batch.is_query.to_numpy(bool)]
            visits = near[batch.is_query.to_numpy(bool), :probes]
            own_block = pd.util.hash_array(asking.vec_id.to_numpy()) % np.uint64(blocks)  # ids may share a divisor
            for probe in range(visits.shape[1]):
                for part in range(parts):
                    yield pd.DataFrame({"vec_id": asking.vec_id, "embedding": asking.embedding,
                                        "list": (visits[:, probe] * parts + part) * blocks + own_block.astype(int),
                                        "asks": True})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        rows, asking = group[~group.asks].sort_values("vec_id"), group[group.asks]
        found = []
        if len(rows) and len(asking):
            ids, own = rows.vec_id.to_numpy(), np.stack(rows.embedding)
            rotated = ColumnBlocks(unit_rows(own) @ rotation, block)
            for query_id, query in zip(asking.vec_id, asking.embedding):
                turned = query / np.sqrt((query * query).sum()) @ rotation
                near = scan(rotated, turned, k + 1, looseness)  # the query may be among them
                near = near[ids[near] != query_id]
                score = cosines(own[near], query)
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best],
                                           "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    placed = valid.mapInPandas(place, "vec_id long, embedding array<double>, list long, asks boolean")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (placed.groupBy("list").applyInPandas(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
