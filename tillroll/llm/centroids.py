"""Exact k-means over integer vectors, with most distances ruled out by pivots.

For a vector ``o``, a centroid ``c`` and pivots ``p`` and ``s``, Ptolemy's inequality gives
``|o c| >= | |o p| |c s| - |o s| |c p| | / |p s|``. The pivots never move, so the
distances of every vector to them are measured once and stored with it.
In each round a vector measures the centroid with the smallest lower bound and
then only those whose bound does not exceed what was found. Bounds are
lowered by more than their rounding error, and the distances themselves are whole
numbers, so every assignment is the true one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_to_workers
from tillroll.sources import stored_table

#: Scaled components stay below this, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
_SLACK = 16 * np.finfo(float).eps


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of whole numbers from ``centre``."""
    apart = vectors - centre
    return np.einsum("ij,ij->i", apart, apart)


def to_each(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each row from each of ``centres``."""
    return np.sqrt(np.stack([squared_distances(vectors, c) for c in centres], axis=1))


class PivotBounds:
    """Lower bounds for distances from ``centres``, from distances to ``pivots``."""

    def __init__(self, pivots: np.ndarray, centres: np.ndarray):
        self._centres = to_each(centres, pivots)
        between = to_each(pivots, pivots)
        self._pairs = [(a, b, between[a, b]) for a in range(len(pivots)) for b in range(a) if between[a, b] > 0]

    def squared(self, to_pivots: np.ndarray) -> np.ndarray:
        """Lower bound of the squared distance of each row from each centre."""
        bounds = np.zeros((len(to_pivots), len(self._centres)))
        for a, b, between in self._pairs:
            left = to_pivots[:, a, None] * self._centres[:, b]
            right = to_pivots[:, b, None] * self._centres[:, a]
            np.maximum(bounds, (np.abs(left - right) - _SLACK * (left + right)) / between, out=bounds)
        return bounds * bounds * (1 - _SLACK)


def assign(vectors: np.ndarray, centres: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, the smaller number on ties, and the squared distance from it."""
    chosen = bounds.argmin(axis=1)
    nearest = squared_distances(vectors, centres[chosen])
    first = chosen.copy()
    for number, centre in enumerate(centres):
        rows = np.flatnonzero((bounds[:, number] <= nearest) & (first != number))
        found = squared_distances(vectors[rows], centre)
        closer = (found < nearest[rows]) | ((found == nearest[rows]) & (number < chosen[rows]))
        chosen[rows[closer]], nearest[rows[closer]] = number, found[closer]
    return chosen, nearest


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component being ``floor(scale * x)``."""
    number = F.col("embedding").cast("array<double>")
    fits = lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False))  # false for null, NaN and infinity
    return (vectors.select("vec_id", number.alias("embedding"))
            .where((F.size("embedding") == size) & F.forall("embedding", fits))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")))


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``count`` centroids after ``rounds`` rounds of k-means.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Components
    become whole numbers, ``floor(scale * x)``. Vectors take no part if they are null,
    have another number of components than ``size``, or hold one that is
    null, not finite or ``LARGEST`` or more after scaling. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; each
    round moves a centroid to the floor of the mean of its vectors, and one
    without vectors stays. Ties go to the smaller number. Returns the vectors
    (``vec_id``, ``cluster``, ``distance``, squared) and the centroids, fewer
    than ``count`` if there are fewer vectors. Repeated rows count each time;
    an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    whole = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order, "vector").limit(count).toPandas().vector  # count rows at most
    if first.empty:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, size), np.int64)
    centres = pivots = np.stack(first).astype(np.int64)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.stack(batch.vector).astype(np.int64)
                yield pd.DataFrame({"vec_id": batch.vec_id, "vector": [v.tobytes() for v in own.astype("<i4")],
                                    "to_pivots": [d.tobytes() for d in to_each(own, pivots)]})

    stored = stored_table(whole.mapInPandas(measure, "vec_id long, vector binary, to_pivots binary"), "vectors")

    def assigned(batches: Iterator[pd.DataFrame], centres: np.ndarray):
        bounds = PivotBounds(pivots, centres)
        for batch in batches:
            if len(batch):
                own = np.frombuffer(b"".join(batch.vector), "<i4").reshape(-1, size).astype(np.int64)
                near = np.frombuffer(b"".join(batch.to_pivots)).reshape(-1, len(pivots))
                yield batch.vec_id, own, *assign(own, centres, bounds.squared(near))

    def sums(centres: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Sums by centroid and component; the component after the last counts vectors."""
            totals = np.zeros((len(centres), size + 1), np.int64)
            for _, own, chosen, _ in assigned(batches, centres):
                for number in range(len(centres)):
                    members = own[chosen == number]
                    totals[number, :size] += members.sum(axis=0)
                    totals[number, size] += len(members)
            cluster, component = totals.nonzero()
            yield pd.DataFrame({"cluster": cluster, "component": component, "total": totals[cluster, component]})
        return add

    for _ in range(rounds):
        found = (stored.mapInPandas(sums(centres), "cluster int, component int, total long")
                 .groupBy("cluster", "component").agg(F.sum("total").alias("total")).toPandas())
        totals = np.zeros((len(centres), size + 1), np.int64)
        totals[found.cluster, found.component] = found.total
        members = totals[:, size:]
        moved = np.where(members > 0, totals[:, :size] // np.maximum(members, 1), centres)
        if (moved == centres).all():  # later rounds would change nothing
            break
        centres = moved

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, chosen, nearest in assigned(batches, centres):
            yield pd.DataFrame({"vec_id": ids, "cluster": chosen, "distance": nearest})

    return stored.mapInPandas(place, "vec_id long, cluster int, distance long"), centres
