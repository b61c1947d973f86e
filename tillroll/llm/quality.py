"""Score the quality of documents with a generalised additive model.

A document is described by a few measures of its writing, each cut into
bins. The model is a table of scores by bin for every measure, and for a few
pairs of measures a table by both bins; a score is the sum of the looked-up
entries. Training boosts the tables in turn, a little at a time, with trees
of two or three leaves, so that correlated measures share the credit and
every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import sample_keys
from tillroll.session import ship_to_workers

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789", "stops": b".?!", "commas": b",;:", "exclamations": b"!",
    "symbols": b"#$%&*+<=>@[]^_`{|}~\\/", "beyond_ascii": bytes(range(128, 256)),
}
#: Documents that score less count as bad.
THRESHOLD = 0.3
#: The measures of a text, in the order of ``measure_text``.
MEASURES = (*_CLASSES, "words", "word_length", "distinct_words", "plain_words", "lines",
            "distinct_lines", "words_per_line")
_OF_CLASS = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)],
                     float)


def measure_text(text: str) -> np.ndarray:
    """Measures of a text; most are shares of its bytes, words or lines, all zero if it is empty."""
    data, words = text.encode(), text.split()
    if not words:
        return np.zeros(len(MEASURES))
    lines = [line for line in text.split("\n") if line.strip()]
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _OF_CLASS
    letters_only = sum(map(str.isalpha, words))
    return np.concatenate([classes / len(data), [
        np.log1p(len(words)), len(text) / len(words), len(set(words)) / len(words) ** 0.8,
        letters_only / len(words), np.log1p(len(lines)), len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines))]])


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges of each measure, and score tables by one or two measures."""

    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]
    bias: float

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right")
                         for e, column in zip(self.edges, measures.T)], axis=1)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Chance of good quality of each row of measures."""
        bins, total = self.bins(measures), np.full(len(measures), self.bias)
        for columns, table in self.tables.items():
            total += table[tuple(bins[:, c] for c in columns)]
        return 1 / (1 + np.exp(-total))


def _grow(slope: np.ndarray, weight: np.ndarray, calm: float) -> tuple[np.ndarray, float]:
    """Shallow tree over a table of bins: the best cut along each axis at once, and its gain.

    ``slope`` and ``weight`` hold the summed first and second derivatives of
    the loss by bin. One axis gives two leaves, two axes give four.
    """
    sums = np.stack([slope, weight])
    for axis in range(1, sums.ndim):
        sums = np.cumsum(sums, axis=axis)
    total = sums
    for axis in range(1, sums.ndim):
        total = np.take(total, [-1], axis=axis)
    if slope.ndim == 1:
        parts = np.stack([sums, total - sums])
    else:
        rows, columns = sums[:, :, -1:], sums[:, -1:, :]
        parts = np.stack([sums, rows - sums, columns - sums, total - rows - columns + sums])
    gains = (parts[:, 0] ** 2 / (parts[:, 1] + calm)).sum(axis=0)
    cut = np.unravel_index(np.argmax(gains), slope.shape)
    leaves = [-part[0][cut] / (part[1][cut] + calm) for part in parts]
    low = [np.arange(n) <= c for n, c in zip(slope.shape, cut)]
    if slope.ndim == 1:
        tree = np.where(low[0], leaves[0], leaves[1])
    else:
        tree = np.where(low[0][:, None], np.where(low[1], leaves[0], leaves[1]),
                        np.where(low[1], leaves[2], leaves[3]))
    return tree, float(gains[cut] - (total[0] ** 2 / (total[1] + calm)).item())


def fit_additive(measures: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150,
                 pairs: int = 8, rate: float = 0.15, calm: float = 5.0) -> AdditiveModel:
    """Boost the tables of single measures in turn, then those of the most promising pairs."""
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, cuts)) if len(c) else np.zeros(0) for c in measures.T]
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(edges, {}, float(np.log(share / (1 - share))))
    binned, total = model.bins(measures), np.full(len(good), model.bias)
    if not len(good):
        return model

    def summed(columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        shape = tuple(len(edges[c]) + 1 for c in columns)
        flat = np.ravel_multi_index([binned[:, c] for c in columns], shape)
        return tuple(np.bincount(flat, w, np.prod(shape)).reshape(shape)
                     for w in (chance - good, chance * (1 - chance)))

    def boost(tables: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for columns in tables:
                step = rate * _grow(*summed(columns), calm)[0]
                model.tables[columns] = model.tables.get(columns, 0) + step
                total[:] += step[tuple(binned[:, c] for c in columns)]

    boost([(c,) for c in range(len(edges))])
    gains = {pair: _grow(*summed(pair), calm)[1] for pair in combinations(range(len(edges)), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of every whole text; a null text counts as empty."""
    ship_to_workers(docs.sparkSession)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "measures": [measure_text(t) for t in batch.text]})

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(measure, "doc_id long, measures array<double>"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn quality from labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; nulls are left
    out). Learns from a random sample of about ``max_rows`` labelled rows.
    """
    sample = sample_keys(labels.select("doc_id", "quality").where("quality is not null"),
                         "doc_id", max_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id",
                                                "left_semi")  # at most about max_rows ids
    rows = measure_documents(chosen).join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.sort_values("doc_id")
    measures = np.array(rows.measures.tolist(), float).reshape(-1, len(MEASURES))
    return fit_additive(measures, rows.quality.to_numpy(float))


def quality_of(text: str, model: AdditiveModel) -> Column:
    """Chance from 0 to 1 that a whole text is of good quality; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        measures = np.array([measure_text(text) for text in texts], float)
        return pd.Series(model.scores(measures.reshape(-1, len(MEASURES))))

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on. A null or empty text is scored
    by its measures, which are all zero. Repeated rows are scored as often as
    they occur.
    """
    ship_to_workers(docs.sparkSession)
    return (docs.select("doc_id", quality_of("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose whole text scores ``threshold`` or more, with all columns."""
    ship_to_workers(docs.sparkSession)
    return docs.where(quality_of("text", model) >= threshold)
