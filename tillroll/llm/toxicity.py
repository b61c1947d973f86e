"""Find toxic documents from confirmed examples and unlabelled text.

Clean documents are rarely labelled as such, so the classifiers learn from
positive and unlabelled documents only. The share of toxic documents (the
class prior) corrects the risk of the unlabelled part for the toxic ones
hidden in it, and where that corrected risk would fall below zero, which
only overfitting can cause, the step goes back up (non-negative
positive-unlabelled learning). Each classifier is logistic over the shares of words and
word stems in a document; several are trained side by side on different
unlabelled documents and their scores averaged.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import in_sample, sample_keys
from tillroll.session import ship_to_workers

#: A word counts whole and by its first so many characters, which join its inflected forms.
STEMS = (4, 5)
_MARKS = string.punctuation + "“”„«»‹›‘’…–—¿¡"


def word_features(token: str) -> list[str]:
    """The word in a token, without case and outer punctuation, and its stems."""
    word = token.lower().strip(_MARKS)
    return [word + "$"] * bool(word) + [word[:n] for n in STEMS if len(word) >= n]


@dataclass(frozen=True)
class LinearModel:
    """Weights of features as shares of a document's words, and the bias."""

    weights: dict[str, float]
    bias: float


def fit_nonnegative(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, positive: np.ndarray,
                    prior: float, steps: int = 200, rate: float = 0.1,
                    decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Train a logistic classifier by non-negative positive-unlabelled risk.

    ``rows``, ``columns`` and ``values`` are the entries of a sparse matrix
    of documents by features; ``positive`` marks confirmed documents, the
    others are unlabelled. Returns the weights and the bias.
    """
    size, docs = columns.max(initial=-1) + 1, len(positive)
    theta = np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    of_positive = positive / max(1, positive.sum())
    of_unlabelled = ~positive / max(1, (~positive).sum())
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * theta[columns], docs) + theta[-1]
        chance = 1 / (1 + np.exp(-score))
        as_negative = np.logaddexp(0, score)
        negative_risk = (of_unlabelled - prior * of_positive) @ as_negative
        slope = (of_unlabelled - prior * of_positive) * chance
        if negative_risk >= 0:
            slope = slope - prior * of_positive * (1 - chance)
        else:
            slope = -slope
        gradient = np.append(np.bincount(columns, values * slope[rows], size), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta -= (rate * (mean / (1 - 0.9**step))
                  / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8))
    return theta[:-1], theta[-1]


def _telling_features(counts: list[dict[str, float]], positive: np.ndarray) -> list[str]:
    """Features that confirmed documents hold more often than chance explains.

    The log-likelihood ratio of a feature's number of confirmed documents
    against the number its unlabelled ones suggest has to exceed the
    logarithm of the number of features tried.
    """
    toxic = Counter(f for own, p in zip(counts, positive) if p for f in own)
    every = Counter(f for own in counts for f in own)
    share, found = positive.mean() if len(positive) else 0.0, []
    for feature, seen in toxic.items():
        expected = share * every[feature]
        if seen > expected and seen * np.log(seen / expected) - seen + expected > np.log(len(every)):
            found.append(feature)
    return sorted(found)


def _fit_member(group: pd.DataFrame, prior: float) -> pd.DataFrame:
    """Weights by feature of one classifier; the bias stands at the empty feature."""
    group = group[["text", "positive"]].sort_values(["text", "positive"]).drop_duplicates(ignore_index=True)
    counts, known = [], {}
    for text in group.text:
        tokens = text.split()
        for token in set(tokens).difference(known):
            known[token] = word_features(token)
        found = Counter(f for token in tokens for f in known[token])
        counts.append({f: 100 * n / len(tokens) for f, n in found.items()})
    positive = group.positive.to_numpy(bool)
    number = {f: i for i, f in enumerate(_telling_features(counts, positive))}
    entries = [(row, number[f], v) for row, own in enumerate(counts) for f, v in own.items()
               if f in number]
    rows, columns, values = (np.array(x) for x in zip(*entries)) if entries else (
        np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    weights, bias = fit_nonnegative(rows, columns, values, positive, prior)
    return pd.DataFrame({"feature": [*number, ""], "weight": [*weights, bias]})


def fit_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, members: int = 4,
                 max_toxic: int = 2000, max_unlabelled: int = 16_000) -> LinearModel:
    """Train on the texts of confirmed toxic documents and on unlabelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``toxic`` the ``doc_id`` of
    confirmed examples, ``prior`` is the share of toxic documents in
    ``docs``. Learns from a random sample of about ``max_toxic`` examples and
    ``max_unlabelled`` other documents, which the ``members`` classifiers
    share out. Null texts are left out. Without examples the model gives the
    prior to every document.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    prior = min(max(prior, 1e-3), 0.5)
    confirmed = (sample_keys(toxic.select("doc_id").distinct(), "doc_id", max_toxic)
                 .withColumn("positive", F.lit(True)))
    share = max_unlabelled / max(1, docs.count())
    as_example = [F.when(F.col("positive"), F.struct(F.lit(i).alias("member"), "positive"))
                  for i in range(members)]
    # The unlabelled part stands for all documents, so it may hold examples as well.
    as_any = F.when(in_sample("doc_id", share, seed=1), F.struct(
        F.pmod(F.xxhash64("doc_id"), F.lit(members)).cast("int").alias("member"),
        F.lit(False).alias("positive")))
    drawn = (docs.select("doc_id", "text").where("text is not null")
             .join(F.broadcast(confirmed), "doc_id", "left")  # at most about max_toxic ids
             .select("text", F.explode(F.array_compact(F.array(*as_example, as_any))).alias("use"))
             .select("text", "use.*"))
    fitted = drawn.repartition(4 * members, "member").groupBy("member").applyInPandas(
        lambda group: _fit_member(group, prior), "feature string, weight double").toPandas()
    biases = fitted.weight[fitted.feature == ""]
    weights = fitted[fitted.feature != ""].groupby("feature").weight.sum() / max(1, len(biases))
    weights = weights[weights.abs() > 1e-3]
    return LinearModel(weights.to_dict(),
                       float(biases.mean()) if len(biases) else float(np.log(prior / (1 - prior))))


class _TokenWeights(dict):
    """Weight of each token met so far, but for long ones, which seldom recur."""

    def __init__(self, weights: dict[str, float], keep: int = 400_000):
        super().__init__()
        self._weights, self._keep = weights, keep

    def __missing__(self, token: str) -> float:
        found = sum(self._weights.get(f, 0.0) for f in word_features(token))
        if len(token) <= 50:
            if len(self) >= self._keep:
                self.clear()
            self[token] = found
        return found


def score_toxicity(docs: DataFrame, model: LinearModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on. A null or empty text scores by
    the bias alone. Repeated rows are scored as often as they occur.
    """
    ship_to_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weights = _TokenWeights(model.weights)
        for batch in batches:
            logits = []
            for text in batch.text:
                tokens = text.split()
                logits.append(100 * sum(map(weights.__getitem__, tokens)) / max(1, len(tokens)))
            chance = 1 / (1 + np.exp(-np.clip(np.array(logits) + model.bias, -30, 30)))
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": chance,
                                "predicted": (chance >= threshold).astype("int32")})

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(score, "doc_id long, score double, predicted int"))
