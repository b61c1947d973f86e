"""Keep documents that read more like trusted text than like the raw corpus.

Every text is a bag of overlapping three-byte sequences hashed into a fixed
number of buckets. One multinomial over the buckets is counted over the whole
corpus, another over trusted documents; the mean logarithm of their ratio
over a document's sequences tells how much likelier trusted text is to
produce it, whatever its length. Documents below a fixed threshold go, and
so do those that fail simple counts of words and repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_to_workers

BUCKETS = 1 << 16
WINDOW = 5
_SPACES, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


def hashed_trigrams(text: str) -> np.ndarray:
    """Bucket of every three bytes in a row of a text set between spaces."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> 16


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    runs = list(zip(*(words[i:] for i in range(window))))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    starts = np.array([seen[run] > 1 for run in runs])
    return int((np.convolve(starts, np.ones(window)) > 0.5).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of a text."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def fit_trigram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of trusted text against the corpus, by bucket.

    Counts the texts of all ``docs``; the trusted ones are all those whose
    ``doc_id`` is in ``trusted``. Without any, all ratios are 0.
    """
    ship_to_workers(docs.sparkSession)
    # Trusted documents grow with the corpus, so their ids are dealt out with the texts at any size.
    chosen = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)).hint("shuffle_hash")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch.text, batch.trusted):
                found = np.bincount(hashed_trigrams(text), minlength=BUCKETS)
                counts[0] += found
                if is_trusted:
                    counts[1] += found
        used = counts[0].nonzero()[0]
        yield pd.DataFrame({"bucket": used, "corpus": counts[0, used], "trusted": counts[1, used]})

    summed = (docs.select("doc_id", "text").where("text is not null")
              .join(chosen, "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
              .mapInPandas(count, "bucket int, corpus long, trusted long")
              .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toPandas().to_numpy())
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[summed[:, 0]], target[summed[:, 0]] = summed[:, 1], summed[:, 2]
    general = (corpus + 0.5) / (corpus + 0.5).sum()
    special = (target + BUCKETS * general) / (target.sum() + BUCKETS)
    return np.log(special / general)


def judge_text(text: str, ratios: np.ndarray, threshold: float = -0.25, min_words: int = 10,
               max_repeated: float = 0.2) -> Column:
    """Counts and verdict of a whole text as one struct; ``apply_quality_rules`` names its fields."""
    shared = SparkSession.active().sparkContext.broadcast(ratios)  # one number for each bucket
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", base_failed boolean, log_ratio double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(names))
        ratio = np.array([shared.value[hashed_trigrams(t)].mean() if t else 0.0 for t in texts], float)
        failed = (counts[:, 0] < min_words) | (counts[:, 4] > max_repeated * counts[:, 0])
        return pd.DataFrame({**dict(zip(names, counts.T)), "base_failed": failed, "log_ratio": ratio,
                             "kept": ~failed & (ratio >= threshold)})

    return judge(F.coalesce(text, F.lit("")))


def apply_quality_rules(docs: DataFrame, ratios: np.ndarray, **limits: float) -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under ``min_words``
    words, or more than ``max_repeated`` of them in repeated runs),
    ``log_ratio`` (mean over the text; 0 if it is empty) and ``kept``, which
    needs ``base_failed`` to be false and ``log_ratio`` to reach
    ``threshold``. ``limits`` are those of ``judge_text``. Words end at ASCII
    white space; a null text has none. Repeated rows are judged alike.
    """
    ship_to_workers(docs.sparkSession)
    return (docs.select("doc_id", judge_text("text", ratios, **limits).alias("verdict"))
            .select("doc_id", "verdict.*"))


def keep_well_written(docs: DataFrame, ratios: np.ndarray, **limits: float) -> DataFrame:
    """The rows of ``docs`` whose text is kept by ``apply_quality_rules``, with all columns."""
    ship_to_workers(docs.sparkSession)
    return docs.where(judge_text("text", ratios, **limits)["kept"])
