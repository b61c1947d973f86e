"""Repeatable samples and folds of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 24


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def in_sample(key: str, share: float, seed: int = 0) -> Column:
    """True for a random ``share`` of the keys, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_PARTS)) < int(min(1.0, share) * _PARTS)


def sample_keys(rows: DataFrame, key: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` random rows of a table by their key, or all rows if it has no more."""
    return rows.where(in_sample(key, most / max(1, rows.count()), seed))
