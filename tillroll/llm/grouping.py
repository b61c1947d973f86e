"""Walk through the groups of sorted partitions without holding more than one group and batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def each_group(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield the rows of each value of ``key`` from batches that are sorted by it."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)] if len(values) else []
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.iloc[start:end]
            if waiting and waiting[-1][key].iloc[-1] != values[start]:
                yield pd.concat(waiting, ignore_index=True) if len(waiting) > 1 else waiting[0]
                waiting = []
            waiting.append(rows)
    if waiting:
        yield pd.concat(waiting, ignore_index=True) if len(waiting) > 1 else waiting[0]
