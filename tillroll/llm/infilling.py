"""Reorder texts so that a left-to-right model learns to fill in their middle.

A text is cut into prefix, middle and suffix at the ends of units, each a run of
other characters with the white space before it. To find a cut without
walking through the text, its bytes lie in fixed blocks, and a Fenwick tree
holds how many units end and how many characters start in each. Descending
the tree finds the block of the wanted unit and the characters before it; only
that block is read to place the cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_to_workers

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4096
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class UnitTree:
    """Finds where the units of a UTF-8 text end, counted in characters."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        space = _IS_SPACE[data]
        self._ends = ~space
        self._ends[:-1] &= space[1:]
        self._ends[-1:] = True  # white space at the end of a text is a unit of its own
        self._starts = (data & 0xC0) != 0x80  # the first byte of each character
        self._block = block
        blocks = -(-len(data) // block)
        before = np.zeros((blocks + 1, 2), np.int64)
        for column, found in enumerate((self._ends, self._starts)):
            cuts = np.arange(0, len(data), block)
            before[1:, column] = np.add.reduceat(found, cuts, dtype=np.int64) if blocks else []
        before = before.cumsum(axis=0)
        nodes = np.arange(blocks + 1)
        self._tree = (before - before[nodes & (nodes - 1)]).tolist()  # node i sums its lowest set bit of blocks
        self.units = int(before[-1, 0])

    def characters_before_end(self, unit: int) -> int:
        """Characters in the first ``unit`` units."""
        if unit == 0:
            return 0
        block, characters, step = 0, 0, 1 << (len(self._tree) - 1).bit_length()
        while step:
            if block + step < len(self._tree) and self._tree[block + step][0] < unit:
                block += step
                unit -= self._tree[block][0]
                characters += self._tree[block][1]
            step >>= 1
        own = slice(block * self._block, (block + 1) * self._block)
        last = int(np.flatnonzero(self._ends[own])[unit - 1])
        return characters + int(np.count_nonzero(self._starts[own][:last + 1]))


def _cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, first, second):
        tree = UnitTree(text)
        a, b = sorted((a % (tree.units + 1), b % (tree.units + 1)))
        prefix = tree.characters_before_end(a)
        rows.append((tree.units, prefix, tree.characters_before_end(b) - prefix))
    return pd.DataFrame(rows, columns=["units", "prefix_chars", "middle_chars"], dtype="int64")


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an ``output`` of ``reorder_for_infilling`` and its ``form``."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def reorder_for_infilling(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                          marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Move the middle of a random ``percent`` of the texts to their end.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns
    ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (null where the text stays) and ``output``. Of the
    reordered texts ``suffix_first`` percent take the form ``spm`` (suffix,
    prefix, middle), the others ``psm``; all others are ``plain``, as are empty
    texts, null ones (read as empty) and those that hold one of the ``marks``.
    Choices and cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows
    get equal results. A text is read whole, in memory of a few times its length.
    An empty table gives no rows.
    """
    ship_to_workers(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.array(*draws).alias("draw"))
    stays = ((F.col("text") == "") | (F.col("draw")[2] % 100 >= percent)
             | F.greatest(*[F.col("text").contains(mark) for mark in marks]))
    cut = F.pandas_udf(_cut, "units long, prefix_chars long, middle_chars long")
    form = F.when(stays, "plain").when(F.col("draw")[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"),
                       cut(F.col("text").cast("binary"), F.col("draw")[0], F.col("draw")[1]).alias("cut"))
    plain = F.col("form") == "plain"
    first, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    parts = {"p": F.substring("text", F.lit(1), first), "m": F.substring("text", first + 1, middle),
             "s": F.substring("text", first + middle + 1, F.length("text"))}
    marked = {name: F.concat(F.lit(mark), parts[name]) for name, mark in zip("psm", marks)}
    output = (F.when(plain, F.col("text"))
              .when(F.col("form") == "psm", F.concat(*[marked[c] for c in "psm"]))
              .otherwise(F.concat(*[marked[c] for c in "spm"])))
    return rows.select("doc_id", F.col("cut.units").alias("n"), "form",
                       F.when(~plain, F.col("cut.prefix_chars")).alias("prefix_chars"),
                       F.when(~plain, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))
