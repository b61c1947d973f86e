"""Pack documents into training sequences of a fixed number of tokens.

Documents are encoded, cut where they exceed a sequence, dealt into random
groups, and each group is packed by first-fit decreasing: pieces from long to
short, each into the first sequence with room for it. A tournament tree over
the free room of the sequences finds that one in logarithmic time. The groups
are independent, so any number of executors pack side by side, and large
enough that hardly any room is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import word_encoder
from tillroll.session import ship_to_workers

#: Documents packed together in one task.
GROUP_DOCUMENTS = 8192
#: Text packed together if the token ids are carried along, as these fill the memory of a task.
GROUP_CHARS = 4_000_000
#: Token ids leave a Python worker once so many bytes have gathered.
FRAME_BYTES = 8_000_000

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class RoomTree:
    """Tournament tree over the free room of ``count`` bins that start with ``capacity`` each."""

    def __init__(self, count: int, capacity: int):
        self._leaves = 1 << max(0, count - 1).bit_length()
        self._most = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> int:
        """Take ``size`` from the first bin that has it and return the bin's number."""
        most, node = self._most, 1
        while node < self._leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self._leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in its bin of each piece; pieces are at most ``capacity`` long."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, filled = RoomTree(len(lengths), capacity), [0] * len(lengths)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        chosen = rooms.put(size)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   group_documents: int = GROUP_DOCUMENTS, with_ids: bool = False) -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    Reads ``doc_id`` and ``text`` and ignores other columns. A document's
    tokens are those of its text (none for a null or empty one) and then
    ``end_id``. Only documents over ``capacity`` tokens are cut. Returns a row for each
    piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence, where pieces lie without gaps from 0; ``with_ids`` adds
    the token ``ids``. Repeated documents are packed as often as they occur;
    an empty table gives no rows. The pieces of a very long text go to many groups.
    """
    ship_to_workers(docs.sparkSession)
    groups = max(1, -(-docs.count() // group_documents))
    if with_ids:
        groups = max(groups, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS)
    cut = _PIECE.replace("sequence_id long, offset long", "place int")
    extra = ", ids array<int>" if with_ids else ""
    names = [column.split()[0] for column in (cut + extra).split(", ")]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, gathered = [], 0
            for doc_id, packed in zip(batch.doc_id, encoder.encode(batch.text.tolist())):
                packed += end
                gathered += len(packed)
                for start in range(0, len(packed), 4 * capacity):
                    piece = packed[start:start + 4 * capacity]
                    place = zlib.crc32(f"{doc_id} {start}".encode()) % groups
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece),
                                 len(packed) // 4, place)
                                + ((np.frombuffer(piece, "<i4"),) if with_ids else ()))
                if gathered > FRAME_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, gathered = [], 0
            yield pd.DataFrame(rows, columns=names)
        if with_ids:  # the worker lives on, and the ids need its memory in the steps that follow
            encoder.forget()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        bins, offsets = first_fit_decreasing(group.length.to_numpy(), capacity)
        first = group.place.to_numpy(np.int64) << 32
        return group.drop(columns="place").assign(sequence_id=first + bins, offset=offsets)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    packed = (texts.mapInPandas(pieces, cut + extra).groupBy("place")
              .applyInPandas(pack, _PIECE.replace(", sequence_id", extra + ", sequence_id")))
    return packed


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Join pieces packed ``with_ids`` into one row of token ``ids`` for each ``sequence_id``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence long
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
