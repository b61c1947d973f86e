"""SentencePiece encoding and decoding for vocabularies learnt by merging.

A text starts as single characters. An agenda holds every adjacent pair
that forms a vocabulary piece, best score first and leftmost among equals;
the top pair is merged and its new neighbours join the agenda, until no pair
is left. Spaces become the marker character and no vocabulary piece has a
marker behind another character, so the runs between markers are
independent, and a worker keeps the ids of those it has met. In every Arrow
batch the new ones are also encoded by the sentencepiece library, and any
difference is an error.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import WordMemory, slices
from tillroll.session import ship_to_workers

#: Stands for a space in vocabulary pieces.
MARKER = "▁"


class PieceEncoder:
    """Encodes texts with a merge-type sentencepiece model that keeps white space as it is."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        if lib.normalize(" a  b ") != f"{MARKER}{MARKER}a{MARKER}{MARKER}b{MARKER}":
            raise ValueError("the model changes white space, which this encoder does not support")
        ids = range(lib.get_piece_size())
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self._ids = {lib.id_to_piece(i): i for i in ids if i not in special}
        if any(MARKER in piece.lstrip(MARKER) for piece in self._ids):
            raise ValueError("a vocabulary piece spans words, which this encoder does not support")
        self._cost = {piece: -lib.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._known = WordMemory()

    def merge(self, text: str) -> list[str]:
        """Merge the characters of ``text`` into vocabulary pieces, best pair first."""
        parts, cost = list(text), self._cost
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:])))
                  if pair in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[left], parts[right] = pair, ""
            after[left] = following = after[right]
            if following < len(parts):
                before[following] = left
                if (new := pair + parts[following]) in cost:
                    heapq.heappush(agenda, (cost[new], left, new))
            if (previous := before[left]) >= 0 and (new := parts[previous] + pair) in cost:
                heapq.heappush(agenda, (cost[new], previous, new))
        return [part for part in parts if part]

    def _encode_run(self, run: str) -> tuple[int, ...]:
        found: list[int] = []
        for piece in self.merge(run):
            if piece in self._ids:
                found.append(self._ids[piece])
            else:
                found += [self._bytes[b] for b in piece.encode()]
        return tuple(found)

    def _learn(self, runs: set[str]) -> None:
        self._known.make_room()
        new = list(self._known.unknown(runs))
        ids = [self._encode_run(MARKER + run) for run in new]
        for run, own, theirs in zip(new, ids, self.library.encode(new, num_threads=1)):
            if run and list(own) != theirs:  # the library has no ids for an empty text
                raise ValueError(f"ids of {run!r} differ from the sentencepiece library")
        self._known.keep(dict(zip(new, ids)))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield the ids of each text, in order; an empty text has none."""
        for part in slices(texts):
            runs = [self._runs(text) for text in part]
            self._learn(set(chain.from_iterable(runs)))
            for own in runs:
                yield list(chain.from_iterable(map(self._known.recent.__getitem__, own)))

    @staticmethod
    def _runs(text: str) -> list[str]:
        """Cut a text before its words; each run lacks the marker that it starts with."""
        if not text:
            return []
        if MARKER in text or "  " in text or text[0] == " " or text[-1] == " ":
            marked = MARKER + text.replace(" ", MARKER)
            return [run[1:] for run in re.findall(f"{MARKER}+[^{MARKER}]*", marked)]
        return text.split(" ")


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model, shared by the tasks that a Python worker runs one after another."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, end: bool = True, ids: bool = True) -> DataFrame:
    """Encode and decode every document with a sentencepiece model.

    Reads ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces), ``decoded_sha256`` (of the text decoded from the ids) and, if
    ``ids`` is set, the ``ids`` and the ``decoded`` text. ``end`` appends the
    model's end id. Repeated rows are kept; an empty table gives no rows.
    """
    ship_to_workers(docs.sparkSession)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if ids else ""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        decode, last = encoder.library.decode, [encoder.library.eos_id()] * end
        decimals = [str(i) for i in range(encoder.library.get_piece_size())]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.doc_id, encoder.encode(batch.text.tolist())):
                found += last
                decoded = decode(found)
                rows.append((doc_id, len(found), digest(" ".join([decimals[i] for i in found])),
                             digest(decoded)) + ((found, decoded) if ids else ()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(encode, schema))
