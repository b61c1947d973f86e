"""Token ids of a corpus in compressed files that are read document by document.

A file holds a Zstandard frame for each document, in ascending ``doc_id``
order, then a frame with the ``doc_id`` values, then the seek table of the
public seekable Zstandard format: the compressed size, the content size and
the checksum of every frame. Each frame stands alone, so a reader
decompresses only the documents it wants, and any Zstandard tool can
decompress the whole file. Token ids are little-endian unsigned 32-bit.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.tokens import word_encoder
from tillroll.session import ship_to_workers

#: Magic numbers of the seekable format: the skippable frame of its table, and the end of a file.
TABLE_MAGIC, END_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: The table's descriptor byte: entries carry checksums.
WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_END = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to an open binary file and the seek table at its end."""

    def __init__(self, file):
        self._file, self._entries = file, []
        self._zstd = zstandard.ZstdCompressor(level=3)

    def add(self, content: bytes) -> None:
        frame = self._zstd.compress(content)
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        table = np.array(self._entries, _ENTRY).tobytes()
        end = _END.pack(len(self._entries), WITH_CHECKSUMS, END_MAGIC)
        self._file.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(end)) + table + end)


class FrameReader:
    """Reads single frames of an open, seekable binary file and verifies their checksums."""

    def __init__(self, file):
        self._file, self._zstd = file, zstandard.ZstdDecompressor()
        size = file.seek(0, 2)
        count, _, magic = _END.unpack(self._read(size - _END.size, _END.size))
        if magic != END_MAGIC:
            raise ValueError("the file has no seek table")
        at = size - _END.size - count * _ENTRY.itemsize
        self.frames = np.frombuffer(self._read(at, count * _ENTRY.itemsize), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(int(at))
        return self._file.read(int(size))

    def __len__(self) -> int:
        return len(self.frames)

    def frame(self, i: int) -> bytes:
        entry = self.frames[i]
        content = self._zstd.decompress(self._read(self._starts[i], entry["packed"]),
                                        max_output_size=int(entry["size"]))
        if _checksum(content) != entry["checksum"]:
            raise ValueError(f"frame {i} is damaged")
        return content


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or local path, as the executors see it."""
    return fs.FileSystem.from_uri(path if "://" in path else "/" + path.lstrip("/"))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document into token files below ``folder`` and return their list.

    Reads ``doc_id`` and ``text``; a null text counts as empty and holds only
    ``end_id``. Returns ``path``, ``first_doc``, ``documents``, ``ids`` and
    ``start`` (the ids in files before it) for each file, as stored in
    ``folder``/list. Every attempt of a task writes a file of its own name
    and only the list tells which count, so retried tasks add nothing. An
    empty table gives an empty list.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
        store, name = _open(path)
        writer, doc_ids, total = None, [], 0
        for batch in batches:
            if not writer and len(batch):
                store.create_dir(name.rpartition("/")[0])
                file = store.open_output_stream(name, compression=None)
                writer = FrameWriter(file)
            for packed in encoder.encode(batch.text.tolist()):
                writer.add(packed + end)
                total += len(packed) // 4 + 1
            doc_ids.append(batch.doc_id.to_numpy("<i8"))
        if writer:
            doc_ids = np.concatenate(doc_ids)
            writer.add(doc_ids.tobytes())
            writer.finish()
            file.close()
            yield pd.DataFrame({"path": [path], "first_doc": doc_ids[:1],
                                "documents": [len(doc_ids)], "ids": [total]})

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(write, "path string, first_doc long, documents long, ids long")
     .write.parquet(f"{folder}/list"))
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/list")  # one row for each file
            .withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))))


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back from the files of a list: ``doc_id``, ``start`` and packed ``ids``.

    ``start`` counts the ids of all documents before it in the corpus. With
    ``doc_ids`` only those documents are decompressed. A damaged frame
    raises an error.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    frames = FrameReader(file)
                    here = np.frombuffer(frames.frame(len(frames) - 1), "<i8")
                    sizes = frames.frames["size"][:-1].astype(np.int64) // 4
                    starts = start + np.cumsum(sizes) - sizes
                    rows = np.arange(len(here)) if wanted is None else np.isin(here, wanted).nonzero()[0]
                    for part in np.array_split(rows, max(1, int(sizes[rows].sum() // 4_000_000))):
                        yield pd.DataFrame({"doc_id": here[part], "start": starts[part],
                                            "ids": [frames.frame(i) for i in part]})

    spread = files.select("path", "start").repartition(
        max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")

