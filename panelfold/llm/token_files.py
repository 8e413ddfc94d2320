"""Token ids as binary files of shuffled, compressed planes.

A file holds the ids of consecutive documents, cut into blocks of a fixed
number of ids.  A block is transposed into planes, either one per byte or
one per bit of the ids, and every plane is compressed with zstandard by
itself; planes that hold only zeros are left out.

Layout, all integers little-endian::

    "PLANES01"
    planes of block 0, planes of block 1, ...
    footer: documents (id, number of ids) and the index of the blocks
    length of the footer (8 bytes), "PLANES01"

The block index gives the length of every compressed plane, so any range of
ids is read without the rest of the file.

A dataset is a folder of such files with a table ``files`` that lists them
in order.  Spark commits that table, and readers follow it alone, so files
left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfold.llm.byte_bpe import ByteTokens
from panelfold.llm.words import text_slices

MAGIC = b"PLANES01"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23  # a file is closed after the document that reaches this many
_FILES = "part int, number int, file string, n_documents long, n_ids long"


def to_planes(ids: np.ndarray, width: int) -> list[bytes]:
    """The planes of ``width`` bits (1 or 8) of unsigned 32-bit ids, lowest first; empty where all bits are 0."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width == 1:
        octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, bitorder="little")
    return [plane.tobytes() if plane.any() else b"" for plane in octets.T]


def from_planes(planes: list[bytes], n: int, width: int) -> np.ndarray:
    """The ``n`` ids whose planes :func:`to_planes` gave."""
    rows = n if width == 8 else -(-n // 8)
    table = np.zeros((rows, len(planes)), np.uint8)
    for column, plane in enumerate(planes):
        if plane:
            table[:, column] = np.frombuffer(plane, np.uint8)
    if width == 1:
        table = np.packbits(np.unpackbits(table, axis=0, count=n, bitorder="little"), axis=1, bitorder="little")
    return table.reshape(-1).view("<u4")


class PlaneWriter:
    """Writes documents to one file; at most a block of ids waits in memory besides the document at hand."""

    def __init__(self, out: BinaryIO, width: int = 8, block_ids: int = BLOCK_IDS):
        self.out, self.width, self.block_ids = out, width, block_ids
        self.packer = zstandard.ZstdCompressor(level=3)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.lengths: list[list[int]] = []
        self.documents: list[tuple[int | None, int]] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.block_ids:
            self._flush(whole_blocks=True)

    def _flush(self, whole_blocks: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        end = len(ids) - len(ids) % self.block_ids if whole_blocks else len(ids)
        for start in range(0, end, self.block_ids):
            planes = [self.packer.compress(p) if p else b"" for p in to_planes(ids[start : min(start + self.block_ids, end)], self.width)]
            self.lengths.append([len(p) for p in planes])
            self.out.write(b"".join(planes))
        self.waiting = [ids[end:].copy()]
        self.n_waiting = len(ids) - end

    def close(self) -> None:
        self._flush(whole_blocks=False)
        head = {"width": self.width, "block_ids": self.block_ids, "n_ids": self.n_ids, "n_blocks": len(self.lengths)}
        parts = [
            json.dumps(head).encode(),
            np.array([d is not None for d, _ in self.documents], np.uint8).tobytes(),
            np.array([d or 0 for d, _ in self.documents], "<i8").tobytes(),
            np.array([n for _, n in self.documents], "<i8").tobytes(),
            np.array(self.lengths, "<u4").tobytes(),
        ]
        footer = self.packer.compress(b"".join(struct.pack("<Q", len(p)) + p for p in parts))
        self.out.write(footer + struct.pack("<Q", len(footer)) + MAGIC)


class PlaneReader:
    """Reads documents or any range of ids from one file that can be searched."""

    def __init__(self, source: BinaryIO):
        self.source = source
        size = source.seek(0, io.SEEK_END)
        source.seek(size - 16)
        length, magic = struct.unpack("<Q8s", source.read(16))
        if magic != MAGIC:
            raise ValueError("not a file of token planes, or cut off")
        source.seek(size - 16 - length)
        self.unpacker = zstandard.ZstdDecompressor()
        footer, parts = self.unpacker.decompress(source.read(length)), []
        while footer:
            (n,) = struct.unpack_from("<Q", footer)
            parts.append(footer[8 : 8 + n])
            footer = footer[8 + n :]
        head = json.loads(parts[0])
        self.width, self.block_ids, self.n_ids = head["width"], head["block_ids"], head["n_ids"]
        known, doc_ids = np.frombuffer(parts[1], np.uint8), np.frombuffer(parts[2], "<i8")
        self.doc_ids = [d if k else None for k, d in zip(known, doc_ids.tolist())]
        self.starts = np.concatenate([[0], np.cumsum(np.frombuffer(parts[3], "<i8"))])
        self.lengths = np.frombuffer(parts[4], "<u4").reshape(head["n_blocks"], -1)
        self.offsets = len(MAGIC) + np.concatenate([[0], np.cumsum(self.lengths.sum(axis=1, dtype=np.int64))])

    def block(self, number: int) -> np.ndarray:
        self.source.seek(int(self.offsets[number]))
        data = self.source.read(int(self.offsets[number + 1] - self.offsets[number]))
        ends = np.cumsum(self.lengths[number]).tolist()
        planes = [self.unpacker.decompress(data[a:b]) if b > a else b"" for a, b in zip([0, *ends], ends)]
        return from_planes(planes, min(self.block_ids, self.n_ids - number * self.block_ids), self.width)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        if start >= end:
            return np.zeros(0, "<u4")
        first = start // self.block_ids
        found = np.concatenate([self.block(n) for n in range(first, (end - 1) // self.block_ids + 1)])
        return found[start - first * self.block_ids : end - first * self.block_ids]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Id, start and packed token ids of every document; each block is read once."""
        number, held, held_from = 0, np.zeros(0, "<u4"), 0
        for doc_id, start, end in zip(self.doc_ids, self.starts[:-1].tolist(), self.starts[1:].tolist()):
            pieces = [held]
            while held_from + sum(map(len, pieces)) < end:
                pieces.append(self.block(number))
                number += 1
            held = np.concatenate(pieces)[start - held_from :] if len(pieces) > 1 else held[start - held_from :]
            held_from = start
            yield doc_id, start, held[: end - start].tobytes()


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    width: int = 8,
    file_ids: int = FILE_IDS,
    text: str = "text",
) -> None:
    """Encodes whole texts and writes their ids to ``folder`` in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a ``tokenizers`` file; no special tokens
    are added but ``end_id``, if given, after each document.  ``width``
    chooses bit planes (1) or byte planes (8).  A null text has no tokens of
    its own.  Documents without an id come first, repeated ids follow each
    other; other columns are left out.  An empty table gives a dataset
    without files.  ``folder`` is a new folder in storage that every
    executor reaches under this name, given as a path or an address that
    Arrow opens.
    """
    store = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(tokenizer)
        end = np.array([] if end_id is None else [end_id], "<u4")
        part, number = TaskContext.get().partitionId(), 0
        system, base = fs.FileSystem.from_uri(store)
        out = writer = name = None

        def closed() -> pa.RecordBatch:
            writer.close()
            out.close()
            row = {"part": [part], "number": [number], "file": [name], "n_documents": [len(writer.documents)], "n_ids": [writer.n_ids]}
            types = [("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())]
            return pa.record_batch(row, schema=pa.schema(types))

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                doc_ids = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                for doc_id, content in zip(doc_ids, texts.to_pylist()):
                    if writer is None:
                        name = f"{part:05d}-{number:05d}-{uuid.uuid4().hex}.planes"
                        system.create_dir(base)
                        out = system.open_output_stream(f"{base}/{name}")
                        writer = PlaneWriter(out, width)
                    writer.add(doc_id, np.concatenate([tokens.encode(content), end]))
                    if writer.n_ids >= file_ids:
                        yield closed()
                        writer, number = None, number + 1
        if writer is not None:
            yield closed()

    order = [F.col("doc_id"), F.xxhash64("text")]  # many rows with one id are spread by their texts
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, _FILES).write.parquet(f"{store}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in a dataset of :func:`write_tokens`.

    ``start`` counts the ids of all documents before it, ``ids`` packs the
    document's own as little-endian unsigned 32-bit integers.  One task
    reads a file or a few.
    """
    store = folder.rstrip("/")
    files = spark.read.parquet(f"{store}/files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long").alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(store)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['file']}") as source:
                    rows: list[tuple] = []
                    size = 0
                    for doc_id, start, ids in PlaneReader(source).documents():
                        rows.append((doc_id, row["start"] + start, len(ids) // 4, ids))
                        size += len(ids)
                        if size > 1 << 22:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)], schema=pa.schema(types))
