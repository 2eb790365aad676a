"""A store of token ids in files, bit-packed to the width of the vocabulary.

A file holds the documents of one range of ids, in order::

    blocks of 4096 ids, each id in ``width`` bits, padded to a whole byte
    footer: doc_ids (int64), has_id (uint8), first id of each document (int64),
            first byte of each block (int64)
    trailer: width, number of documents, ids and blocks (4 x int64), magic

All ids of a block have the same width, so numpy unpacks it in one step, and
the block offsets give random access to any span of ids.  The tasks that
write return one manifest row for each file; files of lost attempts are in no
manifest and are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.files import open_folder
from frostline.llm.tokens import word_encoder
from frostline.session import fresh_dir

BLOCK = 4096
MAGIC = b"FLTOKEN1"
TRAILER_BYTES = 4 * 8 + len(MAGIC)
MANIFEST_SCHEMA = "shard int, path string, n_docs long, n_ids long"
STORED_SCHEMA = "doc_id long, start long, tokens binary"


class Shard(NamedTuple):
    """One file of a store; ``start`` counts the ids of all files before it."""

    path: str
    start: int
    n_docs: int
    n_ids: int


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, the lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``, as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    return (bits.reshape(count, width).astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


class ShardWriter:
    """Writes documents one after another; holds one block of ids and the index in memory."""

    def __init__(self, path: str, width: int):
        system, at = open_folder(path)
        self.path, self.width, self.out = path, width, system.open_output_stream(at)
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []
        self.blocks: list[int] = []
        self.n_ids, self.n_bytes, self.waiting, self.n_waiting = 0, 0, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= 16 * BLOCK:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        end = len(ids) if last else len(ids) // BLOCK * BLOCK
        for at in range(0, end, BLOCK):
            data = pack(ids[at:min(at + BLOCK, end)], self.width)
            self.blocks.append(self.n_bytes)
            self.out.write(data)
            self.n_bytes += len(data)
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end

    def close(self) -> tuple[str, int, int]:
        self._flush(last=True)
        self.out.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes())
        self.out.write(np.array([d is not None for d in self.doc_ids], np.uint8).tobytes())
        self.out.write(np.array(self.starts, "<i8").tobytes())
        self.out.write(np.array([*self.blocks, self.n_bytes], "<i8").tobytes())
        self.out.write(np.array([self.width, len(self.doc_ids), self.n_ids, len(self.blocks)], "<i8").tobytes() + MAGIC)
        self.out.close()
        return self.path, len(self.doc_ids), self.n_ids


class ShardReader:
    """Random access to one file: reads the footer, then only the blocks asked for."""

    def __init__(self, path: str):
        system, at = open_folder(path)
        self.file = system.open_input_file(at)
        size = self.file.size()
        trailer = self.file.read_at(TRAILER_BYTES, size - TRAILER_BYTES)
        if trailer[-len(MAGIC):] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.width, n_docs, self.n_ids, n_blocks = np.frombuffer(trailer, "<i8", 4).tolist()
        length = n_docs * 17 + (n_blocks + 1) * 8
        footer = self.file.read_at(length, size - TRAILER_BYTES - length)
        known = np.frombuffer(footer, np.uint8, n_docs, n_docs * 8)
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(footer, "<i8", n_docs), known)]
        self.starts = np.append(np.frombuffer(footer, "<i8", n_docs, n_docs * 9), self.n_ids)
        self.blocks = np.frombuffer(footer, "<i8", n_blocks + 1, n_docs * 17)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self.file.read_at(int(self.blocks[last + 1] - self.blocks[first]), int(self.blocks[first]))
        size = BLOCK * self.width // 8
        parts = [unpack(data[k * size:(k + 1) * size], self.width, min(BLOCK, self.n_ids - (first + k) * BLOCK))
                 for k in range(last - first + 1)]
        return np.concatenate(parts)[start - first * BLOCK:end - first * BLOCK]

    def documents(self, docs_at_once: int = 256) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first position and token ids, a few hundred documents at a time."""
        for at in range(0, len(self.doc_ids), docs_at_once):
            starts = self.starts[at:at + docs_at_once + 1]
            ids = self.ids(int(starts[0]), int(starts[-1]))
            for doc_id, a, b in zip(self.doc_ids[at:at + docs_at_once], starts, starts[1:]):
                yield doc_id, int(a), ids[a - starts[0]:b - starts[0]]


def write_store(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> list[Shard]:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write them in ascending doc_id order.

    Null ids come first; repeated ids stay separate documents, ordered by
    text; a null or empty text holds the end id alone; an empty table writes
    no file.  Returns the files in order: one small row for each partition.
    """
    folder = folder or fresh_dir(docs.sparkSession, "tokens")
    system, at = open_folder(folder)
    system.create_dir(at)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        end, writer, shard = np.array([end_id], "<u4"), None, 0
        for batch in batches:
            for doc_id, text, shard in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "shard"))):
                writer = writer or ShardWriter(f"{folder}/{uuid.uuid4().hex}.tokens", width)
                writer.add(doc_id, np.append(np.frombuffer(encoder.encode(text), "<u4"), end))
        if writer:
            path, n_docs, n_ids = writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("shard", F.spark_partition_id()).mapInArrow(write, MANIFEST_SCHEMA).collect()
    )
    shards, start = [], 0
    for row in sorted(rows, key=lambda r: r["shard"]):
        shards.append(Shard(row["path"], start, row["n_docs"], row["n_ids"]))
        start += row["n_ids"]
    return shards


def read_store(spark: SparkSession, shards: list[Shard]) -> DataFrame:
    """The stored documents: doc_id, ``start`` in the whole store, and ``tokens`` as unsigned 32-bit ids."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                rows: list[tuple] = []
                for doc_id, start, ids in ShardReader(shards[number].path).documents():
                    rows.append((doc_id, shards[number].start + start, ids.tobytes()))
                    if len(rows) == 1024:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, tokens = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, STORED_SCHEMA)
