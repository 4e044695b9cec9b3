"""Token ids of a corpus in compact binary files, in ascending order of documents.

One file, all numbers little-endian:

====================  ==========================================================
header                magic ``PFOR1``, three zero bytes, documents and ids (u64 each)
documents             ids of documents (i64 each), then their numbers of ids (u64 each)
block index           per block of 128 ids: minimum (u32), bit width (u8), start of its
                      packed ids in bytes (u64), number of exceptions before it (u64)
packed ids            per block: id minus minimum, at the block's width
exceptions            places in their blocks (u8 each), then ids minus minimum (u32 each)
====================  ==========================================================

A block's width fits 90 % of its values; the rest are exceptions, stored whole.
The block index lets a reader fetch any run of ids without the blocks before it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.tokenizing import spaced

MAGIC, BLOCK, PERCENTILE = b"PFOR1\0\0\0", 128, 90


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned value needs; exact, as doubles hold every 32-bit integer."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_ids(ids: np.ndarray) -> bytes:
    """Block index, packed ids and exceptions of the ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).reshape(blocks, BLOCK)
    low = padded.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = padded - low[:, None]
    bits = bit_lengths(rest)
    at = BLOCK * PERCENTILE // 100
    width = np.partition(bits, at, axis=1)[:, at] if blocks else np.zeros(0, np.uint8)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.uint64) * (BLOCK // 8))]).astype(np.uint64)
    packed = np.zeros(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        for some in np.array_split(of, -(-len(of) // 4096)):
            planes = (rest[some][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
            rows = np.packbits(planes.reshape(len(some), -1), axis=1, bitorder="little")
            packed[starts[some].astype(np.int64)[:, None] + np.arange(rows.shape[1])] = rows
    block, place = np.nonzero(bits > width[:, None])
    before = np.searchsorted(block, np.arange(blocks)).astype("<u8")
    parts = [low.astype("<u4"), width, starts[:-1].astype("<u8"), before, packed, place.astype(np.uint8)]
    return b"".join(x.tobytes() for x in [*parts, rest[block, place].astype("<u4")])


def decode_ids(data: memoryview, count: int) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    blocks = -(-count // BLOCK)
    low = np.frombuffer(data, "<u4", blocks)
    width = np.frombuffer(data, np.uint8, blocks, 4 * blocks)
    starts = np.frombuffer(data, "<u8", blocks, 5 * blocks).astype(np.int64)
    before = np.frombuffer(data, "<u8", blocks, 13 * blocks).astype(np.int64)
    end = int(width.astype(np.int64).sum()) * (BLOCK // 8)
    packed = np.frombuffer(data, np.uint8, end, 21 * blocks)
    exceptions = (len(data) - 21 * blocks - end) // 5
    place = np.frombuffer(data, np.uint8, exceptions, 21 * blocks + end)
    value = np.frombuffer(data, "<u4", exceptions, 21 * blocks + end + exceptions)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        for some in np.array_split(of, -(-len(of) // 4096)):
            rows = packed[starts[some][:, None] + np.arange(w * BLOCK // 8)]
            planes = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(some), BLOCK, w)
            for bit in range(w):
                out[some] |= planes[:, :, bit].astype(np.uint32) << np.uint32(bit)
    block = np.repeat(np.arange(blocks), np.diff(before, append=exceptions))
    out[block, place] = value
    return (out + low[:, None]).reshape(-1)[:count]


def encode_file(doc_ids: list[int], counts: list[int], ids: np.ndarray) -> bytes:
    """A whole file."""
    head = MAGIC + struct.pack("<2Q", len(doc_ids), len(ids))
    return head + np.array(doc_ids, "<i8").tobytes() + np.array(counts, "<u8").tobytes() + encode_ids(ids)


def decode_file(data: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids."""
    if bytes(data[:8]) != MAGIC:
        raise ValueError("not a token file")
    docs, count = struct.unpack("<2Q", data[8:24])
    doc_ids, counts = np.frombuffer(data, "<i8", docs, 24), np.frombuffer(data, "<u8", docs, 24 + 8 * docs)
    return doc_ids, counts.astype(np.int64), decode_ids(data[24 + 16 * docs :], count)


def folder_of(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path with or without scheme."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, file_ids: int = 16_000_000
) -> None:
    """Write the ids of every document, each followed by ``end_id``, into ``folder``/ids.

    ``documents`` needs ``doc_id`` and ``text``; rows without ``doc_id`` can't be addressed and raise an
    error, a null text is an empty one.  Repeated rows are written as often as they occur, rows of one
    ``doc_id`` in order of their text.  Documents are dealt out by ranges of ``doc_id``, so files in order
    of name hold ascending documents.  A file is closed at ``file_ids`` ids, and written under another
    name first: a task that runs again replaces its files with the same content.  ``folder``/files, a
    Parquet table, lists them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = spaced(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        store, path = folder_of(f"{folder}/ids")
        task, number = TaskContext.get(), 0
        doc_ids: list[int] = []
        counts: list[int] = []
        parts: list[bytes] = []
        total = 0

        def close() -> pa.RecordBatch:
            nonlocal number, total
            name = f"{task.partitionId():07d}-{number:05d}.pfor"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/.{name}.{task.taskAttemptId()}") as out:
                out.write(encode_file(doc_ids, counts, np.frombuffer(b"".join(parts), "<u4")))
            store.move(f"{path}/.{name}.{task.taskAttemptId()}", f"{path}/{name}")
            row = pa.RecordBatch.from_pydict({"name": [name], "n_docs": [len(doc_ids)], "n_ids": [total]})
            number, total = number + 1, 0
            for x in (doc_ids, counts, parts):
                x.clear()
            return row

        for batch in batches:
            for doc_id, text in zip(*(x.to_pylist() for x in batch.columns)):
                if doc_id is None:
                    raise ValueError("a document has no doc_id")
                parts.append(encode(text or "") + end)
                doc_ids.append(doc_id)
                counts.append(len(parts[-1]) // 4)
                total += counts[-1]
                if total >= file_ids:
                    yield close()
        if doc_ids:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "name string, n_docs long, n_ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = folder_of(f"{folder}/ids")
        for batch in batches:
            for name, start in zip(*(x.to_pylist() for x in batch.columns)):
                with store.open_input_stream(os.path.join(path, name)) as file:
                    doc_ids, counts, ids = decode_file(memoryview(file.read()))
                ends = np.cumsum(counts)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist())]
                columns = {"doc_id": doc_ids, "start": start + ends - counts, "n_tokens": counts, "ids_crc32": crc}
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("n_ids").over(Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("name", F.coalesce(before, F.lit(0)).alias("start"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
