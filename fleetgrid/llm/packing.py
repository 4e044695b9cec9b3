"""Packing of tokenised documents into training windows of fixed length, by best-fit decreasing.

Every document becomes its token ids and an end id.  What exceeds a window is cut
into full windows first; the rests are sorted by length, and each goes to the open
window with the least room that still holds it.  A segment tree over the remaining
room finds that window in log(window) steps.

Each task packs the documents of its own scan partition, in pools of bounded size,
so nothing is shuffled and a lost task can be run again with the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetgrid.llm.tokenizing import spaceless
from fleetgrid.llm.word_tables import in_slices

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class RoomTree:
    """Open windows by remaining room; ``best(n)`` is the least room of at least ``n``, or 0 if there is none."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.any = bytearray(2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, sequence: int) -> None:
        if room == 0:
            return
        self.open[room].append(sequence)
        at = room + self.size
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, room: int) -> int:
        sequence = self.open[room].pop()
        if not self.open[room]:
            at = room + self.size
            self.any[at] = 0
            while at > 1 and not self.any[at ^ 1]:
                at >>= 1
                self.any[at] = 0
        return sequence

    def best(self, need: int) -> int:
        at = need + self.size
        if self.any[at]:
            return need
        while at > 1:
            if not at & 1 and self.any[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.any[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return 0


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece of 1 to ``window`` tokens, and the number of sequences.

    Equal lengths keep their order, so the same pieces always get the same places.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room = tree.best(n)
        if room:
            into = tree.take(room)
        else:
            into, room = used, window
            used += 1
        sequence[i], offset[i] = into, window - room
        tree.put(room - n, into)
    return sequence, offset, used


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    end_id: int = 2,
    pool_tokens: int = 4_000_000,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents with their place in training sequences of at most ``window`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  A null or empty text
    is the end id alone.  Repeated rows are packed as often as they occur; an empty table gives no rows.
    One row per piece: ``start`` is the number of the document's ids before it, ``offset`` its place in
    ``sequence_id``, ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit integers and,
    if ``with_ids``, ``ids`` those ids.  A task holds at most ``pool_tokens`` tokens beside one batch.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = spaceless(tokenizer_path).encode, TaskContext.get().partitionId() << 33
        docs: list[int | None] = []
        pieces: list[tuple[int, int, int, int]] = []
        payloads: list[bytes] = []
        tokens = 0

        def places() -> Iterator[pa.RecordBatch]:
            nonlocal base, tokens
            if not pieces:
                return
            start, length, crc, total = np.array(pieces, np.int64).T
            sequence, offset, used = best_fit_decreasing(length, window)
            columns = [docs, start, length, crc, total, sequence + base, offset]
            for at in range(0, len(pieces), 1_000):
                arrays = [pa.array(x[at : at + 1_000], pa.int64()) for x in columns]
                if with_ids:
                    part = payloads[at : at + 1_000]
                    bounds = np.concatenate([[0], np.cumsum(length[at : at + 1_000])]).astype(np.int32)
                    ids = pa.array(np.frombuffer(b"".join(part), "<i4"))
                    arrays.append(pa.ListArray.from_arrays(pa.array(bounds), ids))
                yield pa.RecordBatch.from_arrays(arrays, names)
            base, tokens = base + used, 0
            docs.clear()
            pieces.clear()
            payloads.clear()

        for batch in in_slices(batches):
            for doc_id, text in ((row[0].as_py(), row[1].as_py()) for row in zip(*batch.columns)):
                ids = encode(text or "") + end
                n = len(ids) // 4
                for start in range(0, n, window):
                    part = ids[4 * start : 4 * (start + window)]
                    docs.append(doc_id)
                    pieces.append((start, len(part) // 4, zlib.crc32(part), n))
                    if with_ids:
                        payloads.append(part)
                tokens += n
                if tokens >= pool_tokens:
                    yield from places()
        yield from places()

    schema = SCHEMA + (", ids array<int>" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(pack, schema)
