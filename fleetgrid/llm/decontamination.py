"""Benchmark passages in documents, found by the q-gram lemma and confirmed by banded alignment.

If a passage of m characters occurs with at most k edits, the two texts share at least
m - Q + 1 - Q * k of their q-grams, all within k + 1 neighbouring diagonals (place in the
document minus place in the passage).  So shared q-grams are counted in overlapping
bands of diagonals, bands that reach this number are kept, and an alignment within the
band gives the true number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from fleetgrid.llm.word_tables import hold, in_slices

Q = 10
# Bytes of the shortest item that is searched: two words of Latin letters, or four Chinese characters.
SHORTEST = 12
FILTER_BITS = 22
# Odd multipliers, one for each three characters of a q-gram.
FACTORS = np.random.default_rng(12).integers(0, 2**64, 4, np.uint64) | np.uint64(1)


def plain(text: str | None) -> str:
    """The text in lower case with single spaces, so that case and line breaks hide no passage."""
    return " ".join((text or "").lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on, made of four numbers that hold three characters each."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    wide = data.astype(np.uint64)
    three = (wide[:-2] << np.uint64(42)) | (wide[1:-1] << np.uint64(21)) | wide[2:]
    size = len(data) - Q + 1
    mixed = sum(three[at : at + size] * factor for at, factor in zip((0, 3, 6, Q - 3), FACTORS))
    return (mixed ^ (mixed >> np.uint64(32))) * FACTORS[0]


class Passages:
    """Passages with the edits allowed in each, none under ``min_chars`` characters, and an index of their q-grams.

    Those of under ``Q`` characters have no q-gram and are found by an automaton.
    """

    def __init__(self, texts: list[str], edit_percent: float, min_chars: int = 0):
        self.texts = texts
        self.short = ahocorasick.Automaton()
        for i, text in enumerate(texts):
            if len(text) < Q:
                self.short.add_word(text, [*self.short.get(text, []), i])
        self.short.make_automaton()
        sizes = np.array([len(x) for x in texts], np.int64)
        grams = np.maximum(0, sizes - Q + 1)
        self.edits = np.maximum(0, np.minimum(sizes * edit_percent // 100, (grams - 4) // Q)).astype(np.int64)
        self.edits[sizes < min_chars] = 0
        self.least = grams - Q * self.edits
        hashes = [gram_hashes(characters(x)) for x in texts]
        found = np.concatenate(hashes)
        order = np.argsort(found, kind="stable")
        self.hashes = found[order]
        self.item = np.repeat(np.arange(len(texts)), grams)[order]
        self.place = np.concatenate([np.arange(n) for n in grams])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, data: np.ndarray, step: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of every q-gram that the data share with a passage."""
        items, diagonals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(data), step):
            hashes = gram_hashes(data[at : at + step + Q - 1])
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.hashes, hashes[maybe])
            counts = np.searchsorted(self.hashes, hashes[maybe], "right") - first
            entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            items.append(self.item[entry])
            diagonals.append(np.repeat(maybe + at, counts) - self.place[entry])
        return np.concatenate(items), np.concatenate(diagonals)

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text, passage, edits) for every passage that a text holds with no more edits than allowed."""
        data = characters("\0".join(texts))
        starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
        item, diagonal = self.hits(data)
        step, offset = self.edits[item] + 1, len(max(self.texts, key=len)) + 1
        band = (diagonal + offset) // step
        keys, counts = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
        best: dict[tuple[int, int], int] = {}
        if len(self.short):
            best.update(((doc, i), 0) for doc, text in enumerate(texts) for _, items in self.short.iter(text) for i in items)
        for key in keys[counts >= self.least[keys >> 40]].tolist():
            i, low = key >> 40, (key & (1 << 40) - 1) * (int(self.edits[key >> 40]) + 1) - offset
            k, size = int(self.edits[i]), len(self.texts[i])
            low, high = low - k, low + 3 * k + 2
            for doc in range(max(0, np.searchsorted(starts, low, "right") - 1), len(texts)):
                if starts[doc] >= high + size:
                    break
                if best.get((doc, i)) != 0:
                    edits = least_edits(self.texts[i], texts[doc], low - int(starts[doc]), high - low)
                    if edits <= min(k, best.get((doc, i), k)):
                        best[doc, i] = edits
        yield from ((doc, i, edits) for (doc, i), edits in sorted(best.items()))


def least_edits(passage: str, text: str, low: int, width: int) -> int:
    """Fewest edits between the passage and any part of the text that starts on the diagonals from ``low`` on."""
    region = text[max(0, low) : max(0, low + width + len(passage))]
    if passage in region:
        return 0
    padded = np.full(width + len(passage), 2**32 - 1, np.uint32)
    at = max(0, -low)
    padded[at : at + len(region)] = characters(region)
    cost, steps = np.zeros(width + 1, np.int64), np.arange(width)
    cost[-1] = len(passage)
    for i, character in enumerate(characters(passage)):
        now = np.minimum(cost[:-1] + (padded[i : i + width] != character), cost[1:] + 1)
        cost[:-1] = np.minimum.accumulate(now - steps) + steps
    return int(cost[:-1].min())


def blocks_of(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """Items (item_id, text) of ``SHORTEST`` bytes or more in blocks of at most ``block_chars`` characters, or of one item."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        passage = plain(text)
        if len(passage.encode()) < SHORTEST:
            continue
        if block and size + len(passage) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, passage))
        size += len(passage)
    if block:
        yield block


def in_portions(passages: Passages, texts: list[str | None], most: int = 1 << 20) -> Iterator[tuple[int, int, int]]:
    """What ``passages.find`` gives for all texts, read about ``most`` characters at a time."""
    some: list[str] = []
    size = 0
    for row, text in enumerate(texts, 1):
        some.append(plain(text))
        size += len(some[-1])
        if size > most or row == len(texts):
            yield from ((row - len(some) + doc, item, edits) for doc, item, edits in passages.find(some))
            some, size = [], 0


def find_passages(
    documents: DataFrame, benchmark: DataFrame, edit_percent: float = 6, min_chars: int = 30, block_chars: int = 2_000_000
) -> DataFrame:
    """Rows (doc_id, item_id, edits): which documents hold which benchmark items, with how many edits.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Case and runs of
    white space don't count.  An item may be changed in ``edit_percent`` of its characters, but not at all if it
    has under ``min_chars`` of them.  Null and empty items and those of under ``SHORTEST`` bytes, a word or two, are too
    common to tell a leak and find nothing.  Repeated rows of either table are reported as often as they occur.

    The benchmark goes to the tasks in blocks of at most ``block_chars`` characters (or one item), so that an index takes
    some 100 MB of a task however large the benchmark is; each block is held against all documents, without a shuffle.
    """
    id_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item_id {id_type.simpleString()}, edits long"
    texts = documents.select("doc_id", "text")

    def against(block: list[tuple[object, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages([x for _, x in block], edit_percent, min_chars)
            for batch in batches:
                found = list(in_portions(passages, batch.column(1).to_pylist()))
                columns = [
                    batch.column(0).take(pa.array([x[0] for x in found], pa.int64())),
                    pa.array([block[x[1]][0] for x in found], to_arrow_type(id_type)),
                    pa.array([x[2] for x in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(find, schema)

    frames = [against(x) for x in blocks_of(benchmark, block_chars)]
    return reduce(DataFrame.unionAll, frames) if frames else texts.sparkSession.createDataFrame([], schema)


def without_passages(
    documents: DataFrame, benchmark: DataFrame, edit_percent: float = 6, min_chars: int = 30, block_chars: int = 2_000_000
) -> DataFrame:
    """The documents in which ``find_passages`` finds nothing, with all their columns."""

    def clean(block: list[tuple[object, str]], before: DataFrame) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hold()
            passages = Passages([x for _, x in block], edit_percent, min_chars)
            for batch in in_slices(batches):
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                leaks = {x[0] for x in in_portions(passages, texts)}
                yield batch.filter(pa.array([i not in leaks for i in range(len(texts))], pa.bool_()))

        return before.mapInArrow(keep, documents.schema)

    left = documents
    for block in blocks_of(benchmark, block_chars):
        left = clean(block, left)
    return left
