"""Tokens of each section of a document, from one encoding of the whole document.

Encoding sections one by one miscounts: merges at their borders differ from those
in the whole text.  Here the whole text is encoded once, and each token's span of
characters is joined to the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgrid.llm.tokenizing import CHUNKS, SpacedTokenizer, WordIds, has_wide_space
from fleetgrid.llm.word_tables import hold


class Spans:
    """First and last character of every token of a text."""

    def __init__(self, path: str, max_words: int = 500_000):
        self.tokenizer = SpacedTokenizer(path, 1000).tokenizer
        self.chunks = WordIds(self._spans, max_words)

    def _spans(self, text: str) -> bytes:
        """Pairs of a token's first and last character, counted from the start of ``text``."""
        spans = self.tokenizer.encode(text, add_special_tokens=False).offsets
        last = len(text) - 1
        return np.array([(min(a, last), max(b - 1, min(a, last))) for a, b in spans], "<i4").tobytes()

    def of(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros((0, 2), np.int64)
        chunks = [text] if has_wide_space(text) else CHUNKS.findall(text)
        spans = [self._spans(text)] if len(chunks) == 1 else list(map(self.chunks.__getitem__, chunks))
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        counts = np.fromiter(map(len, spans), np.int64, len(spans)) // 8
        pairs = np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2).astype(np.int64)
        return pairs + np.repeat(np.cumsum(lengths) - lengths, counts)[:, None]


@lru_cache(maxsize=4)
def spans_of(path: str) -> Spans:
    """One table of words met a worker and file."""
    return Spans(path)


def share_out(spans: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens of each section; ``starts`` are the sections' first characters, ascending from 0.

    A token that crosses a border goes to the section with most of its characters, to the first of
    these if several have as many.
    """
    first = np.searchsorted(starts, spans[:, 0], "right") - 1
    last = np.searchsorted(starts, spans[:, 1], "right") - 1
    for i in np.flatnonzero(first != last).tolist():
        a, b = spans[i]
        inside = starts[first[i] + 1 : last[i] + 1]
        first[i] += int(np.argmax(np.diff(np.concatenate([[a], inside, [b + 1]]))))
    return np.bincount(first, minlength=len(starts))


def count_section_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``documents`` needs ``doc_id`` and ``text``.  A line holds its line break.  One row per row of the
    input: ``n_tokens``, ``line_tokens`` (its sum is ``n_tokens``), ``n_shared``, the tokens that cross
    a border between lines.  A null or empty text has no tokens and one line without any.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = spans_of(tokenizer_path)
        hold(spans.chunks)
        for batch in batches:
            totals, lines, shared = [], [], []
            for text in batch.column(1).to_pylist():
                found = spans.of(text or "")
                lengths = np.array([len(x) + 1 for x in (text or "").split("\n")], np.int64)
                starts = np.cumsum(lengths) - lengths
                totals.append(len(found))
                lines.append(share_out(found, starts))
                borders = np.searchsorted(starts, found, "right")
                shared.append(int((borders[:, 0] != borders[:, 1]).sum()))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(lines, pa.list_(pa.int64())), pa.array(shared, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "line_tokens", "n_shared"])

    schema = "doc_id long, n_tokens long, line_tokens array<long>, n_shared long"
    return documents.select("doc_id", "text").mapInArrow(count, schema)
