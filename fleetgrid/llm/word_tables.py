"""What a Python worker keeps in memory: the words of one kind of task at a time, and few texts at once.

Workers outlive their tasks, so that later tasks find the words that earlier ones met.  Without more, a worker that
serves several operators in turn would keep the words of all of them, and the memory that their largest task took.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa

_held: tuple[dict, ...] = ()


def give_back() -> None:
    """Return to the system what was freed: Arrow and the C library keep it otherwise."""
    pa.default_memory_pool().release_unused()
    # Not every C library can be asked.
    getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)


def hold(*tables: dict) -> None:
    """Keep these tables, if any, and empty those that were held for another kind of task."""
    global _held
    left = [table for table in _held if not any(table is other for other in tables)]
    _held = tables
    if left:
        for table in left:
            table.clear()
        give_back()


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """All rows in order, at most ``rows`` at once, so that a task holds few texts as Python objects beside one batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
    give_back()
