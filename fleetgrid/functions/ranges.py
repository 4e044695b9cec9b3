"""Coordinate range text of target areas, written ``lo~hi`` (for example ``31.23~31.235``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_bounds(text: Column | str) -> tuple[Column, Column]:
    """Lower and upper bound of a ``lo~hi`` text as doubles.

    Each side is trimmed before it is read.  Text without exactly one ``~``, or
    with a side that is not a number, gives null for both bounds.
    """
    parts = F.split(_col(text), "~")
    lo = F.trim(F.get(parts, 0)).try_cast("double")
    hi = F.trim(F.get(parts, 1)).try_cast("double")
    ok = (F.size(parts) == 2) & lo.isNotNull() & hi.isNotNull()
    return F.when(ok, lo), F.when(ok, hi)


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Centre of a range, (lo + hi) / 2 in that order of operations."""
    return (_col(lo) + _col(hi)) / F.lit(2.0)
