"""Embedding vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, steps: float, *columns: str) -> tuple[DataFrame, int]:
    """Rows (columns..., x) with each vector component as a number of steps of 1 / ``steps``, rounded down.

    Rows whose ``embedding`` is null or has a null, infinite or undefined component are left out.  Also returns
    the length of the longest vector (0 without rows); shorter ones are filled up with zeros.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.select(*columns, "embedding").where(finite)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))
    padded = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return rows.select(*columns, padded.alias("x")), width
