"""Connected components of a graph given by its links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored


def _hung_up(pairs: DataFrame, below: bool) -> DataFrame:
    """Link each node's neighbours (all, or with ``below`` those under it) to the least of them and itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    known = pairs.join(least, "a")
    moved = known.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if below:
        return moved.union(known.select("a", F.col("low").alias("b"))).distinct()
    return moved.where("a > b").union(least.where("a > low").select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node but the least of each component, which names it.

    ``links`` has two columns of node numbers, in any order, repeated or not.  Every step works on links
    alone and leaves no more of them than before; no neighbourhood is gathered in one task.  The number
    of steps grows with the logarithm of a component's size.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_hung_up(_hung_up(both, below=False), below=True), "links")
        sums = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.hash("a", "b").cast("long"))]
        now = tuple(edges.agg(*sums).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
