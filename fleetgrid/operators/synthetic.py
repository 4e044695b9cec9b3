"""Synthetic frames and a realism classifier.

Synthetic frames resemble history cell by cell: for sample s and cell (i, j)
a hash of ``'seed:s:i:j'`` picks one past slot, and the cell takes that
slot's value.  Cells are drawn independently, so correlation between cells
is lost; that is what a classifier can learn to tell real from synthetic.
The hash is deterministic, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.operators.frames import SLOT_KEY


def hashed_uniform(key: Column) -> Column:
    """Uniform value in [0, 1): the first 8 hex digits of md5(key) as an integer over 2^32."""
    head = F.substring(F.md5(key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def number_slots(slots: DataFrame) -> DataFrame:
    """(k, day, hour): slots numbered 0..N-1 in (day, hour) order.

    The slot table has one row per stored hour, bounded by the calendar, so
    numbering it in one ordered window is cheap.
    """
    return slots.select(*SLOT_KEY).distinct().select(
        (F.row_number().over(Window.orderBy(*SLOT_KEY)) - 1).alias("k"), *SLOT_KEY
    )


def sample_frames(density: DataFrame, slots: DataFrame, n_samples: int = 16, seed: int = 0,
                  grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(sample, i, j, cars) for samples 0..n_samples-1 and every grid cell."""
    numbered = number_slots(slots)
    draws = (
        numbered.agg(F.count("*").alias("n"))
        .select("n", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("sample"))
        .select("n", "sample", F.explode(F.sequence(F.lit(0), F.lit(grid.n_cells - 1))).alias("pos"))
        .select("sample", grid.i_of("pos").alias("i"), grid.j_of("pos").alias("j"), "n")
    )
    key = F.concat_ws(":", F.lit(str(seed)), F.col("sample").cast("string"), F.col("i").cast("string"), F.col("j").cast("string"))
    draws = draws.withColumn("k", F.floor(hashed_uniform(key) * F.col("n")).cast("int"))
    # The numbered slot table is bounded by the calendar (one row per stored hour).
    picked = draws.join(F.broadcast(numbered), "k")
    values = picked.join(density.select(*SLOT_KEY, "i", "j", "cars"), [*SLOT_KEY, "i", "j"], "left")
    return values.select("sample", "i", "j", F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"))
