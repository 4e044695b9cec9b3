"""Slots and frames.

A *slot* is a (day, hour); a *frame* is every cell of one slot.  Density is
kept sparse (only cells with cars) and a slot table says which slots exist,
so an empty slot is all zeros rather than missing.

Dense frames are built per slot without a join: the sparse cells of a slot
are grouped once (at most one entry per grid cell, so the group size is
bounded by the grid, never by the data), the empty cells are the set
difference with the cell range, and one ``explode`` emits every cell.  The
result stays hash-partitioned by (day, hour), so windows over a slot's rows
or columns need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.functions.times import day_sequence, file_day_of
from fleetgrid.operators.pings import SERVICE_HOURS

SLOT_KEY = ["day", "hour"]


def file_days(lines: DataFrame) -> DataFrame:
    """Distinct days that delivered shard files are named for."""
    return (
        lines.select(file_day_of("source_file").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )


def days_between(spark, first_day: str, last_day: str) -> DataFrame:
    """Every calendar day from first_day to last_day inclusive."""
    return spark.range(1).select(
        F.explode(day_sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    )


def slot_spine(days: DataFrame, hours: tuple[int, int] = SERVICE_HOURS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (day, hour) of the given days and hours, with the columns ``keep`` of each day."""
    return days.select(*keep, "day", F.explode(F.sequence(F.lit(hours[0]), F.lit(hours[1]))).alias("hour"))


def restrict_days(df: DataFrame, first_day: str | None, last_day: str | None, col: str = "day") -> DataFrame:
    """Keep rows whose day lies in [first_day, last_day]; a missing bound is open."""
    if first_day is not None:
        df = df.where(F.col(col) >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col(col) <= F.lit(last_day).cast("date"))
    return df


def frame_entries(
    sparse: DataFrame,
    slots: DataFrame,
    value: str = "cars",
    grid: GridSpec = DEFAULT_GRID,
    fill=0,
) -> DataFrame:
    """One row per slot of ``slots`` with ``entries``: every cell's (pos, v), sorted by position.

    ``sparse`` holds (day, hour, i, j, value) for some cells; cells without a
    row get ``fill``.  Sparse rows of slots outside ``slots`` are ignored.
    """
    v_type = sparse.schema[value].dataType
    entry = F.struct(grid.position("i", "j").cast("int").alias("pos"), F.col(value).cast(v_type).alias("v"))
    entries = sparse.select(*SLOT_KEY, entry.alias("e"), F.lit(False).alias("mark"))
    marks = slots.select(*SLOT_KEY, F.lit(None).cast(entries.schema["e"].dataType).alias("e"), F.lit(True).alias("mark"))
    per_slot = (
        entries.unionByName(marks)
        .groupBy(*SLOT_KEY)
        .agg(F.collect_list("e").alias("es"), F.max("mark").alias("in_slots"))
        .where(F.col("in_slots"))
    )
    all_pos = F.sequence(F.lit(0), F.lit(grid.n_cells - 1))
    present = F.transform("es", lambda e: e["pos"])
    empty = F.transform(
        F.array_except(all_pos, present),
        lambda p: F.struct(p.alias("pos"), F.lit(fill).cast(v_type).alias("v")),
    )
    return per_slot.select(*SLOT_KEY, F.array_sort(F.concat("es", empty)).alias("entries"))


def densify(
    sparse: DataFrame,
    slots: DataFrame,
    value: str = "cars",
    grid: GridSpec = DEFAULT_GRID,
    fill=0,
) -> DataFrame:
    """Every cell of every slot: (day, hour, i, j, value), ``fill`` where ``sparse`` has no row."""
    ent = frame_entries(sparse, slots, value, grid, fill)
    return ent.select(*SLOT_KEY, F.explode("entries").alias("e")).select(
        *SLOT_KEY,
        grid.i_of(F.col("e.pos")).alias("i"),
        grid.j_of(F.col("e.pos")).alias("j"),
        F.col("e.v").alias(value),
    )


def pack_frames(sparse: DataFrame, slots: DataFrame, value: str = "cars", grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each frame as one row-major vector of doubles: (day, hour, values), position i * n_cols + j."""
    ent = frame_entries(sparse, slots, value, grid, 0)
    return ent.select(*SLOT_KEY, F.transform("entries", lambda e: e["v"].cast("double")).alias("values"))


def unpack_frames(packed: DataFrame, value: str = "cars", grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Inverse of :func:`pack_frames`: position p gives i = p div n_cols, j = p mod n_cols."""
    return packed.select(*SLOT_KEY, F.posexplode("values").alias("pos", "v")).select(
        *SLOT_KEY,
        grid.i_of("pos").alias("i"),
        grid.j_of("pos").alias("j"),
        F.col("v").alias(value),
    )


def summed_area(dense: DataFrame, value: str, out: str, keys: list[str], row: str = "i", col: str = "j") -> DataFrame:
    """Inclusive 2-D prefix sum of dense frames: out = sum of value over row' <= row and col' <= col.

    Two running sums, first along each row, then down each column.  When the
    input is partitioned by ``keys`` (as :func:`densify` leaves it), both
    windows sort within partitions and add no shuffle.
    """
    upto = Window.unboundedPreceding
    along_row = Window.partitionBy(*keys, row).orderBy(col).rowsBetween(upto, Window.currentRow)
    down_col = Window.partitionBy(*keys, col).orderBy(row).rowsBetween(upto, Window.currentRow)
    return (
        dense.withColumn("_row_sum", F.sum(value).over(along_row))
        .withColumn(out, F.sum("_row_sum").over(down_col))
        .drop("_row_sum")
    )


def cells(spark, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """All cells of the grid, (i, j); a fixed table of n_rows * n_cols rows."""
    return spark.range(grid.n_cells).select(
        grid.i_of(F.col("id")).alias("i"), grid.j_of(F.col("id")).alias("j")
    )
