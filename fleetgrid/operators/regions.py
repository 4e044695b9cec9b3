"""Target areas: parsed ranges, their grid cells, and density read at those cells.

An area takes the value of one cell, not a sum over its box.  Two lookups
exist: the cell holding the area's centre, and the cell holding its lower
corner.  Indexes truncate toward zero and are not folded; an area whose cell
falls outside rows 0..57 or columns 0..98 reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.functions.ranges import midpoint, range_bounds
from fleetgrid.operators.frames import SLOT_KEY

OFF_GRID = -1


def parse_areas(areas: DataFrame) -> DataFrame:
    """Areas with numeric bounds lat_lo, lat_hi, lon_lo, lon_hi; other columns pass through."""
    lat_lo, lat_hi = range_bounds("latitude_range")
    lon_lo, lon_hi = range_bounds("longitude_range")
    return areas.select(
        "*",
        lat_lo.alias("lat_lo"), lat_hi.alias("lat_hi"),
        lon_lo.alias("lon_lo"), lon_hi.alias("lon_hi"),
    )


def with_cells(areas: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Areas with parsed bounds, lat_mid, lon_mid, center_i, center_j, corner_i, corner_j; indexes null off the grid."""
    parsed = parse_areas(areas)
    lat_mid = midpoint("lat_lo", "lat_hi")
    lon_mid = midpoint("lon_lo", "lon_hi")

    def on_grid(lat, lon):
        i, j = grid.raw_i(lat), grid.raw_j(lon)
        ok = F.coalesce(grid.cell_on_grid(i, j), F.lit(False))
        return F.when(ok, i), F.when(ok, j)

    ci, cj = on_grid(lat_mid, lon_mid)
    ki, kj = on_grid(F.col("lat_lo"), F.col("lon_lo"))
    return parsed.select(
        "*", lat_mid.alias("lat_mid"), lon_mid.alias("lon_mid"),
        ci.alias("center_i"), cj.alias("center_j"), ki.alias("corner_i"), kj.alias("corner_j"),
    )


def area_cells(areas: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(area_id, lat_mid, lon_mid, center_i, center_j, corner_i, corner_j); indexes null off the grid."""
    return with_cells(areas, grid).select("area_id", "lat_mid", "lon_mid", "center_i", "center_j", "corner_i", "corner_j")


def areas_per_cell(areas: DataFrame, lookup: str = "center") -> DataFrame:
    """(i, j, n_areas) of every cell that an area reads, at most one row per grid cell."""
    at = with_cells(areas).select(F.col(f"{lookup}_i").alias("i"), F.col(f"{lookup}_j").alias("j")).where("i IS NOT NULL AND j IS NOT NULL")
    return at.groupBy("i", "j").agg(F.count("*").alias("n_areas"))


def covered(lo: str, hi: str, start: float, n: int, step: float, least: float = 1e-9) -> tuple[Column, Column]:
    """First and last of ``n`` cells from ``start`` on that a range overlaps by more than ``least``; null if none."""
    lo, hi = F.col(lo), F.col(hi)
    first = F.greatest(F.floor((lo + least - start) / step), F.lit(0)).try_cast("int")
    last = F.least(F.ceil((hi - least - start) / step) - 1, F.lit(n - 1)).try_cast("int")
    ok = (hi - lo > least) & (first <= last)
    return F.when(ok, first), F.when(ok, last)


def area_positions(cells: DataFrame, lookup: str = "center", grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(area_id, pos) for the chosen lookup; ``pos`` is OFF_GRID for an area without a cell."""
    i, j = F.col(f"{lookup}_i"), F.col(f"{lookup}_j")
    pos = F.coalesce(grid.position(i, j).cast("int"), F.lit(OFF_GRID))
    return cells.select("area_id", pos.alias("pos"))


def values_at_areas(entries: DataFrame, positions: DataFrame, value: str = "cars") -> DataFrame:
    """Read dense frames at area cells: (area_id, day, hour, value), null for off-grid areas.

    ``entries`` is the per-slot output of ``frame_entries``.  Cells are
    matched to the distinct area positions first; there are at most as many
    as grid cells, so that hash table is broadcast.  The per-area join then
    runs on those few cells per slot.
    """
    v_type = entries.schema["entries"].dataType.elementType["v"].dataType
    sentinel = F.array(F.struct(F.lit(OFF_GRID).alias("pos"), F.lit(None).cast(v_type).alias("v")))
    cells = entries.select(*SLOT_KEY, F.explode(F.concat("entries", sentinel)).alias("e")).select(
        *SLOT_KEY, F.col("e.pos").alias("pos"), F.col("e.v").alias(value)
    )
    wanted = positions.select("pos").distinct()
    at_wanted = cells.join(F.broadcast(wanted), "pos", "left_semi")
    return at_wanted.join(positions, "pos").select("area_id", *SLOT_KEY, value)
