"""Vehicle density: distinct cars per grid cell per service hour.

A car is its ``car_id`` compared as exact text, whichever fleet reported it;
all null ids together count as one car.  A car counts once per slot and
*raw* cell, before the last row and column fold, so after the fold it can
count twice in row 57 or column 98 and four times in cell (57, 98).

Plan shape: scan (only six columns, fix filter pushed into Parquet) ->
project -> partial distinct -> shuffle on (day, hour, car, qi, qj) -> final
distinct + partial count -> shuffle on (day, hour, i, j) -> final count.  The
first shuffle key includes the car, so one very active car or one hot cell
spreads over many reducers; both aggregates combine map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.operators.pings import (
    SERVICE_HOURS,
    in_service_hours,
    timed_pings,
    with_folded_cell,
    with_raw_cell,
)
from fleetgrid.sources.tables import LINE_KEY

DENSITY_KEY = ["day", "hour", "i", "j"]


def service_pings(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
) -> DataFrame:
    """Pings with a fix and a parsed time, in service hours of their own file day, on the grid."""
    pings = timed_pings(lines).where(in_service_hours(*hours))
    return with_raw_cell(pings, grid)


def car_cell_visits(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
) -> DataFrame:
    """One row per distinct (day, hour, car_id, qi, qj): the unit density counts.

    Re-delivered copies of a line collapse here, so the input needs no
    separate line dedup.
    """
    visit = ["day", "hour", "car_id", "qi", "qj"]
    # dropDuplicates rather than distinct: the same plan then also runs on a
    # stream, where it keeps the visits seen so far as state.
    return service_pings(lines, grid, hours).select(*visit).dropDuplicates(visit)


def density_from_visits(visits: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Count visits per folded cell: (day, hour, i, j, cars) with cars >= 1."""
    return (
        with_folded_cell(visits, grid)
        .groupBy(*DENSITY_KEY)
        .agg(F.count("*").alias("cars"))
    )


def hourly_density(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
) -> DataFrame:
    """Distinct cars per grid cell per service hour, one row per non-empty (day, hour, i, j)."""
    return density_from_visits(car_cell_visits(lines, grid, hours), grid)


def distinct_pings(
    lines: DataFrame,
    *columns: Column | str,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
    together: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Pings that can count, each delivered line once: (day, hour, qi, qj, source_file, line_no, columns...).

    With ``together`` and ``order``, which name all these columns between them, pings equal in the first share a
    partition and are sorted by the second.  Windows by these columns then need no other shuffle or sort.
    """
    pings = service_pings(lines, grid, hours).select("day", "hour", "qi", "qj", *LINE_KEY, *columns)
    if not together:
        return pings.distinct()
    # Copies are neighbours in a sorted partition, so no table of all its pings is kept in memory.
    copies = Window.partitionBy(*together, *order).orderBy(*order)
    numbered = pings.repartition(*together).withColumn("copy", F.row_number().over(copies))
    return numbered.where("copy = 1").drop("copy")


def grid_histogram(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
) -> DataFrame:
    """Pings per cell per service hour, repeat visits by a car included.

    A line delivered again counts once; only lines that can count are compared.
    """
    pings = with_folded_cell(distinct_pings(lines, grid=grid, hours=hours), grid)
    return pings.groupBy(*DENSITY_KEY).agg(F.count("*").alias("pings"))


def approx_hourly_density(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    hours: tuple[int, int] = SERVICE_HOURS,
    rsd: float = 0.02,
) -> DataFrame:
    """Estimated distinct cars per cell per service hour in a single aggregation.

    Each (car, raw cell) pair is one HyperLogLog++ item, so the estimate
    follows the exact definition (a car counts once per raw cell).  The struct
    keeps null ids as one item.  One shuffle of fixed-size sketches replaces
    the two shuffles of the exact count.
    """
    pings = with_folded_cell(service_pings(lines, grid, hours), grid)
    item = F.struct(F.col("car_id"), F.col("qi"), F.col("qj"))
    return pings.groupBy(*DENSITY_KEY).agg(F.approx_count_distinct(item, rsd).cast("bigint").alias("cars"))
