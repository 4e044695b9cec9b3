"""Ping cleaning: valid fixes, parsed times, service hours, time ranges and the grid.

A *ping* is one delivered GPS line.  A ping has a valid fix when both
coordinates exceed a small threshold (0.1 degrees); that rejects the zero,
negative, NaN and null coordinates devices report without a fix.  Only pings
with a fix have their time parsed, so junk time text on fix-less lines never
matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.functions.times import file_day_of, parse_ping_time

MIN_FIX_DEGREES = 0.1
SERVICE_HOURS = (9, 22)


def valid_fix(lat: str = "lat", lon: str = "lon", threshold: float = MIN_FIX_DEGREES) -> Column:
    """True for a usable GPS fix: both coordinates above threshold and not NaN.

    ``NaN > x`` is true in Spark, so NaN is excluded explicitly; null compares
    as null and drops out of a filter.
    """
    la, lo = F.col(lat), F.col(lon)
    return (la > F.lit(threshold)) & (lo > F.lit(threshold)) & ~F.isnan(la) & ~F.isnan(lo)


def timed_pings(lines: DataFrame, threshold: float = MIN_FIX_DEGREES, trim_time: bool = False) -> DataFrame:
    """Lines with a valid fix and a parsable time, with ``ts`` (TIMESTAMP_NTZ), ``day`` and ``hour``.

    The fix filter comes first so Spark pushes ``lat > t AND lon > t`` into
    the Parquet scan.
    """
    ts = parse_ping_time("date_time", trim=trim_time)
    return (
        lines.where(valid_fix(threshold=threshold))
        .withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
    )


def in_service_hours(first_hour: int = SERVICE_HOURS[0], last_hour: int = SERVICE_HOURS[1]) -> Column:
    """Hour of the ping within the service hours and the ping's date equal to its file's day.

    A ping delivered in another day's file (late or early delivery) is not
    counted for that file's day.
    """
    return F.col("hour").between(first_hour, last_hour) & (F.col("day") == file_day_of("source_file"))


def in_time_range(begin: str | None, end: str | None) -> Column:
    """``begin <= ts < end`` on the parsed ping time; a missing bound is open."""
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col("ts") >= F.lit(begin).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return cond


def with_raw_cell(pings: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add raw grid indexes ``qi``, ``qj`` and keep pings on the grid."""
    return (
        pings.withColumn("qi", grid.raw_i("lat"))
        .withColumn("qj", grid.raw_j("lon"))
        .where(grid.raw_in_grid("qi", "qj"))
    )


def with_folded_cell(df: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add the cell ``i``, ``j`` a kept raw index pair folds into."""
    return df.withColumn("i", grid.fold_i("qi")).withColumn("j", grid.fold_j("qj"))


def first_ping_per_car(pings: DataFrame) -> DataFrame:
    """Each car's first line in each (day, hour), by ``(source_file, line_no)``.

    Written as a ``min`` over a struct that starts with the order key, which
    Spark aggregates partially on the map side: a car with millions of pings
    in one hour costs one row per map task, not a sorted window partition.
    Null car ids form one car.
    """
    first = F.min(F.struct("source_file", "line_no", "ts", "lat", "lon")).alias("first")
    return pings.groupBy("day", "hour", "car_id").agg(first).select(
        "day", "hour", "car_id",
        F.col("first.source_file").alias("source_file"),
        F.col("first.line_no").alias("line_no"),
        F.col("first.ts").alias("date_time"),
        F.col("first.lat").alias("lat"),
        F.col("first.lon").alias("lon"),
    )


def cars_per_slot(pings: DataFrame) -> DataFrame:
    """Distinct car ids per (day, hour), null ids counting as one car."""
    return pings.select("day", "hour", "car_id").distinct().groupBy("day", "hour").agg(F.count("*").alias("cars"))
