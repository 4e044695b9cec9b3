"""Density jobs over a folder of delivered tables.

Each job takes the SparkSession and ``tables_dir``, the folder holding
``gps_rcar.parquet``, ``gps_ecar.parquet`` and ``shard_files.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.times import file_day_of
from fleetgrid.operators import density as dens
from fleetgrid.operators.frames import days_between, file_days, restrict_days, slot_spine
from fleetgrid.operators.pings import with_folded_cell
from fleetgrid.sources import store
from fleetgrid.sources.tables import fleet_lines, read_table
from fleetgrid.sources.workspace import ensure_checkpoint_dir, output_dir


def hourly_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cars per grid cell per service hour over every delivered day: (day, hour, i, j, cars)."""
    return dens.hourly_density(fleet_lines(spark, tables_dir, with_fleet=False))


def dedup_car_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per car, raw grid cell and service hour: (day, hour, car_id, qi, qj)."""
    return dens.car_cell_visits(fleet_lines(spark, tables_dir, with_fleet=False))


def grid_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings per grid cell per service hour, repeat visits by a car included: (day, hour, i, j, pings)."""
    return dens.grid_histogram(fleet_lines(spark, tables_dir, with_fleet=False))


def approx_hourly_density(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct cars per cell per service hour in one aggregation (relative sd ``rsd``)."""
    return dens.approx_hourly_density(fleet_lines(spark, tables_dir, with_fleet=False), rsd=rsd)


def lines_of_days(spark: SparkSession, tables_dir: str, first_day: str | None, last_day: str | None) -> DataFrame:
    """Delivered lines whose file day lies in the range; only these days' files are read if tables are partitioned."""
    return restrict_days(fleet_lines(spark, tables_dir, with_fleet=False, with_day=True), first_day, last_day, "file_day").drop("file_day")


def density_of_days(
    spark: SparkSession, tables_dir: str, first_day: str | None = None, last_day: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Density of the file days in a range: read from the store at ``store_path``, or else counted once and checkpointed."""
    if store_path is not None:
        return store.read_density(spark, store_path, first_day, last_day)
    ensure_checkpoint_dir(spark)
    return dens.hourly_density(lines_of_days(spark, tables_dir, first_day, last_day)).checkpoint()


def build_density_store(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Count density for file days in [first_day, last_day] and store it by day with a slots manifest.

    Without bounds every file day is built.  With bounds every calendar day
    in range gets manifest rows, empty hours and days with 0.  Returns the
    stored density of the range, read back from the store.
    """
    store_path = store_path or output_dir(spark, "density_store")
    lines = lines_of_days(spark, tables_dir, first_day, last_day)
    if first_day is not None and last_day is not None:
        days = days_between(spark, first_day, last_day)
    else:
        days = file_days(lines)
    store.write_density_store(dens.hourly_density(lines), slot_spine(days), store_path)
    return store.read_density(spark, store_path, first_day, last_day)


def late_days(shard_files: DataFrame, cutoff: str) -> DataFrame:
    """Distinct file days with a delivery received after ``cutoff`` (a re-sent file counts by its latest)."""
    latest = shard_files.groupBy("file_name", "file_day").agg(F.max("received_at").alias("received_at"))
    return latest.where(F.col("received_at") > F.lit(cutoff).cast("timestamp_ntz")).select(
        F.col("file_day").alias("day")
    ).distinct()


def refresh_late_days(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2019-05-04 00:00:00",
    store_path: str | None = None,
) -> DataFrame:
    """Recompute stored density only for days whose shard files arrived after ``cutoff``.

    Affected days are rewritten with their full density and manifest; other
    stored days are untouched.  Running twice leaves the same store.  Returns
    the density of the affected days (empty when none).
    """
    store_path = store_path or output_dir(spark, "density_store")
    # At most one row per calendar day; as plain values they choose the files to read where tables are partitioned by day.
    days = [row.day for row in late_days(read_table(spark, tables_dir, "shard_files"), cutoff).collect()]
    affected = spark.createDataFrame([(day,) for day in days], "day date")
    lines = fleet_lines(spark, tables_dir, with_fleet=False, with_day=True).where(F.col("file_day").isin(days))
    density = dens.hourly_density(lines.drop("file_day"))
    store.write_density_store(density, slot_spine(affected), store_path)
    return store.read_density(spark, store_path).where(F.col("day").isin(days))


def density_store_versions(spark: SparkSession, tables_dir: str, store_path: str | None = None, since: str | None = None) -> DataFrame:
    """Publish a version of the density store for every date on which files arrived, and report what it changed.

    A version holds the density of all files that had arrived by its date, which is its label; a file arrives when it is first
    received.  One row per version and day of which a file arrived: (version_date, day, new_files, cells_changed, cars_before,
    cars_after).  With ``since``, earlier versions stand, and only days that later files belong to are read.

    A car's visit to a cell belongs to all versions from the first that has a line of it, so one count of first
    arrivals gives every version.
    """
    store_path = store_path or output_dir(spark, "density_store")
    ensure_checkpoint_dir(spark)
    arrivals = read_table(spark, tables_dir, "shard_files").groupBy("file_name").agg(F.to_date(F.min("received_at")).alias("arrived"))
    files = arrivals.select(F.col("file_name").alias("source_file"), "arrived", file_day_of("file_name").alias("day")).where("day IS NOT NULL")
    changes = files.groupBy(F.col("arrived").alias("version_date"), "day").agg(F.count("*").alias("new_files"))
    changes = restrict_days(changes, since, None, "version_date").checkpoint()
    days = [row.day for row in changes.select("day").distinct().collect()]

    lines = fleet_lines(spark, tables_dir, with_fleet=False, with_day=True).where(F.col("file_day").isin(days))
    known = dens.service_pings(lines.join(files.select("source_file", "arrived"), "source_file"))
    visits = known.groupBy("day", "hour", "car_id", "qi", "qj").agg(F.min("arrived").alias("arrived"))
    added = with_folded_cell(visits).groupBy(*dens.DENSITY_KEY, "arrived").agg(F.count("*").alias("cars")).checkpoint()

    # One row per version and day: each cell's counts are repeated for the few versions that touch its day.
    by_version = added.join(F.broadcast(changes.select("version_date", "day")), "day").where(F.col("arrived") <= F.col("version_date"))
    label = F.col("version_date").cast("string").alias("label")
    density = by_version.groupBy(label, *dens.DENSITY_KEY).agg(F.sum("cars").alias("cars"))
    slots = slot_spine(changes.select("day", label), keep=("label",))
    store.write_versions(density, slots, store_path)

    is_new = F.col("arrived") == F.col("version_date")
    sums = by_version.groupBy("version_date", "day").agg(
        F.count_if(is_new).alias("cells_changed"), F.sum("cars").alias("cars_after"), F.sum(F.when(is_new, F.col("cars")).otherwise(0)).alias("gained")
    )
    cells, after, gained = (F.coalesce(name, F.lit(0)).cast("bigint") for name in ("cells_changed", "cars_after", "gained"))
    return changes.join(sums, ["version_date", "day"], "left").select(
        "version_date", "day", "new_files", cells.alias("cells_changed"), (after - gained).alias("cars_before"), after.alias("cars_after")
    )
