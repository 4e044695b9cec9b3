"""Line-level jobs: typed scans, time parsing, filters, first pings and fleet summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.functions.times import file_day_of, parse_ping_time, shard_of
from fleetgrid.operators import pings as pg
from fleetgrid.operators.frames import restrict_days
from fleetgrid.sources.csv_files import read_csv_by_name
from fleetgrid.sources.tables import FLEET_SCHEMAS, FLEETS, LINE_KEY, dedup_lines, fleet_lines, read_fleet

PING_COLUMNS = ["fleet", "source_file", "line_no", "car_id", "date_time", "lat", "lon"]


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both fleets, each once, with a valid fix and a parsed time ``ts``.

    Filtering comes before the line dedup: copies are identical, so the
    result is the same and the dedup shuffle carries fewer rows.
    """
    return dedup_lines(pg.timed_pings(fleet_lines(spark, tables_dir)))


def _as_pings(df: DataFrame) -> DataFrame:
    return df.select("fleet", "source_file", "line_no", "car_id", F.col("ts").alias("date_time"), "lat", "lon")


def scan_rcar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rcar fleet's delivered lines with their fixed types, one row per (source_file, line_no)."""
    return dedup_lines(read_fleet(spark, tables_dir, "rcar"), whole=True)


def scan_ecar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ecar fleet's delivered lines with their fixed types; system_mode stays text."""
    return dedup_lines(read_fleet(spark, tables_dir, "ecar"), whole=True)


def scan_fleet_csv(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Delivered CSV lines of all fleets, with fixed types bound by header name; ``folders`` maps a fleet to its files.

    Columns that a fleet doesn't have are null in its lines.
    """
    parts = []
    for fleet, folder in folders.items():
        schema = T.StructType([T.StructField("line_no", T.LongType()), *FLEET_SCHEMAS[fleet].fields])
        parts.append(read_csv_by_name(spark, folder, schema).withColumn("fleet", F.lit(fleet)))
    every = dict.fromkeys(name for fleet in FLEETS for name in FLEET_SCHEMAS[fleet].names)
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return lines.select("fleet", "source_file", "line_no", *every)


def scan_day_shards(
    spark: SparkSession,
    tables_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
    shards: Sequence[int] | None = None,
) -> DataFrame:
    """Lines of both fleets for file days in [first_day, last_day] and chosen shards, copies kept.

    If the tables are partitioned by file day, only the files of these days are read.
    """
    lines = fleet_lines(spark, tables_dir, with_day=True).select(
        "fleet", "file_day", shard_of("source_file").alias("shard"),
        "source_file", "line_no", "car_id", "date_time", "lat", "lon",
    )
    lines = restrict_days(lines, first_day, last_day, "file_day")
    if shards is not None:
        lines = lines.where(F.col("shard").isin(list(shards)))
    return lines


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ping time of every distinct line: (source_file, line_no, ts, ok)."""
    lines = dedup_lines(fleet_lines(spark, tables_dir, columns=("source_file", "line_no", "date_time"), with_fleet=False))
    ts = parse_ping_time("date_time", trim=True)
    return lines.select("source_file", "line_no", ts.alias("ts")).withColumn("ok", F.col("ts").isNotNull().cast("int"))


def filter_service_hours(spark: SparkSession, tables_dir: str, first_hour: int = 9, last_hour: int = 22) -> DataFrame:
    """Pings in hours first_hour..last_hour of their own file's day; late and early deliveries dropped."""
    return _as_pings(_timed(spark, tables_dir).where(pg.in_service_hours(first_hour, last_hour)))


def filter_time_range(spark: SparkSession, tables_dir: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Pings with begin <= time < end (an open bound keeps everything on that side)."""
    return _as_pings(_timed(spark, tables_dir).where(pg.in_time_range(begin, end)))


def filter_in_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings on the forecast grid with raw (qi, qj) and folded (i, j) indexes."""
    df = pg.with_folded_cell(pg.with_raw_cell(_timed(spark, tables_dir), DEFAULT_GRID), DEFAULT_GRID)
    return df.select("source_file", "line_no", "qi", "qj", "i", "j")


def first_ping_per_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's first line in each (day, hour 0..23) by (source_file, line_no)."""
    pings = pg.timed_pings(fleet_lines(spark, tables_dir, with_fleet=False))
    return pg.first_ping_per_car(pings)


def slots_with_min_cars(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Hours (day, hour 0..23) in which at least k distinct cars reported a fix."""
    pings = pg.timed_pings(fleet_lines(spark, tables_dir, with_fleet=False))
    return pg.cars_per_slot(pings).where(F.col("cars") >= k)


def head_pings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n distinct rcar lines in delivery order, all columns as delivered.

    The first keys are found on the key columns alone; only their lines are read whole.
    """
    lines = read_fleet(spark, tables_dir, "rcar")
    first = lines.select(*LINE_KEY).distinct().orderBy(*LINE_KEY).limit(n)
    return dedup_lines(lines.join(F.broadcast(first), LINE_KEY, "left_semi")).orderBy(*LINE_KEY)


def fleet_overlap_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car ids reported by both fleets, with distinct line counts per fleet and first and last file day."""
    per_fleet = {}
    for fleet in FLEETS:
        df = read_fleet(spark, tables_dir, fleet).select("source_file", "line_no", "car_id")
        df = dedup_lines(df.where(F.col("car_id").isNotNull()))
        per_fleet[fleet] = df.groupBy("car_id").agg(
            F.count("*").alias(f"{fleet}_lines"),
            F.min(file_day_of("source_file")).alias(f"{fleet}_first"),
            F.max(file_day_of("source_file")).alias(f"{fleet}_last"),
        )
    both = per_fleet["rcar"].join(per_fleet["ecar"], "car_id", "inner")
    return both.select(
        "car_id", "rcar_lines", "ecar_lines",
        F.least("rcar_first", "ecar_first").alias("first_day"),
        F.greatest("rcar_last", "ecar_last").alias("last_day"),
    )


def car_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car and file day: distinct lines, odometer km (max - min mileage) and top speed."""
    lines = fleet_lines(spark, tables_dir, columns=("source_file", "line_no", "car_id", "mileage", "speed"), with_fleet=False)
    lines = dedup_lines(lines.where(F.col("car_id").isNotNull()))
    mileage = F.when(~F.isnan("mileage"), F.col("mileage"))
    speed = F.when(~F.isnan("speed") & (F.col("speed") >= 0), F.col("speed"))
    return lines.groupBy("car_id", file_day_of("source_file").alias("file_day")).agg(
        F.count("*").alias("pings"),
        (F.max(mileage) - F.min(mileage)).alias("km"),
        F.max(speed).alias("max_speed"),
    )
