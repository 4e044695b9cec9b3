"""Delivery and data-quality jobs: shard checks, date keys, ping profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.times import iso_key, ym_key, ymd_key
from fleetgrid.operators.pings import MIN_FIX_DEGREES, valid_fix
from fleetgrid.operators.profile import describe
from fleetgrid.sources.tables import FLEETS, fleet_lines, read_table
from fleetgrid.sources.workspace import ensure_checkpoint_dir

PROFILED = ("lat", "lon", "mileage", "speed")


def check_shard_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered shard files against the delivery listing: counts, repeats, missing, unlisted and late files."""
    listing = read_table(spark, tables_dir, "shard_files")
    listed = listing.groupBy("file_name").agg(
        F.count("*").alias("deliveries"),
        F.max_by("n_lines", "received_at").alias("expected_lines"),
        F.max_by("file_day", "received_at").alias("file_day"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).withColumn("listed", F.lit(1))
    lines = fleet_lines(spark, tables_dir, columns=("source_file", "line_no"), with_fleet=False)
    # count(distinct line_no) is planned as a partial distinct on
    # (file, line_no) first, so a file holding most lines is still spread.
    found = lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("found_lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    both = listed.join(found, "file_name", "full")
    found_lines = F.coalesce("found_lines", F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce("distinct_lines", F.lit(0)).cast("bigint")
    is_listed = F.coalesce("listed", F.lit(0))
    late = F.greatest(F.datediff(F.to_date("first_received"), F.col("file_day")) - 1, F.lit(0))
    status = (
        F.when((is_listed == 1) & (found_lines == 0), "missing")
        .when(is_listed == 0, "unlisted")
        .when(found_lines != F.col("expected_lines"), "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        is_listed.cast("int").alias("listed"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.col("expected_lines").cast("bigint").alias("expected_lines"),
        found_lines.alias("found_lines"),
        distinct_lines.alias("distinct_lines"),
        (found_lines - distinct_lines).alias("repeated_lines"),
        F.col("first_received").cast("timestamp_ntz").alias("first_received"),
        F.col("last_received").cast("timestamp_ntz").alias("last_received"),
        F.when(is_listed == 1, late).cast("int").alias("days_late"),
        status.alias("status"),
    )


def format_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text keys of each file day: yyyyMMdd (file names), yyyy-MM-dd (weather), yyyyMM (month pages)."""
    days = read_table(spark, tables_dir, "shard_files").select("file_day").distinct()
    return days.select("file_day", ymd_key("file_day").alias("ymd"), iso_key("file_day").alias("iso"), ym_key("file_day").alias("ym"))


def profile_pings(spark: SparkSession, tables_dir: str, threshold: float = MIN_FIX_DEGREES) -> DataFrame:
    """Profile lat, lon, mileage and speed per fleet, on all rows ('raw') and on rows with a fix ('clean')."""
    ensure_checkpoint_dir(spark)
    pings = fleet_lines(spark, tables_dir, columns=PROFILED)
    fix = F.coalesce(valid_fix(threshold=threshold), F.lit(False))
    entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.nanvl(c, F.lit(None)).alias("value")) for c in PROFILED))
    values = pings.select("fleet", fix.alias("fix"), F.explode(entries).alias("e")).where("e.value IS NOT NULL")
    # One pass over the pings; all statistics are read off the counts of distinct values.
    counts = values.groupBy("fleet", "e.column_name", "e.value").agg(F.count("*").alias("raw"), F.count_if("fix").alias("clean")).checkpoint()
    stages = counts.unpivot(["fleet", "column_name", "value"], ["raw", "clean"], "stage", "n").where("n > 0")
    keys = [(f, s, c) for f in FLEETS for s in ("raw", "clean") for c in PROFILED]
    groups = spark.createDataFrame(keys, "fleet string, stage string, column_name string")
    return describe(stages, ["fleet", "stage", "column_name"], groups)
