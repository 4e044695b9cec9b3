"""Ingest delivered shard lines of both fleets into one typed, deduplicated pings table.

Every distinct line (re-delivered copies collapse) is classified:

* ``kept``: valid fix and a readable time; written to ``status=kept``, partitioned by file day;
* ``quarantined``: valid fix but a null or unreadable time; written to ``status=quarantined``
  with the time as delivered and a reason, for someone to fix upstream;
* ``no_fix``: dropped, its time is never looked at.

Counts of lines read, distinct lines, kept, dropped and quarantined are
collected while the pings table is written (``Observation``), without an
extra pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.times import file_day_of, parse_ping_time
from fleetgrid.operators.pings import valid_fix
from fleetgrid.sources.tables import LINE_KEY, fleet_lines
from fleetgrid.sources.workspace import output_dir

PINGS_SCHEMA = (
    "fleet string, source_file string, line_no bigint, car_id string, date_time timestamp_ntz, lat double, lon double, "
    "speed double, file_day date"
)


@dataclass
class IngestReport:
    pings_path: str
    quarantine_path: str
    counts: dict


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ("source_file", "line_no", "car_id", "date_time", "lat", "lon", "speed")
    lines = fleet_lines(spark, tables_dir, columns=cols)
    fix = F.coalesce(valid_fix(), F.lit(False))
    ts = parse_ping_time("date_time", trim=True)
    status = F.when(~fix, "no_fix").when(F.col("ts").isNull(), "quarantined").otherwise("kept")
    reason = F.when(F.col("date_time").isNull(), "null_time").otherwise("unparsable_time")
    return (
        lines.withColumn("ts", F.when(fix, ts))
        .withColumn("status", status)
        .withColumn("reason", F.when(F.col("status") == "quarantined", reason))
        .withColumn("file_day", file_day_of("source_file"))
    )


def ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> IngestReport:
    """Write kept and quarantined lines under ``out_path`` in one pass; return the paths of both tables and the counts."""
    out_path = out_path or output_dir(spark, "ingest")
    read_obs, class_obs = Observation("read"), Observation("classes")
    observed = _classified(spark, tables_dir).observe(read_obs, F.count(F.lit(1)).alias("lines_read"))
    distinct = observed.dropDuplicates(LINE_KEY).observe(
        class_obs,
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "no_fix").alias("dropped_no_fix"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
    )
    lines = distinct.where("status != 'no_fix'").select(
        "status", "file_day", "fleet", "source_file", "line_no", "car_id", F.col("ts").alias("date_time"), "lat", "lon", "speed",
        F.when(F.col("status") == "quarantined", F.col("date_time")).alias("delivered_time"), "reason",
    )
    # Lines of one day go to few tasks, and those of a busy day to more, so files follow the size of the data.
    lines = lines.hint("rebalance", F.col("status"), F.col("file_day"))
    (lines.sortWithinPartitions("status", "file_day", "source_file", "line_no")
     .write.mode("overwrite").partitionBy("status", "file_day").parquet(out_path))
    return IngestReport(f"{out_path}/status=kept", f"{out_path}/status=quarantined", {**read_obs.get, **class_obs.get})


def ingest_fleet_pings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Ingest both fleets and return the written pings table."""
    report = ingest(spark, tables_dir, out_path)
    pings = spark.read.schema(PINGS_SCHEMA).parquet(report.pings_path)
    return pings.select("fleet", "source_file", "line_no", "file_day", "car_id", "date_time", "lat", "lon", "speed")
