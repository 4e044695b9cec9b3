"""Intermediate tables of a job, written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.sources.tables import read_table
from fleetgrid.sources.workspace import output_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a fresh Parquet table in the shared folder.

    The table cuts the lineage: what was computed is neither lost with an executor nor computed twice.
    Spark removes the shuffle files of the write as soon as it is done.  They would otherwise stay until the
    driver happens to collect its garbage, and those of an iteration over many partitions fill the disk.
    """
    path, conf = output_dir(frame.sparkSession, name), frame.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
