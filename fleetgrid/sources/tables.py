"""Delivered input tables, one Parquet dataset each under a tables folder.

``gps_rcar`` and ``gps_ecar`` hold one row per delivered CSV line of the two
fleets, keyed by ``(source_file, line_no)``; a re-delivered line is an exact
copy.  ``shard_files`` lists file deliveries, ``forecast_areas`` the target
rectangles, ``weather_log`` the daily weather file and ``weather_pages`` the
archived weather web pages.

The fleets' tables may be partitioned by ``file_day``, as :func:`write_lines_by_day`
writes them; jobs on a range of days then open only the files of these days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions.times import file_day_of

FLEETS = ("rcar", "ecar")

# Telemetry columns of each fleet's delivered lines, in file order.
RCAR_SCHEMA = T.StructType([
    T.StructField("car_id", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("power_mode", T.StringType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("fuel_consumption", T.DoubleType()),
])

ECAR_SCHEMA = T.StructType([
    T.StructField("car_id", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("work_mode", T.StringType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("avg_fuel_consumption", T.DoubleType()),
    T.StructField("system_mode", T.StringType()),
])

FLEET_SCHEMAS = {"rcar": RCAR_SCHEMA, "ecar": ECAR_SCHEMA}

LINE_KEY = ["source_file", "line_no"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_fleet(spark: SparkSession, tables_dir: str, fleet: str, with_day: bool = False) -> DataFrame:
    """One fleet's delivered lines with its fixed telemetry types, copies kept.

    ``with_day`` adds ``file_day``, from the table's partitions if it has them, else from the file name.
    """
    schema = FLEET_SCHEMAS[fleet]
    df = read_table(spark, tables_dir, f"gps_{fleet}")
    cols = [F.col("source_file").cast("string"), F.col("line_no").cast("bigint")]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_day:
        cols.append(F.col("file_day") if "file_day" in df.columns else file_day_of("source_file").alias("file_day"))
    return df.select(*cols)


def write_lines_by_day(spark: SparkSession, tables_dir: str, out_dir: str, files: DataFrame | None = None) -> None:
    """Write both fleets' lines under ``out_dir``, partitioned by the day that their file is named for.

    With ``files`` (source_file), only these files' lines are added, beside those that are there; without, whole
    tables are written anew.  A busy day is spread over several files.
    """
    for fleet in FLEETS:
        lines = read_fleet(spark, tables_dir, fleet, with_day=True)
        if files is not None:
            lines = lines.join(files.select("source_file"), "source_file", "left_semi")
        path = table_path(out_dir, f"gps_{fleet}")
        # A file without rows gives the columns even where a fleet has no lines.
        lines.drop("file_day").limit(0).write.mode("overwrite" if files is None else "ignore").parquet(path)
        lines.hint("rebalance", "file_day").write.partitionBy("file_day").mode("append").parquet(path)


def fleet_lines(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ("source_file", "line_no", "car_id", "date_time", "lat", "lon"),
    with_fleet: bool = True,
    with_day: bool = False,
) -> DataFrame:
    """Lines of both fleets stacked, copies kept, projected to ``columns``, and ``file_day`` if ``with_day``.

    The projection happens before the union, so each Parquet scan reads only
    the requested columns.
    """
    parts, columns = [], [*columns, *["file_day"] * with_day]
    for fleet in FLEETS:
        df = read_fleet(spark, tables_dir, fleet, with_day).select(*columns)
        if with_fleet:
            df = df.select(F.lit(fleet).alias("fleet"), *columns)
        parts.append(df)
    return parts[0].unionByName(parts[1])


def dedup_lines(lines: DataFrame, whole: bool = False) -> DataFrame:
    """One row per ``(source_file, line_no)``; re-delivered lines are exact copies.

    ``whole`` suits lines with all their columns: copies are found by numbering the lines of a key, before and after
    the shuffle, and lines are sent as they are.  dropDuplicates would send a flag along with every value.
    """
    if not whole:
        return lines.dropDuplicates(LINE_KEY)
    copies = Window.partitionBy(*LINE_KEY).orderBy(*LINE_KEY)
    return lines.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
