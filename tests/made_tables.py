"""Small input tables made up for a test."""

from __future__ import annotations

from pyspark.sql import types as T

from fleetgrid.sources.tables import FLEET_SCHEMAS

DAY_FILE = "gps_rcar_20190403_20190403_part0.csv"
GIVEN = ("source_file", "line_no", "car_id", "date_time", "lat", "lon")


def write_lines(spark, folder: str, rcar: list[tuple], ecar: list[tuple] = ()) -> str:
    """Write both fleets' tables from (source_file, line_no, car_id, date_time, lat, lon); other columns are null."""
    for fleet, lines in (("rcar", rcar), ("ecar", ecar)):
        keys = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
        schema = T.StructType([*keys, *FLEET_SCHEMAS[fleet].fields])
        rows = [tuple(dict(zip(GIVEN, line)).get(name) for name in schema.names) for line in lines]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/gps_{fleet}.parquet")
    return folder


def pings_of(*pings: tuple, file: str = DAY_FILE) -> list[tuple]:
    """Numbered lines of one file from (car_id, date_time, lat, lon)."""
    return [(file, number, *ping) for number, ping in enumerate(pings, 1)]
