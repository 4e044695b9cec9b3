"""Different cars in an area over days or weeks, from stored summaries instead of pings.

Counts of cars can't be added up: a car seen in two cells, hours or days is one car.  HyperLogLog sketches can be merged, so
one sketch per day, hour and cell answers for any set of them, within about 1.6 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.functions.times import day_sequence
from fleetgrid.operators import density as dens
from fleetgrid.operators.frames import file_days
from fleetgrid.operators.pings import SERVICE_HOURS, with_folded_cell
from fleetgrid.operators.regions import covered, parse_areas
from fleetgrid.plans.area_jobs import boxes_by_day
from fleetgrid.plans.density_jobs import lines_of_days
from fleetgrid.sources.tables import read_table
from fleetgrid.sources.workspace import output_dir

SUMMARIES = "hour int, i int, j int, cars binary, day date"
# 2**12 registers: a relative standard error of 1.6 %.
REGISTERS_LOG2 = 12
# First and last row and column of the cells that a box covers.
BOX = ["i0", "i1", "j0", "j1"]


def store_car_summaries(spark: SparkSession, tables_dir: str, out_path: str, first_day: str | None = None, last_day: str | None = None) -> None:
    """Write one sketch of the cars of every day, hour and cell, partitioned by day; days outside the range stay untouched.

    All pings without a car id are one car.  Each file day has a row without cell too, so days without any car are known.
    """
    lines = lines_of_days(spark, tables_dir, first_day, last_day)
    car = F.coalesce(F.concat(F.lit("="), "car_id"), F.lit("none"))
    pings = with_folded_cell(dens.service_pings(lines))
    sketches = pings.groupBy("day", "hour", "i", "j").agg(F.hll_sketch_agg(car, F.lit(REGISTERS_LOG2)).alias("cars"))
    every = sketches.unionByName(file_days(lines), allowMissingColumns=True)
    by_day = every.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.parquet(out_path)


def area_unique_cars(
    spark: SparkSession, tables_dir: str, periods: tuple[int, ...] = (1, 7, 28), hours: tuple[int, int] = SERVICE_HOURS, store_path: str | None = None
) -> DataFrame:
    """Estimated different cars in each area's box of a day, over the ``periods`` of days that end with it.

    One row per area, period and file day on which the area has a box: (area_id, last_day, days, cars).  ``cars`` is null if the box
    covers no cell.  With ``store_path``, the folder that :func:`store_car_summaries` wrote, no ping is read.
    """
    if store_path is None:
        store_path = output_dir(spark, "car_summaries")
        store_car_summaries(spark, tables_dir, store_path)
    sketches = spark.read.schema(SUMMARIES).parquet(store_path)
    days = sketches.select("day").distinct()
    grid = DEFAULT_GRID
    rows = covered("lat_lo", "lat_hi", grid.lat_min, grid.n_rows, grid.step)
    columns = covered("lon_lo", "lon_hi", grid.lon_min, grid.n_cols, grid.step)
    edges = [edge.alias(name) for edge, name in zip((*rows, *columns), BOX)]
    boxes = parse_areas(boxes_by_day(read_table(spark, tables_dir, "area_versions"), days)).select("area_id", "day", *edges)
    covering = boxes.where(" AND ".join(f"{name} IS NOT NULL" for name in BOX))

    # First all hours of a cell, then all cells of a box, then all days of a period: each step merges what the last one left.
    merged = F.hll_union_agg("cars").alias("cars")
    by_cell = sketches.where(F.col("hour").between(*hours)).groupBy("day", "i", "j").agg(merged)
    cells = covering.select(*BOX).distinct().withColumn("i", F.explode(F.sequence("i0", "i1"))).withColumn("j", F.explode(F.sequence("j0", "j1")))
    by_box = cells.join(by_cell, ["i", "j"]).groupBy(*BOX, "day").agg(merged)
    asked = covering.select(*BOX, F.col("day").alias("last_day")).distinct().withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    within = asked.withColumn("day", F.explode(day_sequence(F.date_sub("last_day", F.col("days") - 1), F.col("last_day"))))
    counts = within.join(by_box, [*BOX, "day"]).groupBy(*BOX, "last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("cars")).alias("cars"))

    lines = boxes.withColumnRenamed("day", "last_day").withColumn("days", F.explode(F.array(*map(F.lit, periods))))
    found = lines.join(counts, [*BOX, "last_day", "days"], "left")
    return found.select("area_id", "last_day", "days", F.when(F.col("i0").isNotNull() & F.col("j0").isNotNull(), F.coalesce("cars", F.lit(0))).alias("cars"))
