"""Target-area and weather jobs: parsed areas, their cells, area density, area-slot pairs, weather codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.functions.times import day_sequence, hour_sequence
from fleetgrid.operators import density as dens
from fleetgrid.operators.frames import SLOT_KEY, densify, file_days, frame_entries, slot_spine, summed_area
from fleetgrid.operators.regions import area_cells, area_positions, covered, parse_areas, values_at_areas, with_cells
from fleetgrid.operators.weather import weather_day_codes as day_codes
from fleetgrid.sources.tables import fleet_lines, read_table
from fleetgrid.sources.workspace import ensure_checkpoint_dir

HORIZON = ("2019-05-06", "2019-05-19")


def scan_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target areas with both coordinate ranges parsed into numbers."""
    areas = parse_areas(read_table(spark, tables_dir, "forecast_areas"))
    return areas.select("area_id", "district", "area_name", "lat_lo", "lat_hi", "lon_lo", "lon_hi")


def region_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target area's centre and lower-corner grid cells (null off the grid)."""
    return area_cells(read_table(spark, tables_dir, "forecast_areas"))


def regions_by_slots(spark: SparkSession, tables_dir: str, first_day: str = HORIZON[0], last_day: str = HORIZON[1],
                     hours: tuple[int, int] = (9, 22)) -> DataFrame:
    """Every target area paired with every slot of a period.

    Each area row generates its own slots, so no join is needed.
    """
    areas = read_table(spark, tables_dir, "forecast_areas")
    days = day_sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return areas.select(
        "area_id", "district", "area_name",
        F.explode(days).alias("day"),
    ).select("*", F.explode(hour_sequence(*hours)).alias("hour"))


def _area_density(spark: SparkSession, tables_dir: str, lookup: str) -> DataFrame:
    lines = fleet_lines(spark, tables_dir, with_fleet=False)
    density = dens.hourly_density(lines)
    slots = slot_spine(file_days(lines))
    positions = area_positions(area_cells(read_table(spark, tables_dir, "forecast_areas")), lookup)
    return values_at_areas(frame_entries(density, slots, "cars"), positions, "cars").select("area_id", *SLOT_KEY, "cars")


def region_density_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's density in every stored slot at the cell holding its centre (null off the grid)."""
    return _area_density(spark, tables_dir, "center")


def region_density_corner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's density in every stored slot at the cell holding its lower corner (null off the grid)."""
    return _area_density(spark, tables_dir, "corner")


def boxes_by_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """The box each area has on each of ``days``: (area_id, day, latitude_range, longitude_range).

    Of several versions that hold on a day, the one with the latest ``valid_from`` counts, then the greatest id.
    """
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    begin, end = F.greatest("valid_from", first), F.least(F.coalesce("valid_to", last), last)
    held = versions.select("*", F.explode(F.when(begin <= end, day_sequence(begin, end))).alias("day")).join(days, "day", "left_semi")
    box = F.max_by(F.struct("latitude_range", "longitude_range"), F.struct("valid_from", "version_id")).alias("box")
    return held.groupBy("area_id", "day").agg(box).select("area_id", "day", "box.*")


def area_density_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars summed over all cells that an area's box of the day covers, beside those of its centre cell.

    Sums are read off the frames' prefix sums at the corners of a box, so a box costs four reads, however large it is.
    """
    grid = DEFAULT_GRID
    lines = fleet_lines(spark, tables_dir, with_fleet=False)
    ensure_checkpoint_dir(spark)
    days = file_days(lines).checkpoint()
    i0, i1 = covered("lat_lo", "lat_hi", grid.lat_min, grid.n_rows, grid.step)
    j0, j1 = covered("lon_lo", "lon_hi", grid.lon_min, grid.n_cols, grid.step)
    boxes = with_cells(boxes_by_day(read_table(spark, tables_dir, "area_versions"), days))
    boxes = boxes.select("*", i0.alias("i0"), i1.alias("i1"), j0.alias("j0"), j1.alias("j1"))
    n_cells = F.coalesce((F.col("i1") - F.col("i0") + 1) * (F.col("j1") - F.col("j0") + 1), F.lit(0)).cast("int")

    def read(i, j, sign, center=False):
        return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(sign).alias("sign"), F.lit(center).alias("center"))

    i0, i1, j0, j1 = (F.col(x) for x in ("i0", "i1", "j0", "j1"))
    # A read of weight 0, at a cell that differs between areas, gives every area a row per slot.
    spot = F.pmod(F.hash("area_id"), F.lit(grid.n_cells))
    reads = F.array(
        read(grid.i_of(spot), grid.j_of(spot), 0),
        read(i1, j1, 1), read(i0 - 1, j1, -1), read(i1, j0 - 1, -1), read(i0 - 1, j0 - 1, 1),
        read(F.col("center_i"), F.col("center_j"), 0, True),
    )
    wanted = boxes.select("area_id", "day", n_cells.alias("n_cells"), F.explode(reads).alias("at"))
    wanted = wanted.select("area_id", "day", "n_cells", "at.*").where("(sign = 0 OR n_cells > 0) AND i >= 0 AND j >= 0")
    dense = summed_area(densify(dens.hourly_density(lines), slot_spine(days), "cars"), "cars", "cum_cars", SLOT_KEY)
    return wanted.join(dense, ["day", "i", "j"]).groupBy("area_id", "day", "hour", "n_cells").agg(
        F.sum(F.when(F.col("n_cells") > 0, F.col("sign") * F.col("cum_cars"))).alias("cars_sum"),
        F.max(F.when(F.col("center"), F.col("cars"))).alias("cars_center"),
    )


def weather_day_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per weather date: trimmed condition, dry flag and rain flag."""
    return day_codes(read_table(spark, tables_dir, "weather_log"))


def weather_gaps(spark: SparkSession, tables_dir: str, ahead_days: int = 14) -> DataFrame:
    """Service days whose weather is missing or an unknown term: every file day and the next ``ahead_days``."""
    listing = read_table(spark, tables_dir, "shard_files")
    file_day = listing.select(F.col("file_day").alias("day")).distinct()
    last = listing.agg(F.max("file_day").alias("last"))
    ahead = last.select(F.explode(day_sequence(F.date_add("last", 1), F.date_add("last", ahead_days))).alias("day"))
    days = file_day.unionByName(ahead).distinct()
    codes = day_codes(read_table(spark, tables_dir, "weather_log")).withColumnRenamed("date", "day")
    joined = days.join(codes.withColumn("logged", F.lit(True)), "day", "left")
    reason = F.when(F.col("logged").isNull(), "missing").when(F.col("is_dry").isNull(), "unknown_term")
    return joined.select("day", reason.alias("reason"), F.col("weather_condition").alias("condition")).where(
        F.col("reason").isNotNull()
    )
