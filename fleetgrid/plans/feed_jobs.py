"""Reports on the ping feed: lines lost on the way to the density count, skew, and flows between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.functions.times import file_day_of, parse_ping_time
from fleetgrid.operators.density import distinct_pings
from fleetgrid.operators.pings import SERVICE_HOURS, valid_fix, with_folded_cell
from fleetgrid.sources.tables import LINE_KEY, fleet_lines
from fleetgrid.sources.workspace import ensure_checkpoint_dir

OUTCOMES = ["no_fix", "bad_time", "other_day", "off_hours", "off_grid", "counted"]


def ping_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fleet and file day, how many delivered lines reach the density count and why the others don't.

    A line delivered again counts as ``repeated``; any other line falls under the first outcome that applies.
    """
    grid = DEFAULT_GRID
    file_day, ts = file_day_of("source_file"), F.col("ts")
    on_grid = F.coalesce(grid.raw_in_grid(grid.raw_i("lat"), grid.raw_j("lon")), F.lit(False))
    outcome = (
        F.when(~F.coalesce(valid_fix(), F.lit(False)), "no_fix")
        .when(ts.isNull(), "bad_time")
        .when(~F.to_date(ts).eqNullSafe(file_day), "other_day")
        .when(~F.hour(ts).between(*SERVICE_HOURS), "off_hours")
        .when(~on_grid, "off_grid")
        .otherwise("counted")
    )
    lines = fleet_lines(spark, tables_dir).withColumn("ts", parse_ping_time("date_time", trim=True))
    each = lines.groupBy("fleet", *LINE_KEY, outcome.alias("outcome")).agg(F.count("*").alias("n"))
    return each.groupBy("fleet", file_day.alias("file_day")).agg(
        F.sum("n").alias("delivered"),
        (F.sum("n") - F.count("*")).alias("repeated"),
        *(F.count_if(F.col("outcome") == x).alias(x) for x in OUTCOMES),
    )


def density_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and visits of every car and every cell per day, with their shares of the day."""
    ensure_checkpoint_dir(spark)
    pings = distinct_pings(fleet_lines(spark, tables_dir, with_fleet=False), "car_id")
    visits = with_folded_cell(pings.groupBy("day", "hour", "car_id", "qi", "qj").agg(F.count("*").alias("pings")))
    # Both kinds come from one pass; grouping() tells a null car id from a cell's row.
    sides = visits.groupingSets([["day", "car_id"], ["day", "i", "j"]], "day", "car_id", "i", "j")
    counts = sides.agg(
        F.when(F.grouping("car_id") == 1, "cell").otherwise("car").alias("kind"),
        F.sum("pings").alias("pings"), F.count("*").alias("visits"),
    ).checkpoint()
    days = counts.where("kind = 'car'").groupBy("day").agg(F.sum("pings").alias("all_pings"), F.sum("visits").alias("all_visits"))
    # One row per calendar day.
    return counts.join(F.broadcast(days), "day").select(
        "day", "kind", "car_id", "i", "j", "pings", "visits",
        (F.col("pings") / F.col("all_pings")).alias("ping_share"), (F.col("visits") / F.col("all_visits")).alias("visit_share"),
    )


def cell_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of cars from one grid cell to another per service hour, and the distinct cars that made them.

    A car's pings are put in order within each minute, and then its minutes, of which a day has a fixed number,
    so that a car with very many pings is never sorted in one task.  Lines without a car id name no car.
    """
    minute, flow = ["day", "car_id", "hour", "minute"], ["from_i", "from_j", "to_i", "to_j"]
    lines = fleet_lines(spark, tables_dir, with_fleet=False)
    order = ["ts", *LINE_KEY, "qi", "qj"]
    pings = distinct_pings(lines, "car_id", "ts", F.minute("ts").alias("minute"), together=minute, order=order).where("car_id IS NOT NULL")
    in_minute = Window.partitionBy(*minute).orderBy(*order)
    steps = with_folded_cell(pings).select(
        *minute, F.lag("i").over(in_minute).alias("from_i"), F.lag("j").over(in_minute).alias("from_j"),
        F.col("i").alias("to_i"), F.col("j").alias("to_j"), F.lead("i").over(in_minute).isNull().alias("is_last"),
    )
    is_first, is_last, moved = F.col("from_i").isNull(), F.col("is_last"), F.expr("from_i != to_i OR from_j != to_j")
    # A minute's first ping follows the last one of the car's minute before.  Moves inside a minute are known by now
    # and stay apart by minute, so that only two pings a minute are put in the order of a car's day.
    inside = F.when(~is_first & ~is_last, F.struct("hour", "minute"))
    in_day = Window.partitionBy("day", "car_id", inside).orderBy("hour", "minute", ~is_first)
    before = {f"from_{x}": F.coalesce(f"from_{x}", F.lag(f"to_{x}").over(in_day)) for x in ("i", "j")}
    moves = steps.where(is_first | is_last | moved).withColumns(before).where(moved)
    by_car = moves.groupBy("day", "hour", "car_id", *flow).count()
    return by_car.groupBy("day", "hour", *flow).agg(F.sum("count").alias("moves"), F.count("*").alias("cars"))
