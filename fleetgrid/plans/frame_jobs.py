"""Frame jobs: dense and packed frames, prefix sums, histograms, cell profiles, store readers, typical frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, EqualWidthBins
from fleetgrid.functions.times import weekday
from fleetgrid.operators import density as dens
from fleetgrid.operators import pings as pg
from fleetgrid.operators.frames import (
    SLOT_KEY,
    cells,
    days_between,
    densify,
    file_days,
    pack_frames as pack,
    slot_spine,
    summed_area,
)
from fleetgrid.operators.principal_frames import fit_principal_frames, pack_sparse, sample_like
from fleetgrid.operators.synthetic import sample_frames
from fleetgrid.operators.typical import dense_estimate, fit_typical_frame
from fleetgrid.plans.density_jobs import density_of_days
from fleetgrid.sources import store
from fleetgrid.sources.tables import fleet_lines
from fleetgrid.sources.workspace import ensure_checkpoint_dir, output_dir

BINS = EqualWidthBins()
TRAIN = ("2019-04-01", "2019-04-28")


def density_and_slots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Density of every delivered day, and all slots of these days."""
    lines = fleet_lines(spark, tables_dir, with_fleet=False)
    return dens.hourly_density(lines), slot_spine(file_days(lines))


def densify_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every stored slot with its density, 0 where no car was seen."""
    density, slots = density_and_slots(spark, tables_dir)
    return densify(density, slots, "cars")


def pack_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored frame as one row-major vector of 5742 doubles."""
    density, slots = density_and_slots(spark, tables_dir)
    return pack(density, slots, "cars")


def summed_area_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive 2-D prefix sum of every stored frame: (day, hour, i, j, cum_cars)."""
    density, slots = density_and_slots(spark, tables_dir)
    dense = densify(density, slots, "cars")
    return summed_area(dense, "cars", "cum_cars", SLOT_KEY).select(*SLOT_KEY, "i", "j", "cum_cars")


def _first_ping_bins(spark: SparkSession, tables_dir: str, bins: EqualWidthBins) -> DataFrame:
    pings = pg.timed_pings(fleet_lines(spark, tables_dir, with_fleet=False))
    first = pg.first_ping_per_car(pings)
    return first.select(*SLOT_KEY, "car_id", bins.bin_lat("lat").alias("a"), bins.bin_lon("lon").alias("b"))


def equal_width_histogram(spark: SparkSession, tables_dir: str, bins: EqualWidthBins = BINS) -> DataFrame:
    """Per (day, hour 0..23), a histogram of each car's first position on equal-width bins."""
    firsts = _first_ping_bins(spark, tables_dir, bins).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return firsts.groupBy(*SLOT_KEY, "a", "b").agg(F.count("*").alias("cars"))


def cumulative_car_distribution(spark: SparkSession, tables_dir: str, bins: EqualWidthBins = BINS,
                                min_cars: int = 2) -> DataFrame:
    """Per hour with at least ``min_cars`` cars, the joint cumulative count over equal-width bins."""
    firsts = _first_ping_bins(spark, tables_dir, bins)
    # Cars are counted before clipping to the bin box.
    kept = firsts.groupBy(*SLOT_KEY).agg(F.count("*").alias("n")).where(F.col("n") >= min_cars).select(*SLOT_KEY)
    inside = firsts.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    hist = inside.groupBy(*SLOT_KEY, F.col("a").alias("i"), F.col("b").alias("j")).agg(F.count("*").alias("cars"))
    dense = densify(hist, kept, "cars", grid=bins.shape)
    cum = summed_area(dense, "cars", "cum_cars", SLOT_KEY)
    return cum.select(
        *SLOT_KEY, F.col("i").alias("a"), F.col("j").alias("b"),
        bins.lat_center("i").alias("lat_center"), bins.lon_center("j").alias("lon_center"),
        "cum_cars",
    )


def cell_activity_profile(spark: SparkSession, tables_dir: str, first_hour: int = 9) -> DataFrame:
    """Per grid cell across all stored slots: mean cars, peak, share of busy slots and peak hour."""
    density, slots = density_and_slots(spark, tables_dir)
    n_slots = float(slots.count())
    by_hour = density.groupBy("i", "j", "hour").agg(F.sum("cars").alias("total"), F.max("cars").alias("peak"),
                                                   F.count("*").alias("busy"))
    per_cell = by_hour.groupBy("i", "j").agg(
        F.sum("total").alias("total"),
        F.max("peak").alias("max_cars"),
        F.sum("busy").alias("busy"),
        # Largest total wins; on ties the smallest hour (largest -hour).
        F.max(F.struct("total", (-F.col("hour")).alias("neg_hour"))).alias("best"),
    )
    # Both sides hold at most one row per grid cell.
    joined = cells(spark, DEFAULT_GRID).join(F.broadcast(per_cell), ["i", "j"], "left")
    return joined.select(
        "i", "j",
        (F.coalesce("total", F.lit(0)) / F.lit(n_slots)).alias("mean_cars"),
        F.coalesce("max_cars", F.lit(0)).cast("bigint").alias("max_cars"),
        (F.coalesce("busy", F.lit(0)) / F.lit(n_slots)).alias("busy_share"),
        F.coalesce(-F.col("best.neg_hour"), F.lit(first_hour)).cast("int").alias("peak_hour"),
    )


# -- store readers ------------------------------------------------------------

def list_stored_slots(spark: SparkSession, store_path: str) -> DataFrame:
    """Every stored hour of every stored day with its number of non-empty cells."""
    return store.read_slots(spark, store_path)


def fetch_frame(spark: SparkSession, store_path: str, day: str, hour: int) -> DataFrame:
    """All cells (i, j, cars) of one stored slot; no rows when the slot is not in the manifest.

    The day filter prunes partitions and the hour filter is pushed into the
    Parquet scan.
    """
    slots = store.read_slots(spark, store_path, day, day).where(F.col("hour") == hour).select(*SLOT_KEY)
    density = store.read_density(spark, store_path, day, day).where(F.col("hour") == hour)
    return densify(density, slots, "cars").select("i", "j", "cars")


def scan_density_range(spark: SparkSession, store_path: str, first_day: str | None = None,
                       last_day: str | None = None) -> DataFrame:
    """Dense stored frames of a day range with weekday: (day, hour, weekday, i, j, cars)."""
    slots = store.read_slots(spark, store_path, first_day, last_day).select(*SLOT_KEY)
    density = store.read_density(spark, store_path, first_day, last_day)
    dense = densify(density, slots, "cars")
    return dense.select(*SLOT_KEY, weekday("day").alias("weekday"), "i", "j", "cars")


# -- typical frame ------------------------------------------------------------

def _typical(spark: SparkSession, tables_dir: str, steps: int, train, store_path: str | None):
    return fit_typical_frame(density_of_days(spark, tables_dir, *train, store_path), slot_spine(days_between(spark, *train)), steps)


def forecast_typical_frame(spark: SparkSession, tables_dir: str, steps: int = 10, train=TRAIN,
                           store_path: str | None = None) -> DataFrame:
    """One typical frame for all slots: the geometric median of training frames after ``steps`` steps."""
    return dense_estimate(_typical(spark, tables_dir, steps, train, store_path))


def training_loss_curve(spark: SparkSession, tables_dir: str, steps: int = 10, train=TRAIN,
                        store_path: str | None = None) -> DataFrame:
    """Mean per-frame RMSE of the typical-frame estimate after each reweighting step 0..steps."""
    return _typical(spark, tables_dir, steps, train, store_path).losses


# -- synthetic frames ---------------------------------------------------------

def sample_synthetic_frames(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                            n_samples: int = 16, seed: int = 0) -> DataFrame:
    """Draw synthetic frames cell by cell from hashed past slots and store them as a table."""
    out_path = out_path or output_dir(spark, "synthetic_frames")
    density, slots = density_and_slots(spark, tables_dir)
    samples = sample_frames(density, slots, n_samples, seed)
    samples.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def sample_correlated_frames(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                             n_samples: int = 1000, seed: int = 0) -> DataFrame:
    """Draw synthetic frames whose cells rise and fall together as in history, and store their non-empty cells."""
    out_path = out_path or output_dir(spark, "correlated_frames")
    ensure_checkpoint_dir(spark)
    frames = pack_sparse(*density_and_slots(spark, tables_dir)).checkpoint()
    samples = sample_like(frames, fit_principal_frames(frames, seed=seed), n_samples, seed)
    samples.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(samples.schema).parquet(out_path)
