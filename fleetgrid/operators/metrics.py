"""Forecast errors: region RMSE per slot, their mean, whole-frame RMSE and MSE, residuals, logit loss.

Frames are sparse (absent cells are 0), so whole-frame errors join forecast
and actual with a full outer join on the cell and take the grid size as the
denominator, never a count of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.operators.frames import SLOT_KEY

CELL_KEY = ["day", "hour", "i", "j"]


def region_rmse(predicted: DataFrame, actual: DataFrame, slots: DataFrame, area_counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per slot of ``slots``: n_areas and rmse = sqrt(mean over areas of (predicted - actual)^2).

    An area reads one cell, so errors are worked out per cell and weighted by the number of areas there.
    ``predicted`` (day, hour, i, j, prediction) and ``actual`` (day, hour, i, j, cars) are sparse; ``area_counts``
    holds (i, j, n_areas) for cells that areas read, at most as many as the grid has.  Without any, no slot is
    scored.  ``by`` names further key columns that all but ``area_counts`` have.
    """
    n_areas = area_counts.agg(F.sum("n_areas")).first()[0] or 0
    cell, slot = [*by, *CELL_KEY], [*by, *SLOT_KEY]
    both = predicted.select(*cell, F.col("prediction").cast("bigint").alias("e")).unionByName(
        actual.select(*cell, (-F.col("cars")).cast("bigint").alias("e"))
    )
    errors = both.join(F.broadcast(area_counts), ["i", "j"]).groupBy(*cell, "n_areas").agg(F.sum("e").alias("e"))
    sums = errors.groupBy(*slot).agg(F.sum(F.col("n_areas") * F.col("e") * F.col("e")).alias("squares"))
    return slots.select(*slot).where(F.lit(n_areas > 0)).join(sums, slot, "left").select(
        *slot, F.lit(n_areas).cast("bigint").alias("n_areas"),
        F.sqrt(F.coalesce("squares", F.lit(0)) / F.lit(float(max(n_areas, 1)))).alias("rmse"),
    )


def mean_of_slots(per_slot: DataFrame, model: str) -> DataFrame:
    """(model, n_slots, mean_rmse): plain mean of per-slot RMSE values."""
    return per_slot.agg(F.count("*").alias("n_slots"), F.avg("rmse").alias("mean_rmse")).select(
        F.lit(model).alias("model"), "n_slots", "mean_rmse"
    )


def residuals(predicted: DataFrame, actual: DataFrame, slots: DataFrame) -> DataFrame:
    """(day, hour, i, j, predicted, actual, residual) where either side is non-zero, for slots in ``slots``."""
    p = predicted.select(*CELL_KEY, F.col(predicted.columns[-1]).cast("bigint").alias("predicted")).where("predicted != 0")
    a = actual.select(*CELL_KEY, F.col("cars").cast("bigint").alias("actual")).where("actual != 0")
    both = p.join(a, CELL_KEY, "full").join(slots.select(*SLOT_KEY), SLOT_KEY, "left_semi")
    pv = F.coalesce("predicted", F.lit(0)).cast("bigint")
    av = F.coalesce("actual", F.lit(0)).cast("bigint")
    return both.select(*CELL_KEY, pv.alias("predicted"), av.alias("actual"), (pv - av).alias("residual"))


def squared_error_per_slot(res: DataFrame, slots: DataFrame) -> DataFrame:
    """(day, hour, sse) for every slot of ``slots``, 0 for a slot without any non-zero cell."""
    sse = res.groupBy(*SLOT_KEY).agg(F.sum(F.col("residual") * F.col("residual")).alias("sse"))
    return slots.select(*SLOT_KEY).join(sse, SLOT_KEY, "left").select(
        *SLOT_KEY, F.coalesce("sse", F.lit(0)).cast("double").alias("sse")
    )


def frame_rmse(res: DataFrame, slots: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(day, hour, rmse) over all cells of the grid for every slot of ``slots``."""
    per = squared_error_per_slot(res, slots)
    return per.select(*SLOT_KEY, F.sqrt(F.col("sse") / F.lit(float(grid.n_cells))).alias("rmse"))


def grid_mse(res: DataFrame, slots: DataFrame, model: str, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(model, mse): squared error over all slots and cells / (cells x slots)."""
    per = squared_error_per_slot(res, slots)
    return per.agg((F.sum("sse") / (F.count("*") * F.lit(float(grid.n_cells)))).alias("mse")).select(
        F.lit(model).alias("model"), "mse"
    )


def sigmoid_cross_entropy(logit: str, label: float):
    """Numerically stable sigmoid cross-entropy of a logit column against a constant label."""
    z = F.col(logit)
    return F.greatest(z, F.lit(0.0)) - z * F.lit(label) + F.log1p(F.exp(-F.abs(z)))


def logit_loss(scores: DataFrame, *by: str, smooth: float = 0.1) -> DataFrame:
    """Discriminator and generator losses from (is_real, logit) rows, for each value of the columns ``by``.

    real: mean cross-entropy of real logits against label 1, scaled by
    1 - smooth; fake: of synthetic logits against label 0; total = real +
    fake; generator: of synthetic logits against label 1, scaled by 1 - smooth.
    """
    scale = F.lit(1.0 - smooth)
    real = F.avg(F.when(F.col("is_real") == 1, sigmoid_cross_entropy("logit", 1.0))) * scale
    fake = F.avg(F.when(F.col("is_real") == 0, sigmoid_cross_entropy("logit", 0.0)))
    gen = F.avg(F.when(F.col("is_real") == 0, sigmoid_cross_entropy("logit", 1.0))) * scale
    return scores.groupBy(*by).agg(real.alias("real_loss"), fake.alias("fake_loss"), gen.alias("generator_loss")).select(
        *by, "real_loss", "fake_loss", (F.col("real_loss") + F.col("fake_loss")).alias("total_loss"), "generator_loss"
    )
