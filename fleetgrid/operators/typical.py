"""A typical frame: the geometric median of training frames by Weiszfeld reweighting.

Frames are dense vectors over all grid cells, but only their non-zero cells
are stored.  The squared distance of a frame f to the estimate e is
``|e|^2 + sum over f's non-zero cells of (f^2 - 2 e f)``, so each step needs
only the sparse rows, the estimate (one row per cell at most) and one weight
per frame.  Each step's estimate is checkpointed, keeping the plan of step k
as small as that of step 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.operators.frames import SLOT_KEY, cells
from fleetgrid.sources.workspace import ensure_checkpoint_dir

MIN_DISTANCE = 1e-9


@dataclass
class TypicalFrameFit:
    estimate: DataFrame  # (i, j, estimate) for cells with a non-zero estimate
    losses: DataFrame  # (step, loss)


def _distances(frames: DataFrame, slots: DataFrame, est: DataFrame, norm2: float) -> DataFrame:
    """(day, hour, d2): squared Euclidean distance of every frame to the estimate."""
    # The estimate has at most one row per grid cell, so it is broadcast.
    joined = frames.join(F.broadcast(est), ["i", "j"], "left")
    e = F.coalesce("estimate", F.lit(0.0))
    v = F.col("cars").cast("double")
    cross = joined.groupBy(*SLOT_KEY).agg(F.sum(v * v - F.lit(2.0) * e * v).alias("s"))
    return slots.join(cross, SLOT_KEY, "left").select(
        *SLOT_KEY, F.greatest(F.lit(norm2) + F.coalesce("s", F.lit(0.0)), F.lit(0.0)).alias("d2")
    )


def _loss(d2: DataFrame, step: int, grid: GridSpec) -> DataFrame:
    """Mean over frames of the per-frame RMSE over all cells."""
    return d2.agg(F.avg(F.sqrt(F.col("d2") / F.lit(float(grid.n_cells)))).alias("loss")).select(
        F.lit(step).alias("step"), "loss"
    )


def fit_typical_frame(frames: DataFrame, slots: DataFrame, steps: int = 10,
                      grid: GridSpec = DEFAULT_GRID) -> TypicalFrameFit:
    """Weiszfeld steps from the cellwise mean; ``frames`` is sparse (day, hour, i, j, cars).

    ``slots`` lists every training frame, empty ones included.  Step 0 is the
    mean frame; each step weights frames by 1 / max(distance, 1e-9) and takes
    the weighted cellwise mean.
    """
    spark = frames.sparkSession
    ensure_checkpoint_dir(spark)
    slots = slots.select(*SLOT_KEY).checkpoint()
    frames = frames.join(slots, SLOT_KEY, "left_semi").select(*SLOT_KEY, "i", "j", "cars").checkpoint()
    n_frames = slots.count()
    est = frames.groupBy("i", "j").agg((F.sum("cars") / F.lit(float(n_frames))).alias("estimate")).checkpoint()
    losses = []
    for step in range(steps + 1):
        norm2 = est.agg(F.sum(F.col("estimate") * F.col("estimate"))).first()[0] or 0.0
        d2 = _distances(frames, slots, est, norm2).checkpoint()
        losses.append(_loss(d2, step, grid))
        if step == steps:
            break
        weights = d2.select(*SLOT_KEY, (F.lit(1.0) / F.greatest(F.sqrt("d2"), F.lit(MIN_DISTANCE))).alias("w")).checkpoint()
        total_w = weights.agg(F.sum("w")).first()[0]
        # One weight per training frame: bounded by the training period.
        weighted = frames.join(F.broadcast(weights), SLOT_KEY)
        est = weighted.groupBy("i", "j").agg(
            (F.sum(F.col("w") * F.col("cars")) / F.lit(total_w)).alias("estimate")
        ).checkpoint()
    loss_df = losses[0]
    for part in losses[1:]:
        loss_df = loss_df.unionByName(part)
    return TypicalFrameFit(est, loss_df)


def dense_estimate(fit: TypicalFrameFit, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(i, j, estimate, prediction) for every grid cell; prediction truncates toward zero."""
    all_cells = cells(fit.estimate.sparkSession, grid)
    joined = all_cells.join(F.broadcast(fit.estimate), ["i", "j"], "left")
    e = F.coalesce("estimate", F.lit(0.0))
    return joined.select("i", "j", e.alias("estimate"), e.cast("int").alias("prediction"))
