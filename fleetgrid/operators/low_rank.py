"""Low-rank frames: forecasts for contexts that were never seen.

A context is a weekday, an hour and dry or wet weather.  Mean frames need past slots of the very context.  Here the
expected frame of a context is a sum of a few patterns over cells, and how strong each pattern is follows from the
hour, the weekday and the weather separately.  So a context without any past slot is forecast from slots that share
some of these, and noise in single cells is evened out.

Patterns and strengths are fitted by turns, each by least squares with the other held fixed.  The data are one row
per cell with its cars summed by context, however many days there are.  A turn is one pass over these rows; the driver
holds the strengths, one line per calendar feature.  Several fits, each without some contexts, share every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.frames import SLOT_KEY
from fleetgrid.operators.pings import SERVICE_HOURS

HOURS = np.arange(SERVICE_HOURS[0], SERVICE_HOURS[1] + 1)
DRY, WET, UNKNOWN = 1, 0, 2
WEEKEND = 5
# Every context in a fixed order: (weekday, hour, weather).
CONTEXTS = np.stack(np.meshgrid(np.arange(7), HOURS, [WET, DRY, UNKNOWN], indexing="ij"), -1).reshape(-1, 3)


def context_number() -> Column:
    """Place in ``CONTEXTS`` of a row with weekday, hour and is_dry, null if the weather is unknown."""
    place = (F.col("weekday") * len(HOURS) + F.col("hour") - int(HOURS[0])) * 3 + F.coalesce("is_dry", F.lit(UNKNOWN))
    return place.cast("int")


def calendar_features() -> np.ndarray:
    """One line per context: a constant, and 0 or 1 for each hour, weekday, known weather and hour of the weekend."""
    weekday, hour, weather = CONTEXTS.T
    at_hour = hour[:, None] == HOURS
    parts = [np.ones((len(CONTEXTS), 1)), at_hour, weekday[:, None] == np.arange(7), weather[:, None] == [DRY, WET], at_hour & (weekday >= WEEKEND)[:, None]]
    return np.hstack(parts).astype(float)


@dataclass(frozen=True)
class ContextSums:
    """Cars of every cell by context: rows (i, j, sums) of ``cells``, and the number of slots of each context."""

    cells: DataFrame
    n_slots: np.ndarray


def sum_by_context(density: DataFrame, slots: DataFrame) -> ContextSums:
    """Sum sparse density (day, hour, i, j, cars) over ``slots`` (day, hour, weekday, is_dry) of the same context.

    Cells without any car have no row.  A row holds one sum per context at most.
    """
    numbered = slots.select(*SLOT_KEY, context_number().alias("context"))
    n_slots = np.zeros(len(CONTEXTS))
    for row in numbered.groupBy("context").count().collect():
        n_slots[row.context] = row["count"]
    sums = density.join(numbered, SLOT_KEY).groupBy("i", "j", "context").agg(F.sum("cars").alias("cars"))
    cells = sums.groupBy("i", "j").agg(F.collect_list(F.struct("context", "cars")).alias("sums"))
    return ContextSums(cells.checkpoint(), n_slots)


def _dense(column: pa.Array) -> np.ndarray:
    """Sums of each cell as one line with a value for every context."""
    sums = np.zeros((len(column), len(CONTEXTS)))
    entries = column.flatten()
    sums[np.repeat(np.arange(len(column)), column.value_lengths()), entries.field("context")] = entries.field("cars")
    return sums


@dataclass(frozen=True)
class LowRankFrames:
    """Strength of each pattern in every context, for each fit: (fits, contexts, rank), and what each fit has seen."""

    strengths: np.ndarray
    used: np.ndarray
    n_slots: np.ndarray

    def patterns(self, sums: np.ndarray, fit: int) -> np.ndarray:
        """Best weights of the patterns in each cell, given its sums: (cells, rank)."""
        u = self.strengths[fit]
        inner = (u * (self.used[fit] * self.n_slots)[:, None]).T @ u
        return (sums * self.used[fit]) @ u @ np.linalg.pinv(inner)


def fit_low_rank(data: ContextSums, used: np.ndarray, rank: int = 2, turns: int = 10, ridge: float = 1.0, seed: int = 0) -> LowRankFrames:
    """Fit low-rank frames once for each line of ``used``, which tells the contexts that a fit may see.

    ``ridge`` pulls the strengths of rarely seen features towards zero.  Contexts that a fit may not see play no part in it.
    """
    features, fits = calendar_features(), len(used)
    seen = (used * data.n_slots)[:, :, None]
    gram = features.T @ (seen * features) + ridge * np.eye(features.shape[1])
    weights = np.random.default_rng(seed).normal(size=(fits, features.shape[1], rank))

    for _ in range(turns):
        model = LowRankFrames(features @ weights, used, data.n_slots)

        def turn(batches: Iterator[pa.RecordBatch], model: LowRankFrames = model) -> Iterator[pa.RecordBatch]:
            right, square = np.zeros((fits, len(CONTEXTS), rank)), np.zeros((fits, rank, rank))
            for batch in batches:
                sums = _dense(batch["sums"])
                for fit in range(fits):
                    v = model.patterns(sums, fit)
                    right[fit] += (sums * used[fit]).T @ v
                    square[fit] += v.T @ v
            yield pa.RecordBatch.from_pydict({"right": [right.tobytes()], "square": [square.tobytes()]})

        parts = data.cells.select("sums").mapInArrow(turn, "right binary, square binary").collect()
        right = sum((np.frombuffer(p.right).reshape(fits, -1, rank) for p in parts), np.zeros((fits, len(CONTEXTS), rank)))
        square = sum((np.frombuffer(p.square).reshape(fits, rank, rank) for p in parts), np.zeros((fits, rank, rank)))
        weights = np.linalg.solve(gram, features.T @ right) @ np.linalg.pinv(square)
    return LowRankFrames(features @ weights, used, data.n_slots)


def forecast_unused(cells: DataFrame, model: LowRankFrames) -> DataFrame:
    """Sparse forecasts of every context by the fit that has not seen it: (context, i, j, prediction, calendar).

    No two fits may leave out the same context.  ``prediction`` is rounded and never negative.  ``calendar`` is the mean, rounded down,
    over the slots that the fit has seen of the same weekday and hour, or of the hour if there are none.
    """
    weekday, hour, _ = CONTEXTS.T
    same_hour = hour[:, None] == hour
    same = same_hour & (weekday[:, None] == weekday)

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _dense(batch["sums"])
            for fit, used in enumerate(model.used):
                wanted = np.flatnonzero(~used & (model.n_slots > 0))
                low_rank = np.maximum(np.rint(model.patterns(sums, fit) @ model.strengths[fit][wanted].T), 0)
                seen = used * model.n_slots
                pool = np.where((same[wanted] @ seen > 0)[:, None], same[wanted], same_hour[wanted]) & used
                calendar = (sums @ pool.T) // np.maximum(pool @ seen, 1)
                cell, k = np.nonzero((low_rank > 0) | (calendar > 0))
                columns = [wanted[k], batch["i"].to_numpy()[cell], batch["j"].to_numpy()[cell], low_rank[cell, k], calendar[cell, k]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in columns], names)

    names = ["context", "i", "j", "prediction", "calendar"]
    return cells.select("i", "j", "sums").mapInArrow(forecast, ", ".join(f"{name} int" for name in names))
