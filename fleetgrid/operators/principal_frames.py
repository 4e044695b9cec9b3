"""Synthetic frames whose cells rise and fall together, drawn from the principal patterns of past frames.

A frame is its mean and a few patterns over cells, each with a score, and the chance of single cars coming or not.  A new
frame takes the scores of a past one, moved a little, and draws every cell's cars anew around what they say.

The patterns are found by orthogonal iteration: each turn is one pass over the frames, which adds up a table of
cells x patterns.  No table of cells x cells is made, and the driver holds patterns only, however many frames there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID, GridSpec
from fleetgrid.operators.frames import SLOT_KEY
from fleetgrid.operators.synthetic import hashed_uniform, number_slots

FRAMES_AT_ONCE = 256


def pack_sparse(density: DataFrame, slots: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """(day, hour, cells) with the (pos, cars) of every cell with cars; an empty frame has null."""
    cell = F.struct(grid.position("i", "j").cast("int").alias("pos"), F.col("cars").cast("double").alias("cars"))
    frames = density.groupBy(*SLOT_KEY).agg(F.collect_list(cell).alias("cells"))
    return slots.select(*SLOT_KEY).join(frames, SLOT_KEY, "left")


def _dense(column: pa.Array, n_cells: int) -> Iterator[np.ndarray]:
    """Frames as rows of all cells, a few at a time."""
    for start in range(0, len(column), FRAMES_AT_ONCE):
        part = column.slice(start, FRAMES_AT_ONCE)
        frames, entries = np.zeros((len(part), n_cells)), part.flatten()
        line = np.repeat(np.arange(len(part)), part.value_lengths().fill_null(0))
        frames[line, entries.field("pos")] = entries.field("cars")
        yield frames


def _added_up(frames: DataFrame, work, shape: tuple[int, ...], n_cells: int) -> np.ndarray:
    """The sum over all frames of ``work`` (some frames as rows -> an array of ``shape``)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for some in _dense(batch["cells"], n_cells):
                total += work(some)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = frames.select("cells").mapInArrow(add, "total binary").toLocalIterator()
    return sum((np.frombuffer(part.total).reshape(shape) for part in parts), np.zeros(shape))


@dataclass(frozen=True)
class PrincipalFrames:
    """Mean frame, patterns (cells x rank), and the factor that keeps each cell's mean although no cell falls below 0."""

    mean: np.ndarray
    patterns: np.ndarray
    level: np.ndarray

    def scores(self, frames: np.ndarray) -> np.ndarray:
        return (frames - self.mean) @ self.patterns

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Cars to expect in every cell of frames with these scores."""
        return np.maximum(self.mean + scores @ self.patterns.T, 0) * self.level


def fit_principal_frames(frames: DataFrame, rank: int = 8, turns: int = 8, seed: int = 0, grid: GridSpec = DEFAULT_GRID) -> PrincipalFrames:
    """Mean and leading patterns of packed frames (:func:`pack_sparse`)."""
    n, n_cells = max(frames.count(), 1), grid.n_cells
    mean = _added_up(frames, lambda some: some.sum(0), (n_cells,), n_cells) / n
    patterns = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_cells, rank)))[0]
    for _ in range(turns):
        now = PrincipalFrames(mean, patterns, np.ones(n_cells))
        moved = _added_up(frames, lambda some, now=now: (some - now.mean).T @ now.scores(some), patterns.shape, n_cells)
        patterns = np.linalg.qr(moved)[0]
    # A cell that was always empty has no part in any pattern and stays empty.
    patterns = patterns * (mean > 0)[:, None]
    now = PrincipalFrames(mean, patterns, np.ones(n_cells))
    expected = _added_up(frames, lambda some: now.expected(now.scores(some)).sum(0), (n_cells,), n_cells) / n
    return PrincipalFrames(mean, patterns, np.divide(mean, expected, out=np.zeros(n_cells), where=expected > 0))


def sample_like(frames: DataFrame, model: PrincipalFrames, n_samples: int, seed: int = 0, move: float = 0.3, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """New frames (sample, i, j, cars), numbered from 0, without their empty cells.

    Each starts from the scores of a past frame, chosen by a hash of its number, which are moved at random by ``move`` times
    their spread and drawn in towards the mean, so that scores spread as they did.  The same seed gives the same frames.
    """
    spread = np.sqrt(_added_up(frames, lambda some: (model.scores(some) ** 2).sum(0), (model.patterns.shape[1],), grid.n_cells) / max(frames.count(), 1))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = batch["sample"].to_pylist()
            for start, some in enumerate(_dense(batch["cells"], grid.n_cells)):
                for sample, scores in zip(samples[start * FRAMES_AT_ONCE :], model.scores(some)):
                    rng = np.random.default_rng([seed, sample])
                    moved = (scores + move * spread * rng.normal(size=len(spread))) / np.sqrt(1 + move**2)
                    cars = rng.poisson(model.expected(moved))
                    pos = np.flatnonzero(cars)
                    yield pa.RecordBatch.from_pydict({"sample": np.full(len(pos), sample, np.int32), "pos": pos.astype(np.int32), "cars": cars[pos]})

    # One row per stored hour, and one per sample.
    numbered = number_slots(frames)
    samples = frames.sparkSession.range(n_samples).select(F.col("id").cast("int").alias("sample"))
    chosen = F.floor(hashed_uniform(F.concat_ws(":", F.lit(seed), "sample")) * F.lit(numbered.count())).cast("int")
    picked = samples.withColumn("k", chosen).join(numbered, "k").join(frames, SLOT_KEY)
    drawn = picked.select("sample", "cells").mapInArrow(draw, "sample int, pos int, cars long")
    return drawn.select("sample", grid.i_of("pos").alias("i"), grid.j_of("pos").alias("j"), "cars")
