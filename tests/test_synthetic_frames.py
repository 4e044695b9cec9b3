"""Synthetic frames drawn from principal patterns, beside the past frames they resemble."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.operators import principal_frames as pf
from fleetgrid.plans import density_jobs, frame_jobs
from fleetgrid.sources.workspace import ensure_checkpoint_dir


def _matrix(rows, key) -> np.ndarray:
    """Frames as rows of all cells."""
    rows = rows.toPandas()
    frames = np.zeros((key(rows).max() + 1, DEFAULT_GRID.n_cells))
    frames[key(rows), rows.i * DEFAULT_GRID.n_cols + rows.j] = rows.cars
    return frames


def _compare(past: np.ndarray, drawn: np.ndarray) -> None:
    assert drawn.sum(1).mean() == pytest.approx(past.sum(1).mean(), rel=0.1)
    assert drawn.sum(1).std() == pytest.approx(past.sum(1).std(), rel=0.2)
    assert not drawn[:, past.sum(0) == 0].any()
    busy = past.mean(0) >= 1
    between = np.triu_indices(busy.sum(), 1)
    apart = np.corrcoef(drawn[:, busy].T)[between] - np.corrcoef(past[:, busy].T)[between]
    assert len(apart) and np.nanmean(np.abs(apart)) <= 0.1
    known = {frame.tobytes() for frame in past}
    assert not any(frame.sum() >= 20 and frame.tobytes() in known for frame in drawn)


def test_samples_resemble_delivered_frames(spark, sf001):
    density = density_jobs.hourly_density(spark, sf001)
    past = _matrix(density, lambda rows: rows.groupby(["day", "hour"]).ngroup().to_numpy())
    drawn = frame_jobs.sample_correlated_frames(spark, sf001)
    assert drawn.columns == ["sample", "i", "j", "cars"] and drawn.where("cars < 1").count() == 0
    _compare(past, _matrix(drawn, lambda rows: rows["sample"].to_numpy()))


def test_cells_that_move_together_still_do(spark):
    """Two districts, each busy when the other is quiet; a cell drawn by itself would lose this."""
    ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(4)
    level = rng.integers(2, 30, 300)
    rows = [(f"2018-{1 + t // 28:02}-{1 + t % 28:02}", 9, i, j, int(c)) for t in range(300) for i in (3, 40) for j in range(4) if (c := rng.poisson(level[t] if i == 3 else 32 - level[t]))]
    density = spark.createDataFrame(rows, "day string, hour int, i int, j int, cars long").selectExpr("DATE(day) AS day", "hour", "i", "j", "cars")
    frames = pf.pack_sparse(density, density.select("day", "hour").distinct()).checkpoint()
    model = pf.fit_principal_frames(frames, rank=2)
    draws = [pf.sample_like(frames, model, 400, seed) for seed in (1, 1, 2)]
    past = _matrix(density, lambda rows: rows.groupby("day").ngroup().to_numpy())
    drawn = [_matrix(x, lambda rows: rows["sample"].to_numpy()) for x in draws]
    _compare(past, drawn[0])
    assert np.corrcoef(drawn[0][:, 3 * DEFAULT_GRID.n_cols], drawn[0][:, 40 * DEFAULT_GRID.n_cols])[0, 1] < -0.5
    assert (drawn[0] == drawn[1]).all() and not np.array_equal(drawn[0], drawn[2])


def test_no_frames_and_empty_frames(spark):
    ensure_checkpoint_dir(spark)
    slots = spark.sql("SELECT DATE '2019-04-01' AS day, explode(sequence(9, 22)) AS hour")
    density = spark.createDataFrame([], "day date, hour int, i int, j int, cars long")
    for some in (slots, slots.limit(0)):
        frames = pf.pack_sparse(density, some).checkpoint()
        assert pf.sample_like(frames, pf.fit_principal_frames(frames, turns=2), 5).collect() == []
