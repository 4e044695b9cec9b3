"""Queries without a SQL statement, checked against brute force, round trips, laws and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.operators import frames as fr
from fleetgrid.operators import metrics
from fleetgrid.plans import density_jobs, forecast_jobs, frame_jobs, ingest_jobs, learned_jobs
from fleetgrid.sources import store
from fleetgrid.sources.tables import read_table
from fleetgrid.sources.workspace import output_dir
from fleetgrid.streaming import density_stream

KEY = ["day", "hour", "i", "j"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_approx_density_within_five_percent(spark, sf001):
    exact = density_jobs.hourly_density(spark, sf001)
    approx = density_jobs.approx_hourly_density(spark, sf001)
    both = exact.join(approx.withColumnRenamed("cars", "est"), KEY, "full")
    stats = both.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("cars").isNull() | F.col("est").isNull()).alias("unmatched"),
        F.count_if(F.abs(F.col("est") - F.col("cars")) <= 0.05 * F.col("cars")).alias("close"),
    ).first()
    assert stats["unmatched"] == 0
    assert stats["close"] >= 0.95 * stats["n"]


def test_repeated_lines_change_nothing(spark, odd):
    base = density_jobs.hourly_density(spark, odd)
    lines = read_table(spark, odd, "gps_rcar")
    doubled_dir = output_dir(spark, "doubled")
    lines.unionByName(lines).write.parquet(f"{doubled_dir}/gps_rcar.parquet")
    read_table(spark, odd, "gps_ecar").write.parquet(f"{doubled_dir}/gps_ecar.parquet")
    again = density_jobs.hourly_density(spark, doubled_dir)
    assert _rows(base, [*KEY, "cars"]) == _rows(again, [*KEY, "cars"])


def test_pack_then_unpack_gives_dense_frames(spark, odd):
    dense = frame_jobs.densify_frames(spark, odd)
    packed = frame_jobs.pack_frames(spark, odd)
    assert packed.select(F.min(F.size("values")), F.max(F.size("values"))).first() == (5742, 5742)
    unpacked = fr.unpack_frames(packed).withColumn("cars", F.col("cars").cast("bigint"))
    assert dense.exceptAll(unpacked.select(*dense.columns)).count() == 0
    assert unpacked.select(*dense.columns).exceptAll(dense).count() == 0


def _training_matrix(spark, tables_dir, first="2019-04-01", last="2019-04-28"):
    packed = frame_jobs.pack_frames(spark, tables_dir).where(F.col("day").between(first, last))
    return np.array([r["values"] for r in packed.orderBy("day", "hour").collect()])


def _weiszfeld(x, steps):
    est = x.mean(axis=0)
    history = [est]
    for _ in range(steps):
        d = np.sqrt(((x - est) ** 2).sum(axis=1))
        w = 1.0 / np.maximum(d, 1e-9)
        est = (w[:, None] * x).sum(axis=0) / w.sum()
        history.append(est)
    return history


def test_typical_frame_matches_brute_force(spark, odd):
    x = _training_matrix(spark, odd)
    history = _weiszfeld(x, 3)
    got = frame_jobs.forecast_typical_frame(spark, odd, steps=3).orderBy("i", "j").collect()
    est = np.array([r["estimate"] for r in got])
    assert np.allclose(est, history[-1], rtol=1e-9, atol=1e-9)
    assert [r["prediction"] for r in got] == [int(math.trunc(v)) for v in history[-1]]
    curve = frame_jobs.training_loss_curve(spark, odd, steps=3).orderBy("step").collect()
    want = [float(np.mean(np.sqrt(((x - e) ** 2).mean(axis=1)))) for e in history]
    assert np.allclose([r["loss"] for r in curve], want, rtol=1e-9)
    total_distance = [float(np.sqrt(((x - e) ** 2).sum(axis=1)).sum()) for e in history]
    assert all(b <= a + 1e-6 for a, b in zip(total_distance, total_distance[1:]))


def test_synthetic_frames_match_brute_force(spark, odd):
    got = frame_jobs.sample_synthetic_frames(spark, odd, n_samples=3, seed=5)
    dense = frame_jobs.densify_frames(spark, odd).orderBy("day", "hour", "i", "j").collect()
    slots = sorted({(r["day"], r["hour"]) for r in dense})
    value = {(r["day"], r["hour"], r["i"], r["j"]): r["cars"] for r in dense}
    want = []
    for s in range(3):
        for i in range(DEFAULT_GRID.n_rows):
            for j in range(DEFAULT_GRID.n_cols):
                u = int(hashlib.md5(f"5:{s}:{i}:{j}".encode()).hexdigest()[:8], 16) / 2**32
                day, hour = slots[int(math.floor(u * len(slots)))]
                want.append((s, i, j, value[(day, hour, i, j)]))
    assert _rows(got, ["sample", "i", "j", "cars"]) == sorted(want)


def test_store_rerun_and_late_refresh_are_idempotent(spark, odd):
    path = output_dir(spark, "store")
    density_jobs.build_density_store(spark, odd, path)
    first = _rows(store.read_density(spark, path), [*KEY, "cars"])
    slots = _rows(store.read_slots(spark, path), ["day", "hour", "n_rows"])
    density_jobs.build_density_store(spark, odd, path)
    assert _rows(store.read_density(spark, path), [*KEY, "cars"]) == first
    refreshed = density_jobs.refresh_late_days(spark, odd, store_path=path)
    refreshed_rows = _rows(refreshed, [*KEY, "cars"])
    density_jobs.refresh_late_days(spark, odd, store_path=path)
    assert _rows(store.read_density(spark, path), [*KEY, "cars"]) == first
    assert _rows(store.read_slots(spark, path), ["day", "hour", "n_rows"]) == slots
    assert set(refreshed_rows) <= set(first)


def test_store_range_replaces_only_its_days(spark, odd):
    path = output_dir(spark, "store_range")
    density_jobs.build_density_store(spark, odd, path, "2019-04-01", "2019-04-03")
    density_jobs.build_density_store(spark, odd, path, "2019-04-03", "2019-04-05")
    days = {r["day"].isoformat() for r in store.read_slots(spark, path).select("day").distinct().collect()}
    assert days == {f"2019-04-0{d}" for d in range(1, 6)}
    assert store.read_slots(spark, path).count() == 5 * 14
    full = density_jobs.hourly_density(spark, odd).where(F.col("day").between("2019-04-01", "2019-04-05"))
    assert _rows(store.read_density(spark, path), [*KEY, "cars"]) == _rows(full, [*KEY, "cars"])


def test_stream_equals_batch_and_resumes_without_double_counting(spark, odd):
    landing = {}
    for fleet in ("rcar", "ecar"):
        lines = read_table(spark, odd, f"gps_{fleet}")
        path = output_dir(spark, f"landing_{fleet}")
        lines.repartition(4, "source_file").write.parquet(path)
        landing[fleet] = path
    out = output_dir(spark, "stream")
    density_stream.stream_hourly_density(spark, landing, out, max_files_per_trigger=2)
    # A second delivery of every third line arrives after the first run stopped.
    for fleet, path in landing.items():
        read_table(spark, odd, f"gps_{fleet}").where(F.col("line_no") % 3 == 0).write.mode("append").parquet(path)
    resumed = density_stream.stream_hourly_density(spark, landing, out, max_files_per_trigger=2)
    batch = density_jobs.hourly_density(spark, odd)
    assert _rows(resumed, [*KEY, "cars"]) == _rows(batch, [*KEY, "cars"])


def test_ingest_counts_and_quarantine(spark, odd):
    report = ingest_jobs.ingest(spark, odd, output_dir(spark, "ingest"))
    c = report.counts
    assert c["distinct_lines"] == c["kept"] + c["dropped_no_fix"] + c["quarantined"]
    assert c["lines_read"] >= c["distinct_lines"]
    pings = spark.read.parquet(report.pings_path)
    assert pings.count() == c["kept"]
    assert pings.where(F.col("date_time").isNull()).count() == 0
    quarantine = spark.read.parquet(report.quarantine_path)
    assert quarantine.count() == c["quarantined"]
    assert {r["reason"] for r in quarantine.select("reason").distinct().collect()} <= {"null_time", "unparsable_time"}


def test_model_save_load_predicts_like_the_unsaved_model(spark, odd):
    inp = forecast_jobs.ForecastInputs.load(spark, odd)
    slots = inp.calendar_slots(*forecast_jobs.BACKTEST_TEST)
    unsaved = forecast_jobs.calendar_weather_forecast(inp, forecast_jobs.BACKTEST_TRAIN, slots)
    unsaved = fr.densify(unsaved.select(*KEY, "prediction"), slots, "prediction", fill=0)
    loaded = forecast_jobs.model_save_load(spark, odd)
    assert _rows(loaded, [*KEY, "prediction"]) == _rows(unsaved, [*KEY, "prediction"])


def test_union_of_runs_equals_one_run(spark, odd):
    whole = forecast_jobs.forecast_regions_export(spark, odd, output_dir(spark, "whole"))
    paths = []
    for horizon in (("2019-05-06", "2019-05-12"), ("2019-05-13", "2019-05-19")):
        p = output_dir(spark, "part")
        forecast_jobs.forecast_regions_export(spark, odd, p, forecast_jobs.FORECAST_TRAIN, horizon)
        paths.append(p)
    union = forecast_jobs.union_forecast_runs(spark, paths)
    cols = whole.columns
    assert sorted(map(tuple, union.select(*cols).collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    written = spark.read.text(whole.inputFiles()).collect()
    assert written[0]["value"].startswith("area_id,district,area_name,day,hour,car_number")


@pytest.mark.slow
def test_learned_forecast_beats_an_all_zero_forecast(spark, sf001):
    learned = learned_jobs.forecast_learned(spark, sf001)
    inp = forecast_jobs.ForecastInputs.load(spark, sf001, with_weather_log=False)
    zero = spark.createDataFrame([], "day date, hour int, i int, j int, prediction int")
    baseline = forecast_jobs.region_backtest(inp, zero, forecast_jobs.BACKTEST_TEST)
    got = learned.agg(F.avg("rmse")).first()[0]
    want = baseline.agg(F.avg("rmse")).first()[0]
    assert learned.count() == 98
    assert got < want


@pytest.mark.slow
def test_realism_classifier_holdout_and_logit_loss(spark, odd):
    scores = learned_jobs.frame_realism_scores(spark, odd).checkpoint()
    hold = scores.where(F.col("split") == "holdout").collect()
    assert len(hold) > 0
    acc = np.mean([(r["p_real"] > 0.5) == (r["is_real"] == 1) for r in hold])
    assert acc > 0.6
    assert all(0.0 <= r["p_real"] <= 1.0 for r in hold)
    loss = logit_loss_by_hand(hold)
    got = metrics.logit_loss(scores.where(F.col("split") == "holdout")).first()
    assert np.allclose([got["real_loss"], got["fake_loss"], got["total_loss"], got["generator_loss"]], loss, rtol=1e-9)


def logit_loss_by_hand(rows, smooth=0.1):
    def xent(z, y):
        return max(z, 0.0) - z * y + math.log1p(math.exp(-abs(z)))

    real = [xent(r["logit"], 1.0) for r in rows if r["is_real"] == 1]
    fake = [xent(r["logit"], 0.0) for r in rows if r["is_real"] == 0]
    gen = [xent(r["logit"], 1.0) for r in rows if r["is_real"] == 0]
    real_loss = (1 - smooth) * float(np.mean(real))
    fake_loss = float(np.mean(fake))
    return [real_loss, fake_loss, real_loss + fake_loss, (1 - smooth) * float(np.mean(gen))]


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    from fleetgrid.operators.profile import exact_quantiles

    rng = np.random.default_rng(3)
    # Made-up values: a normal bulk, a block of repeated zeros and a long tail.
    values = list(rng.normal(size=20000)) + [0.0] * 15000 + list(rng.exponential(size=3000) * 1e6)
    rows = [("a", float(v)) for v in values] + [("b", 7.0), ("c", 2.0), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    counts = df.groupBy("g", "value").agg(F.count("*").alias("n"))
    got = {r["g"]: r["q"] for r in exact_quantiles(counts, ["g"]).collect()}
    for g in "abc":
        x = np.array([v for k, v in rows if k == g])
        assert got[g] == list(np.quantile(x, [0.25, 0.5, 0.75]))


def test_stream_goes_on_after_a_stop_before_its_last_version(spark, odd):
    """A run that stopped after writing a batch's days, but before publishing them, leaves no commit for the batch."""
    landing = {}
    for fleet in ("rcar", "ecar"):
        landing[fleet] = output_dir(spark, f"landing_{fleet}")
        read_table(spark, odd, f"gps_{fleet}").repartition(4, "source_file").write.parquet(landing[fleet])
    out, stopped = output_dir(spark, "stream"), output_dir(spark, "stopped")
    density_stream.stream_hourly_density(spark, landing, out, max_files_per_trigger=2)
    local = [x.removeprefix("file:") for x in (out, stopped)]
    last = max(int(x) for x in os.listdir(f"{local[0]}/checkpoint/commits") if x.isdigit())
    version = f"{store.versions(spark, f'{out}/store')[-1]:08d}.json"
    lost = {str(last), f".{last}.crc", version, f".{version}.crc"}

    def left_out(folder, names):
        return lost & set(names) if folder.endswith(("/commits", "/store/versions")) else []

    shutil.copytree(local[0], local[1], ignore=left_out)
    resumed = density_stream.stream_hourly_density(spark, landing, stopped, max_files_per_trigger=2)
    assert _rows(resumed, [*KEY, "cars"]) == _rows(density_jobs.hourly_density(spark, odd), [*KEY, "cars"])


def test_learned_forecast_trains_on_every_cell(spark, sf0001):
    inp = forecast_jobs.ForecastInputs.load(spark, sf0001)
    rows = learned_jobs._training_rows(inp, *forecast_jobs.BACKTEST_TRAIN)
    contexts = rows.select("weekday", "hour", "is_dry").distinct().count()
    assert rows.count() == contexts * DEFAULT_GRID.n_cells
    total = rows.agg(F.sum(F.col("cars") * F.col("n_slots"))).first()[0]
    assert total == pytest.approx(inp.density_of(*forecast_jobs.BACKTEST_TRAIN).agg(F.sum("cars")).first()[0])
