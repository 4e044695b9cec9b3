"""Different cars by merged sketches against exact counts, and losses of the boosted forecast round by round."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import density as dens
from fleetgrid.operators.pings import with_folded_cell
from fleetgrid.plans import area_jobs, learned_jobs, unique_car_jobs
from fleetgrid.plans.forecast_jobs import BACKTEST_TEST, BACKTEST_TRAIN, ForecastInputs
from fleetgrid.sources.tables import fleet_lines
from fleetgrid.sources.workspace import output_dir


def test_unique_cars_are_close_to_exact_counts(spark, sf001):
    found = {(x.area_id, x.last_day, x.days): x.cars for x in unique_car_jobs.area_unique_cars(spark, sf001).collect()}
    slots = area_jobs.area_density_sum(spark, sf001)
    rows = {(x.area_id, x.day): x.n_cells for x in slots.select("area_id", "day", "n_cells").distinct().collect()}
    assert set(found) == {(area, day, n) for area, day in rows for n in (1, 7, 28)}
    assert {key for key, cars in found.items() if cars is None} == {(*key, n) for key, n_cells in rows.items() if n_cells == 0 for n in (1, 7, 28)}

    # The whole grid on every last day, counted exactly.
    visits = with_folded_cell(dens.car_cell_visits(fleet_lines(spark, sf001))).select("day", F.coalesce("car_id", F.lit("none")).alias("car")).distinct().toPandas()
    whole = [key for key, n_cells in rows.items() if n_cells == 58 * 99]
    assert whole
    for area, day in whole:
        for n in (1, 7, 28):
            age = visits.day.map(lambda d: (day - d).days)
            assert found[area, day, n] == pytest.approx(visits.car[(age >= 0) & (age < n)].nunique(), rel=0.05)


def test_small_counts_are_exact_and_a_new_day_leaves_older_ones(spark, odd):
    path = output_dir(spark, "summaries")
    for day in ("2019-04-02", "2019-04-03"):
        unique_car_jobs.store_car_summaries(spark, odd, path, day, day)
    stored = spark.read.schema(unique_car_jobs.SUMMARIES).parquet(path).where("i IS NOT NULL")
    got = {(x.day, x.hour, x.i, x.j): x.n for x in stored.select("day", "hour", "i", "j", F.hll_sketch_estimate("cars").alias("n")).collect()}
    visits = with_folded_cell(dens.car_cell_visits(fleet_lines(spark, odd))).where("day IN ('2019-04-02', '2019-04-03')")
    exact = visits.select("day", "hour", "i", "j", F.coalesce("car_id", F.lit("none")).alias("car")).distinct().groupBy("day", "hour", "i", "j").count()
    assert got == {(x.day, x.hour, x.i, x.j): x["count"] for x in exact.collect()}


def test_losses_end_at_the_finished_model(spark, sf0001):
    rounds = 3
    curve = learned_jobs.learned_loss_curve(spark, sf0001, rounds).toPandas()
    assert curve["round"].tolist() == [0, 1, 2, 3] and curve.best.sum() == 1
    assert curve.test_loss[curve.best == 1].item() == curve.test_loss.min()
    assert curve.train_loss[rounds] < curve.train_loss[0]
    inp = ForecastInputs.load(spark, sf0001, BACKTEST_TRAIN, BACKTEST_TEST)
    labels = inp.density_of(*BACKTEST_TRAIN).agg(F.sum("cars"), F.sum(F.col("cars") ** 2)).first()
    n = 28 * 14 * 58 * 99
    assert curve.train_loss[0] == pytest.approx((labels[1] / n - (labels[0] / n) ** 2) / 1e4)

    model, cell_means = learned_jobs.fit_learned(inp, max_iter=rounds)
    slots = inp.calendar_slots(*BACKTEST_TEST).select("day", "hour", "weekday", "is_dry")
    cells = spark.range(58 * 99).selectExpr("int(id div 99) AS i", "int(id % 99) AS j")
    rows = model.transform(learned_jobs._with_features(slots.crossJoin(cells), cell_means)).join(inp.density_of(*BACKTEST_TEST), ["day", "hour", "i", "j"], "left")
    loss = rows.agg(F.avg((F.col("prediction") - F.coalesce("cars", F.lit(0))) ** 2)).first()[0] / 1e4
    assert curve.test_loss[rounds] == pytest.approx(loss)
