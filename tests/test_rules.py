"""The rules of counting, scoring and reading, on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest
from made_tables import DAY_FILE, pings_of, write_lines
from pyspark.sql import types as T

from fleetgrid.operators import metrics
from fleetgrid.plans import area_jobs, density_jobs, feed_jobs, forecast_jobs, learned_jobs, ping_jobs
from fleetgrid.sources.csv_files import read_csv_by_name

DAY = date(2019, 4, 3)
# Middles of cells (20, 20) and (20, 21).
HERE, NEXT = (31.2025, 121.4025), (31.2025, 121.4075)


def _cells(df) -> dict:
    return {(r.hour, r.i, r.j): r.cars for r in df.collect()}


def test_edges_of_the_grid(spark, tmp_path):
    at = "2019-04-03 09:00:00"
    corner = [("a", at, lat, lon) for lat in (31.3875, 31.3925) for lon in (121.7925, 121.7975)]
    lines = pings_of(
        ("a", at, 31.0975, 121.2975),  # half a cell below the minimum: truncated into the first cell
        ("a", at, 31.0940, 121.3025),  # more than a cell below: off the grid
        ("a", at, 31.3975, 121.4025),  # beyond the closed last row
        *corner,  # four raw cells that fold into the last one: the car counts four times
    )
    assert _cells(density_jobs.hourly_density(spark, write_lines(spark, str(tmp_path), lines))) == {(9, 0, 0): 1, (9, 57, 98): 4}


def test_which_cars_and_times_count(spark, tmp_path):
    rcar = pings_of(
        (None, "2019-04-03 09:00:00", *HERE), (None, "2019-04-03 09:30:00", *HERE),
        ("ab", "2019-4-3 9:05:07", *HERE), ("AB", "2019-04-03 09:59:59", *HERE), ("ab", "2019-04-03 09:10:00", *HERE),
        ("c", "2019-04-03 08:59:59", *HERE), ("c", "2019-04-03 23:00:00", *HERE), ("c", "2019-04-03 22:59:59", *HERE),
        ("d", "2019-04-04 10:00:00", *HERE), ("d", "0000-00-00 00:00:00", *HERE), ("d", "2019-04-03 10:00:00", 0.0, math.nan),
    )
    ecar = pings_of((None, "2019-04-03 09:40:00", *HERE), ("ab", "2019-04-03 09:41:00", *HERE), file=DAY_FILE.replace("rcar", "ecar"))
    folder = write_lines(spark, str(tmp_path), rcar + rcar[:3], ecar)
    # Null ids are one car, whichever fleet they are of; ids differ by case.
    assert _cells(density_jobs.hourly_density(spark, folder)) == {(9, 20, 20): 3, (22, 20, 20): 1}
    loss = {r.fleet: r.asDict() for r in feed_jobs.ping_loss_report(spark, folder).collect()}
    assert loss["rcar"] == {
        "fleet": "rcar", "file_day": DAY, "delivered": 14, "repeated": 3, "no_fix": 1, "bad_time": 1, "other_day": 1,
        "off_hours": 2, "off_grid": 0, "counted": 6,
    }
    skew = {(r.kind, r.car_id): (r.pings, r.visits, r.ping_share) for r in feed_jobs.density_skew_report(spark, folder).collect()}
    assert skew == {
        ("car", None): (3, 1, 3 / 8), ("car", "ab"): (3, 1, 3 / 8), ("car", "AB"): (1, 1, 1 / 8), ("car", "c"): (1, 1, 1 / 8),
        ("cell", None): (8, 4, 1.0),
    }


def test_flows_between_cells(spark, tmp_path):
    lines = pings_of(
        ("a", "2019-04-03 10:20:00", *HERE), ("a", "2019-04-03 09:00:00", *HERE), ("a", "2019-04-03 09:00:30", *NEXT),
        ("a", "2019-04-03 10:10:00", *HERE),
        ("b", "2019-04-03 09:10:00", *HERE), ("b", "2019-04-03 09:10:00", *NEXT),  # equal times: in order of lines
        ("b", "2019-04-03 09:11:00", *HERE), ("b", "2019-04-03 09:12:00", *NEXT),
        (None, "2019-04-03 09:10:00", *HERE), (None, "2019-04-03 09:11:00", *NEXT),
    )
    flows = feed_jobs.cell_flows(spark, write_lines(spark, str(tmp_path), lines + lines[:4]))
    assert {(r.hour, r.from_j, r.to_j): (r.moves, r.cars) for r in flows.collect()} == {(9, 20, 21): (3, 2), (9, 21, 20): (1, 1), (10, 21, 20): (1, 1)}


def test_flows_of_cars_with_many_pings_a_minute(spark, tmp_path):
    draw = random.Random(5)
    pings = [
        (draw.choice(["a", "a", "a", "b", "", None]), f"2019-04-03 {draw.choice([9, 10])}:0{draw.randint(0, 2)}:{draw.randint(0, 9)}", *draw.choice([HERE, NEXT, (31.2075, 121.4025)]))
        for _ in range(400)
    ]
    # Both fleets have cars "a" and "b"; some lines come twice.
    rcar, ecar = pings_of(*pings[:250]), pings_of(*pings[250:], file=DAY_FILE.replace("rcar", "ecar"))
    flows = feed_jobs.cell_flows(spark, write_lines(spark, str(tmp_path), rcar + rcar[::3], ecar + ecar[:9]))
    paths, cars = defaultdict(list), defaultdict(list)
    for file, number, car, time, *at in rcar + ecar:
        if car is not None:
            paths[car].append(([int(x) for x in time[11:].split(":")], file, number, (round((at[0] - 31.1025) / 0.005), round((at[1] - 121.3025) / 0.005))))
    for car, path in paths.items():
        for (*_, a), (time, *_, b) in pairwise(sorted(path)):
            if a != b:
                cars[time[0], *a, *b].append(car)
    got = {(r.hour, r.from_i, r.from_j, r.to_i, r.to_j): (r.moves, r.cars) for r in flows.collect()}
    assert got == {flow: (len(who), len(set(who))) for flow, who in cars.items()}
    # Each fleet's lines are read once, and pings are dealt out once before they are put in order.
    plan = flows._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert (plan.count("FileScan parquet"), plan.count("Exchange hashpartitioning")) == (2, 4)


def test_density_of_dated_boxes(spark, tmp_path):
    at = "2019-04-03 09:00:00"
    folder = write_lines(spark, str(tmp_path), pings_of(("a", at, *HERE), ("b", at, *HERE), ("a", at, *NEXT)))
    first, later = date(2019, 4, 1), date(2019, 4, 3)
    versions = [
        (1, 7, first, None, "31.1~31.4", "121.3~121.8"),
        (2, 7, later, None, "31.200~31.205", "121.401 ~ 121.406"),  # replaces the first, and touches two cells
        (3, 8, first, None, "31.201~31.202", "121.406~121.407"),
        (4, 9, first, None, "unknown", "121.3~121.8"),
        (5, 10, first, date(2019, 4, 2), "31.1~31.4", "121.3~121.8"),  # given up the day before
        (6, 11, first, None, "31.0~31.4", "121.3~121.8"),
    ]
    schema = "version_id long, area_id long, valid_from date, valid_to date, latitude_range string, longitude_range string"
    spark.createDataFrame(versions, schema).write.parquet(f"{folder}/area_versions.parquet")
    rows = area_jobs.area_density_sum(spark, folder).collect()
    assert len(rows) == 4 * 14
    got = {r.area_id: (r.n_cells, r.cars_sum, r.cars_center) for r in rows if r.hour == 9}
    assert got == {7: (2, 3, 2), 8: (1, 1, 1), 9: (0, None, None), 11: (58 * 99, 3, 0)}


def test_areas_of_one_cell_all_count(spark):
    predicted = spark.createDataFrame([(DAY, 9, 1, 1, 1), (DAY, 9, 5, 5, 9)], "day date, hour int, i int, j int, prediction int")
    actual = spark.createDataFrame([(DAY, 9, 1, 1, 3)], "day date, hour int, i int, j int, cars long")
    slots = spark.createDataFrame([(DAY, 9), (DAY, 10)], "day date, hour int")
    areas = spark.createDataFrame([(1, 1, 2), (2, 2, 1)], "i int, j int, n_areas long")
    got = {r.hour: (r.n_areas, r.rmse) for r in metrics.region_rmse(predicted, actual, slots, areas).collect()}
    assert got == {9: (3, pytest.approx(math.sqrt(8 / 3))), 10: (3, 0.0)}


def test_rolling_backtest_with_four_weeks_starts_like_the_plain_one(spark, odd):
    rolling = forecast_jobs.rolling_backtest(spark, odd)
    assert rolling.count() == 4 * 7 * 14
    first = forecast_jobs.BACKTEST_TEST[0]
    got = rolling.where(f"history_days = 28 AND day = '{first}'").select("hour", "n_areas", "rmse").collect()
    want = forecast_jobs.backtest_calendar_weather(spark, odd).where(f"day = '{first}'").select("hour", "n_areas", "rmse").collect()
    assert sorted(got) == sorted(want)


def test_whole_lines_come_once(spark, tmp_path):
    lines = pings_of(("007", " 2019-4-3 9:5:7", *HERE), (None, None, math.nan, None), ("", "NULL", -0.0, 0.0), ("007", " 2019-4-3 9:5:7", *HERE))
    lines += [(None, 1, "a", None, *HERE), ("other.csv", None, "a", None, *HERE), (None, None, None, None, None, None)]
    folder = write_lines(spark, str(tmp_path), lines + lines[1:] + lines[-3:], lines[:2] * 2)
    for scan, want in ((ping_jobs.scan_rcar_lines, lines), (ping_jobs.scan_ecar_lines, lines[:2])):
        scanned = scan(spark, folder)
        assert sorted(repr(tuple(r)[:6]) for r in scanned.collect()) == sorted(map(repr, want))
        # Copies are dropped before and after one shuffle, which carries lines as they are and no state of aggregates.
        plan = scanned._jdf.queryExecution().executedPlan().initialPlan().toString()
        assert (plan.count("Exchange "), plan.count("WindowGroupLimit"), plan.count("Aggregate")) == (1, 2, 0)


def test_csv_columns_are_bound_by_name(spark, tmp_path):
    schema = T.StructType([T.StructField("car_id", T.StringType()), T.StructField("lat", T.DoubleType())])
    (tmp_path / "a.csv").write_text("car_id,lat\n007,1.5\n")
    (tmp_path / "b.csv").write_text("lat,extra,car_id\n2.5,x,008\n")
    rows = read_csv_by_name(spark, str(tmp_path), schema).collect()
    assert sorted(map(tuple, rows)) == [("a.csv", "007", 1.5), ("b.csv", "008", 2.5)]
    (tmp_path / "c.csv").write_text("car_id,lon\n009,3.5\n")
    with pytest.raises(ValueError, match="c.csv has no column lat"):
        read_csv_by_name(spark, str(tmp_path), schema)


def test_learned_forecast_boosts_for_thirty_rounds(spark, sf0001):
    inputs = learned_jobs.ForecastInputs.load(spark, sf0001, learned_jobs.BACKTEST_TRAIN, learned_jobs.BACKTEST_TEST)
    model, _ = learned_jobs.fit_learned(inputs, max_depth=1)
    assert model.stages[-1].getNumTrees == 30
