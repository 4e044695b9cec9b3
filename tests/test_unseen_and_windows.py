"""Low-rank frames, day-by-day totals, and tables and stores read by day, on made-up rows."""

from __future__ import annotations

import os
import shutil
from datetime import date, timedelta

import numpy as np
import pytest
from made_tables import pings_of, write_lines

from fleetgrid.operators import low_rank
from fleetgrid.plans import density_jobs, forecast_jobs, ping_jobs, unseen_jobs
from fleetgrid.sources.tables import write_lines_by_day
from fleetgrid.sources.workspace import ensure_checkpoint_dir

FIRST = date(2019, 4, 1)
WEATHER = [1, 0, 1, 1, None, 0, 1, 0, 0, 1, 0, 1, 1, 0, 1, 1, 0, 0, 1, 0, 1, 0, 1, 1, 1, 0, 1, 0]


def _slots(spark):
    days = [(FIRST + timedelta(k), dry) for k, dry in enumerate(WEATHER)]
    rows = [(day, hour, day.weekday(), dry) for day, dry in days for hour in range(9, 23)]
    return spark.createDataFrame(rows, "day date, hour int, weekday int, is_dry int")


@pytest.fixture(scope="module")
def planted(spark):
    """Density that is exactly two patterns, each as strong as hour, weekday and weather say."""
    ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(2)
    patterns = rng.integers(0, 40, (30, 2))
    hours, weekdays, dry = rng.integers(1, 9, (2, 23)), rng.integers(0, 9, (2, 7)), np.array([4, 1])
    rows = []
    for slot in _slots(spark).collect():
        strength = hours[:, slot.hour] + weekdays[:, slot.weekday] + dry * (slot.is_dry or 0)
        rows += [(slot.day, slot.hour, int(c) // 6, int(c) % 6, int(v)) for c, v in enumerate(patterns @ strength) if v]
    return spark.createDataFrame(rows, "day date, hour int, i int, j int, cars long")


def _unused(day: int, weather: int) -> np.ndarray:
    weekday, _, wet = low_rank.CONTEXTS.T
    return (weekday == day) & (wet == weather)


def test_planted_frames_come_back_in_contexts_never_seen(spark, planted):
    slots = _slots(spark).where("is_dry IS NOT NULL")
    density = planted.join(slots, ["day", "hour"], "left_semi")
    used = np.array([~_unused(0, low_rank.DRY), ~_unused(5, low_rank.WET)])
    data = low_rank.sum_by_context(density, slots)
    model = low_rank.fit_low_rank(data, used, rank=2, turns=30, ridge=1e-6)
    got = {(x.context, x.i, x.j): x.prediction for x in low_rank.forecast_unused(data.cells, model).collect() if x.prediction}
    left_out = slots.where("(weekday = 0 AND is_dry = 1) OR (weekday = 5 AND is_dry = 0)").withColumn("context", low_rank.context_number())
    want = {(x.context, x.i, x.j): x.cars for x in density.join(left_out.select("day", "hour", "context"), ["day", "hour"]).collect()}
    assert len(want) > 500 and got == want


def test_what_is_left_out_plays_no_part(spark, planted):
    slots, used = _slots(spark), np.array([~_unused(2, low_rank.DRY)])
    changed = planted.selectExpr("day", "hour", "i", "j", "if(day IN ('2019-04-03', '2019-04-10', '2019-04-24'), cars * 7 + 1, cars) AS cars")
    found = []
    for density in (planted, changed):
        data = low_rank.sum_by_context(density, slots)
        rows = low_rank.forecast_unused(data.cells, low_rank.fit_low_rank(data, used, turns=3)).collect()
        found.append(sorted(map(tuple, rows)))
    assert found[0] and found[0] == found[1]


def test_no_traffic_is_forecast_as_none(spark, planted):
    data = low_rank.sum_by_context(planted.limit(0), _slots(spark))
    assert low_rank.forecast_unused(data.cells, low_rank.fit_low_rank(data, np.array([~_unused(0, 1)]), turns=2)).collect() == []


def test_unseen_contexts_beat_calendar_means(spark, odd):
    scores = unseen_jobs.backtest_unseen_contexts(spark, odd).toPandas()
    assert list(scores.columns) == ["day", "hour", "weekday", "is_dry", "n_areas", "rmse_calendar", "rmse"]
    assert len(scores) == 31 * 14 and scores.rmse.mean() < scores.rmse_calendar.mean()


HERE = (31.2025, 121.4025)


def _day_file(day: int) -> str:
    return f"gps_rcar_2019040{day}_2019040{day}_part0.csv"


@pytest.fixture
def by_day(spark, tmp_path):
    """Lines of four days, stored by day; those of the last two can't be read.  The first shows the columns."""
    lines = [line for day in (1, 2, 3, 4) for line in pings_of(("a", f"2019-04-0{day} 09:00:00", *HERE), ("b", f"2019-04-0{day} 09:10:00", *HERE), file=_day_file(day))]
    folder = write_lines(spark, str(tmp_path / "whole"), lines)
    out = str(tmp_path / "by_day")
    write_lines_by_day(spark, folder, out)
    for day in (3, 4):
        for base, _, names in os.walk(f"{out}/gps_rcar.parquet/file_day=2019-04-0{day}"):
            for name in names:
                with open(os.path.join(base, name), "wb") as file:
                    file.write(b"not a table")
    return out


def test_a_range_of_days_opens_only_its_own_files(spark, by_day):
    lines = ping_jobs.scan_day_shards(spark, by_day, "2019-04-02", "2019-04-02")
    assert {(x.source_file, x.file_day) for x in lines.collect()} == {(_day_file(2), date(2019, 4, 2))}
    assert [x.cars for x in density_jobs.build_density_store(spark, by_day, first_day="2019-04-02", last_day="2019-04-02").collect()] == [2]


def test_late_days_open_only_their_own_files(spark, by_day):
    late = spark.sql("SELECT 'x' AS file_name, DATE '2019-04-02' AS file_day, TIMESTAMP_NTZ '2019-04-09 00:00:00' AS received_at")
    late.write.parquet(f"{by_day}/shard_files.parquet")
    assert [x.cars for x in density_jobs.refresh_late_days(spark, by_day, "2019-04-08 00:00:00").collect()] == [2]


def test_files_that_arrive_later_are_added_to_their_day(spark, tmp_path):
    """The other files of the day stay as they are."""
    lines = [*pings_of(("a", "2019-04-01 09:00:00", *HERE), file=_day_file(1)), *pings_of(("b", "2019-04-01 09:00:00", *HERE), file="late_20190401_part1.csv")]
    whole, out = write_lines(spark, str(tmp_path / "whole"), lines), str(tmp_path / "by_day")
    for name in (_day_file(1), "late_20190401_part1.csv"):
        write_lines_by_day(spark, whole, out, spark.createDataFrame([(name,)], "source_file string"))
    assert [x.cars for x in density_jobs.hourly_density(spark, out).collect()] == [2]


def test_a_day_without_files_counts_as_empty_with_and_without_a_store(spark, odd, tmp_path):
    folder = str(tmp_path)
    for name in ("forecast_areas", "weather_log"):
        shutil.copy(f"{odd}/{name}.parquet", folder)
    for name in ("gps_rcar", "gps_ecar"):
        spark.read.parquet(f"{odd}/{name}.parquet").where("source_file NOT LIKE '%20190415%'").write.parquet(f"{folder}/{name}.parquet")
    store = f"{folder}/store"
    density_jobs.build_density_store(spark, folder, store)
    plain = forecast_jobs.backtest_calendar_weather(spark, folder).collect()
    assert sorted(plain) == sorted(forecast_jobs.backtest_calendar_weather(spark, folder, store_path=store).collect())
