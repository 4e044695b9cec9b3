"""Versions of the density store: whole or unseen, kept, and the changes that late files make."""

from __future__ import annotations

import pytest
from made_tables import pings_of, write_lines

from fleetgrid.operators import density as dens
from fleetgrid.operators.frames import days_between, slot_spine
from fleetgrid.plans import density_jobs
from fleetgrid.sources import store
from fleetgrid.sources.tables import fleet_lines, read_table
from fleetgrid.sources.workspace import output_dir

KEY = ["day", "hour", "i", "j"]


def _cars(spark, path, version=None):
    return sorted(map(tuple, store.read_density(spark, path, version=version).collect()))


def _one_cell(spark, day: str, cars: int):
    density = spark.createDataFrame([(day, 9, 1, 1, cars)], "day string, hour int, i int, j int, cars long").selectExpr("DATE(day) AS day", "hour", "i", "j", "cars")
    return density, slot_spine(days_between(spark, day, day))


def test_a_reader_keeps_its_version_while_the_next_is_written(spark):
    path = output_dir(spark, "store")
    store.write_density_store(*_one_cell(spark, "2019-04-01", 3), path)
    begun = store.read_density(spark, path)
    store.write_density_store(*_one_cell(spark, "2019-04-01", 5), path)
    store.write_density_store(*_one_cell(spark, "2019-04-02", 7), path)
    assert [x.cars for x in begun.collect()] == [3]
    assert [x[4] for x in _cars(spark, path)] == [5, 7]
    assert [[x[4] for x in _cars(spark, path, k)] for k in store.versions(spark, path)] == [[3], [5], [5, 7]]


def test_a_stop_between_the_tables_leaves_the_store_as_it_was(spark, monkeypatch):
    path = output_dir(spark, "store")
    store.write_density_store(*_one_cell(spark, "2019-04-01", 3), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_publish", stop)
        store.write_density_store(*_one_cell(spark, "2019-04-01", 5), path)
    assert [x[4] for x in _cars(spark, path)] == [3]
    assert store.read_slots(spark, path).count() == 14


def test_a_slower_writer_builds_on_the_faster_one(spark, monkeypatch):
    """Another writer publishes between this one's look at the latest version and its own."""
    path, read = output_dir(spark, "store"), store.read_version
    store.write_density_store(*_one_cell(spark, "2019-04-01", 3), path)
    first = store.read_version(spark, path)
    store.write_density_store(*_one_cell(spark, "2019-04-02", 4), path)
    seen = iter([first])
    monkeypatch.setattr(store, "read_version", lambda *a: next(seen, None) or read(*a))
    store.write_density_store(*_one_cell(spark, "2019-04-03", 5), path)
    assert [x[4] for x in _cars(spark, path)] == [3, 4, 5]


def test_versions_hold_what_had_arrived(spark, odd):
    path = output_dir(spark, "store")
    report = density_jobs.density_store_versions(spark, odd, path)
    rows = {(x.version_date.isoformat(), x.day): x for x in report.collect()}
    numbers = store.versions(spark, path)
    assert len(numbers) == len({date for date, _ in rows})
    arrived = read_table(spark, odd, "shard_files").selectExpr("file_name AS source_file", "date(received_at) AS at")
    for number in (numbers[0], numbers[len(numbers) // 2], numbers[-1]):
        label = store.read_version(spark, path, number).label
        lines = fleet_lines(spark, odd).join(arrived.where(f"at <= '{label}'"), "source_file", "left_semi")
        want = dens.hourly_density(lines).select(*KEY, "cars")
        assert _cars(spark, path, number) == sorted(map(tuple, want.collect()))
        totals = {x.day: x.cars for x in want.groupBy("day").agg({"cars": "sum"}).toDF("day", "cars").collect()}
        for (date, day), row in rows.items():
            if date == label:
                assert row.cars_after == totals.get(day, 0)
    density_jobs.density_store_versions(spark, odd, path).collect()
    assert store.versions(spark, path) == numbers


def test_changes_of_late_and_repeated_files(spark, tmp_path):
    here, at = (31.2025, 121.4025), "2019-04-03 09:00:00"
    names = [f"gps_rcar_20190403_20190403_part{k}.csv" for k in range(4)]
    lines = [*pings_of(("a", at, *here), file=names[0]), *pings_of(("a", at, *here), ("b", at, *here), file=names[1]), *pings_of(("b", at, *here), file=names[2]), *pings_of(("c", at, *here), file=names[3])]
    folder = write_lines(spark, str(tmp_path), lines)
    received = [(names[0], "2019-04-04"), (names[0], "2019-04-09"), (names[1], "2019-04-06"), (names[2], "2019-04-07"), ("undated.csv", "2019-04-08"), ("gone_20190405.csv", "2019-04-07")]
    spark.createDataFrame(received, "file_name string, at string").selectExpr("file_name", "CAST(at AS timestamp_ntz) AS received_at").write.parquet(f"{folder}/shard_files.parquet")
    found = sorted(tuple(map(str, x)) for x in density_jobs.density_store_versions(spark, folder).collect())
    assert found == [
        ("2019-04-04", "2019-04-03", "1", "1", "0", "1"),
        ("2019-04-06", "2019-04-03", "1", "1", "1", "2"),
        ("2019-04-07", "2019-04-03", "1", "0", "2", "2"),
        ("2019-04-07", "2019-04-05", "1", "0", "0", "0"),
    ]
