"""Hourly density against its SQL statement, and its laws."""

from __future__ import annotations

from table_checks import assert_same_rows, duck

from fleetgrid.plans import density_jobs
from fleetgrid.plans.sql import load


def test_hourly_density_matches_sql(spark, sf001):
    df = density_jobs.hourly_density(spark, sf001)
    assert [f.name for f in df.schema.fields] == ["day", "hour", "i", "j", "cars"]
    assert_same_rows(df, duck(sf001), load("hourly_density"))


def test_hourly_density_odd_tables(spark, odd):
    assert_same_rows(density_jobs.hourly_density(spark, odd), duck(odd), load("hourly_density"))
