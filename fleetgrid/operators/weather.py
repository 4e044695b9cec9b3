"""Daily weather: one code row per date, and attaching it to slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.times import weekday
from fleetgrid.functions.weather import is_dry, is_rain


def weather_day_codes(weather_log: DataFrame) -> DataFrame:
    """(date, weather_condition, is_dry, is_rain) per date of the weather file.

    Dates are trimmed and read as yyyy-MM-dd; unreadable dates are dropped.
    When a date occurs on several lines, the line with the greatest
    ``line_no`` (the later correction) wins.
    """
    parsed = weather_log.select(
        F.try_to_date(F.trim("date"), "yyyy-MM-dd").alias("date"),
        "line_no",
        F.trim("weather_condition").alias("weather_condition"),
    ).where(F.col("date").isNotNull())
    latest = parsed.groupBy("date").agg(F.max_by("weather_condition", "line_no").alias("weather_condition"))
    return latest.select(
        "date", "weather_condition",
        is_dry("weather_condition").alias("is_dry"),
        is_rain("weather_condition").alias("is_rain"),
    )


def with_weather(slots: DataFrame, codes: DataFrame) -> DataFrame:
    """Add weekday (Monday 0), is_dry and is_rain to (day, hour) slots; null codes for dates not in the log.

    The code table has one row per calendar day; adaptive execution
    broadcasts it after measuring it.
    """
    w = codes.select(F.col("date").alias("day"), "is_dry", "is_rain")
    return slots.join(w, "day", "left").select(
        "day", "hour", weekday("day").alias("weekday"), "is_dry", "is_rain"
    )
