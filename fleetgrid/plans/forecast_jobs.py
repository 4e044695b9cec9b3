"""Forecast jobs: training inputs, mean-frame models, backtests, region forecasts and their export.

Periods default to the delivered data: training on 2019-04-01..04-28 and
testing on 04-29..05-05 for backtests; training on 04-01..05-05 and
forecasting 05-06..05-19 for forecasts.  Every period starts on a Monday.

Every job needs hourly density of some days.  Pass ``store_path`` to read it from
a density store, and only these days' partitions; without it the days are
counted from the delivered lines.  Training slots are the service hours of every
calendar day of a period; a day without files has empty frames.  Scores of target
areas read density only at the cells that areas lie in.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.functions.times import day_sequence, hour_scaled, hour_sequence, weekday_scaled, ymd_key
from fleetgrid.operators import forecast as fc
from fleetgrid.operators import metrics
from fleetgrid.operators.frames import (
    SLOT_KEY,
    days_between,
    densify,
    file_days,
    restrict_days,
    slot_spine,
)
from fleetgrid.operators.pings import SERVICE_HOURS
from fleetgrid.operators.regions import areas_per_cell, with_cells
from fleetgrid.operators.weather import weather_day_codes, with_weather
from fleetgrid.plans.density_jobs import density_of_days
from fleetgrid.sources.tables import fleet_lines, read_table
from fleetgrid.sources.workspace import ensure_checkpoint_dir, output_dir

log = logging.getLogger(__name__)

BACKTEST_TRAIN = ("2019-04-01", "2019-04-28")
BACKTEST_TEST = ("2019-04-29", "2019-05-05")
FORECAST_TRAIN = ("2019-04-01", "2019-05-05")
FORECAST_HORIZON = ("2019-05-06", "2019-05-19")

FORECAST_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("car_number", T.IntegerType()),
])


@dataclass(frozen=True)
class ForecastInputs:
    """Density, weather codes and target areas that forecasts read.

    With ``cells``, density is read at these cells only.
    """

    spark: SparkSession
    tables_dir: str
    density: DataFrame
    codes: DataFrame
    cells: DataFrame | None = None

    @staticmethod
    def load(spark: SparkSession, tables_dir: str, *periods: tuple[str, str], with_weather_log: bool = True,
             store_path: str | None = None) -> "ForecastInputs":
        """Inputs with density from the first to the last day of ``periods``, or of all days without any."""
        ensure_checkpoint_dir(spark)
        days = sorted(day for period in periods for day in period) or [None]
        density = density_of_days(spark, tables_dir, days[0], days[-1], store_path)
        if with_weather_log:
            codes = weather_day_codes(read_table(spark, tables_dir, "weather_log"))
        else:
            codes = spark.createDataFrame([], "date date, weather_condition string, is_dry int, is_rain int")
        return ForecastInputs(spark, tables_dir, density, codes)

    def calendar_slots(self, first_day: str, last_day: str) -> DataFrame:
        """Service-hour slots of every calendar day in the range, with weekday and weather codes."""
        return with_weather(slot_spine(days_between(self.spark, first_day, last_day)), self.codes)

    def density_of(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """Density of the days in the range."""
        density = restrict_days(self.density, first_day, last_day)
        # There are at most as many cells as the grid has.
        return density if self.cells is None else density.join(F.broadcast(self.cells.select("i", "j")), ["i", "j"], "left_semi")

    def areas(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "forecast_areas")

    def at_areas(self, lookup: str = "center") -> "ForecastInputs":
        """The same inputs, with density only at the cells that areas read."""
        return replace(self, cells=areas_per_cell(self.areas(), lookup))


def days_earlier(period: tuple[str, str], days: int) -> tuple[str, str]:
    """The period moved back by a number of days."""
    first, last = ((date.fromisoformat(day) - timedelta(days)).isoformat() for day in period)
    return first, last


def _fit(inp: ForecastInputs, train: tuple[str, str], levels) -> fc.ContextModel:
    return fc.fit_context_means(inp.density_of(*train), inp.calendar_slots(*train), levels)


def _sparse_prediction(pred: DataFrame) -> DataFrame:
    return pred.select(*SLOT_KEY, "i", "j", "prediction").where(F.col("prediction") != 0)


def region_backtest(inp: ForecastInputs, predicted: DataFrame, test: tuple[str, str], lookup: str = "center") -> DataFrame:
    """Per test slot (day, hour, n_areas, rmse) of a sparse forecast (day, hour, i, j, prediction)."""
    return metrics.region_rmse(predicted, inp.density_of(*test), inp.calendar_slots(*test), areas_per_cell(inp.areas(), lookup))


def _report(per_slot: DataFrame, model: str) -> DataFrame:
    """Checkpoint the per-slot scores (one row per test slot) and log their mean."""
    per_slot = per_slot.checkpoint()
    row = per_slot.agg(F.avg("rmse").alias("m"), F.count("*").alias("n")).first()
    log.info("backtest %s: mean region rmse %s over %s slots", model, row["m"], row["n"])
    return per_slot


def calendar_weather_forecast(inp: ForecastInputs, train, target_slots: DataFrame) -> DataFrame:
    model = _fit(inp, train, fc.CALENDAR_WEATHER_LEVELS)
    return fc.predict_context_means(model, target_slots)


def calendar_forecast(inp: ForecastInputs, train, target_slots: DataFrame) -> DataFrame:
    model = _fit(inp, train, fc.CALENDAR_LEVELS)
    return fc.predict_context_means(model, target_slots)


# -- backtests ----------------------------------------------------------------

def backtest_calendar_weather(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
                              store_path: str | None = None) -> DataFrame:
    """Weekday-hour-weather mean frames fitted on 28 days, scored at area centres on the next 7 days."""
    inp = ForecastInputs.load(spark, tables_dir, train, test, store_path=store_path).at_areas()
    pred = calendar_weather_forecast(inp, train, inp.calendar_slots(*test))
    return _report(region_backtest(inp, _sparse_prediction(pred), test), "calendar_weather")


def backtest_calendar(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
                      store_path: str | None = None) -> DataFrame:
    """Weekday-hour mean frames fitted on 28 days, scored at area centres on the next 7 days."""
    inp = ForecastInputs.load(spark, tables_dir, train, test, with_weather_log=False, store_path=store_path).at_areas()
    pred = calendar_forecast(inp, train, inp.calendar_slots(*test))
    return _report(region_backtest(inp, _sparse_prediction(pred), test), "calendar")


def seasonal_naive_forecast(inp: ForecastInputs, test, lag_days: int = 7) -> DataFrame:
    last_week = fc.seasonal_naive(inp.density_of(*days_earlier(test, lag_days)), inp.calendar_slots(*test), lag_days)
    return last_week.select(*SLOT_KEY, "i", "j", F.col("cars").cast("int").alias("prediction"))


def backtest_seasonal_naive(spark: SparkSession, tables_dir: str, test=BACKTEST_TEST, store_path: str | None = None) -> DataFrame:
    """Same hour seven days earlier, read at each area's lower corner, scored per test slot."""
    inp = ForecastInputs.load(spark, tables_dir, days_earlier(test, 7), test, with_weather_log=False, store_path=store_path)
    inp = inp.at_areas("corner")
    return region_backtest(inp, seasonal_naive_forecast(inp, test), test, lookup="corner")


def mean_rmse(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
              store_path: str | None = None) -> DataFrame:
    """One backtest score per model: mean over test slots of per-slot region RMSE."""
    inp = ForecastInputs.load(spark, tables_dir, train, days_earlier(test, 7), test, store_path=store_path)
    center, corner = inp.at_areas("center"), inp.at_areas("corner")
    slots = inp.calendar_slots(*test)
    scores = {
        "calendar_weather": region_backtest(center, _sparse_prediction(calendar_weather_forecast(center, train, slots)), test),
        "calendar": region_backtest(center, _sparse_prediction(calendar_forecast(center, train, slots)), test),
        "seasonal_naive": region_backtest(corner, seasonal_naive_forecast(corner, test), test, lookup="corner"),
    }
    return reduce(DataFrame.unionByName, (metrics.mean_of_slots(per_slot, name) for name, per_slot in scores.items()))


def rolling_backtest(spark: SparkSession, tables_dir: str, test=BACKTEST_TEST, history_days: tuple[int, ...] = (7, 14, 21, 28),
                     store_path: str | None = None) -> DataFrame:
    """Score per test slot of forecasts fitted anew before every test day, for several lengths of history.

    Density is summed up from day to day once; every fit takes the difference of two totals.
    """
    history = (days_earlier(test, max(history_days))[0], days_earlier(test, 1)[1])
    inp = ForecastInputs.load(spark, tables_dir, history, test, store_path=store_path).at_areas()
    lengths = F.explode(F.array(*map(F.lit, history_days))).alias("history_days")
    past, slots = inp.calendar_slots(*history), inp.calendar_slots(*test).select("*", lengths)
    served = F.explode(day_sequence(F.date_add("day", 1), F.date_add("day", F.col("history_days")))).alias("test_day")
    train = restrict_days(past.select("*", lengths).select("*", served), *test, "test_day")
    totals = fc.running_totals(inp.density_of(*history), past, fc.CALENDAR_WEATHER_LEVELS)
    targets = slots.withColumn("test_day", F.col("day"))
    predicted = fc.predict_from_totals(totals, train, targets, fc.CALENDAR_WEATHER_LEVELS, ["history_days", "test_day"])
    actual = inp.density_of(*test).select("*", lengths)
    scores = metrics.region_rmse(predicted, actual, slots, areas_per_cell(inp.areas()), ("history_days",)).checkpoint()
    for row in scores.groupBy("history_days").agg(F.avg("rmse").alias("m")).orderBy("history_days").collect():
        log.info("rolling backtest: mean region rmse %s with %s days of history", row["m"], row["history_days"])
    return scores


# -- whole-frame errors -------------------------------------------------------

def residual_frames(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
                    store_path: str | None = None) -> DataFrame:
    """Per test slot and cell: weekday-hour-weather forecast minus actual, where either is non-zero."""
    inp = ForecastInputs.load(spark, tables_dir, train, test, store_path=store_path)
    slots = inp.calendar_slots(*test)
    pred = _sparse_prediction(calendar_weather_forecast(inp, train, slots))
    return metrics.residuals(pred, inp.density_of(*test), slots)


def frame_rmse(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
               store_path: str | None = None) -> DataFrame:
    """Per test slot: RMSE of the weekday-hour-weather forecast over all grid cells."""
    inp = ForecastInputs.load(spark, tables_dir, train, test, store_path=store_path)
    slots = inp.calendar_slots(*test)
    pred = _sparse_prediction(calendar_weather_forecast(inp, train, slots))
    return metrics.frame_rmse(metrics.residuals(pred, inp.density_of(*test), slots), slots)


def grid_mse(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST,
             store_path: str | None = None) -> DataFrame:
    """Mean squared error over all cells and test slots for each model."""
    inp = ForecastInputs.load(spark, tables_dir, train, days_earlier(test, 7), test, store_path=store_path)
    slots = inp.calendar_slots(*test)
    actual = inp.density_of(*test)
    preds = {
        "calendar_weather": _sparse_prediction(calendar_weather_forecast(inp, train, slots)),
        "calendar": _sparse_prediction(calendar_forecast(inp, train, slots)),
        "seasonal_naive": seasonal_naive_forecast(inp, test),
    }
    parts = [metrics.grid_mse(metrics.residuals(p, actual, slots), slots, name) for name, p in preds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- forecasts ----------------------------------------------------------------

def predict_frames(spark: SparkSession, tables_dir: str, train=FORECAST_TRAIN, horizon=FORECAST_HORIZON,
                   store_path: str | None = None) -> DataFrame:
    """Integer forecast frames of the weekday-hour-weather model; cells predicted 0 are omitted."""
    inp = ForecastInputs.load(spark, tables_dir, train, store_path=store_path)
    pred = calendar_weather_forecast(inp, train, inp.calendar_slots(*horizon))
    return pred.where(F.col("prediction") >= 1).select(*SLOT_KEY, "i", "j", "prediction")


def forecast_calendar(spark: SparkSession, tables_dir: str, train=FORECAST_TRAIN, horizon=FORECAST_HORIZON,
                      store_path: str | None = None) -> DataFrame:
    """Weekday-hour mean frames for every cell of every horizon slot: (day, hour, i, j, mean, prediction)."""
    inp = ForecastInputs.load(spark, tables_dir, train, with_weather_log=False, store_path=store_path)
    slots = inp.calendar_slots(*horizon)
    pred = calendar_forecast(inp, train, slots)
    dense = densify(pred.select(*SLOT_KEY, "i", "j", F.col("mean").cast("double").alias("mean")), slots, "mean", fill=0.0)
    return dense.select(*SLOT_KEY, "i", "j", "mean", F.col("mean").cast("int").alias("prediction"))


def model_save_load(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    train=BACKTEST_TRAIN,
    test=BACKTEST_TEST,
    store_path: str | None = None,
) -> DataFrame:
    """Fit the weekday-hour-weather model, save it, load it back and predict every cell of the test slots."""
    model_path = model_path or output_dir(spark, "calendar_weather_model")
    inp = ForecastInputs.load(spark, tables_dir, train, test, store_path=store_path)
    _fit(inp, train, fc.CALENDAR_WEATHER_LEVELS).save(model_path)
    loaded = fc.ContextModel.load(spark, model_path)
    slots = inp.calendar_slots(*test)
    pred = fc.predict_context_means(loaded, slots).select(*SLOT_KEY, "i", "j", "prediction")
    return densify(pred, slots, "prediction", fill=0)


def area_forecasts(inp: ForecastInputs, pred: DataFrame, horizon) -> DataFrame:
    """Region forecast rows (area_id, district, area_name, day yyyyMMdd, hour, car_number)."""
    days = day_sequence(*(F.lit(day).cast("date") for day in horizon))
    areas = with_cells(inp.areas()).select("area_id", "district", "area_name", F.col("center_i").alias("i"), F.col("center_j").alias("j"))
    wanted = areas.select("*", F.explode(days).alias("day")).select("*", F.explode(hour_sequence(*SERVICE_HOURS)).alias("hour"))
    # An area off the grid has no cell, matches nothing and keeps a null number.
    return wanted.join(_sparse_prediction(pred), [*SLOT_KEY, "i", "j"], "left").select(
        "area_id", "district", "area_name", ymd_key("day").alias("day"), "hour",
        F.when(F.col("i").isNotNull(), F.coalesce("prediction", F.lit(0))).cast("int").alias("car_number"),
    )


def write_forecast_csv(rows: DataFrame, path: str) -> None:
    """Write forecast rows as one CSV file with a header, ordered by day, hour and area_id.

    The forecast holds areas x horizon slots rows, fixed by its parameters,
    so one ordered output file is written by a single task.
    """
    # Text passes through unchanged: Spark's CSV writer trims white space unless told not to.
    (
        rows.orderBy("day", "hour", "area_id").coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_forecast_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read forecast CSV files written by :func:`write_forecast_csv`."""
    return spark.read.schema(FORECAST_SCHEMA).option("header", True).option("multiLine", True).csv(paths)


def forecast_regions_export(
    spark: SparkSession,
    tables_dir: str,
    out_path: str | None = None,
    train=FORECAST_TRAIN,
    horizon=FORECAST_HORIZON,
    store_path: str | None = None,
) -> DataFrame:
    """Fit weekday-hour-weather frames on all training days and write area forecasts of the horizon as CSV."""
    out_path = out_path or output_dir(spark, "forecast_csv")
    inp = ForecastInputs.load(spark, tables_dir, train, store_path=store_path).at_areas()
    pred = calendar_weather_forecast(inp, train, inp.calendar_slots(*horizon))
    write_forecast_csv(area_forecasts(inp, pred, horizon), out_path)
    return read_forecast_csv(spark, out_path)


def union_forecast_runs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Combine forecasts written by separate runs into one set; duplicate rows are kept."""
    out = read_forecast_csv(spark, paths[0])
    for p in paths[1:]:
        out = out.unionByName(read_forecast_csv(spark, p))
    return out


# -- features -----------------------------------------------------------------

def training_table(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN,
                   store_path: str | None = None) -> DataFrame:
    """Scaled features and labels for every training slot and cell."""
    inp = ForecastInputs.load(spark, tables_dir, train, store_path=store_path)
    slots = inp.calendar_slots(*train)
    dense = densify(inp.density_of(*train), slots.select(*SLOT_KEY), "cars")
    # One row per training slot, bounded by the training period.
    feats = F.broadcast(slots.select(*SLOT_KEY, "weekday", "is_dry"))
    return dense.join(feats, SLOT_KEY).select(
        *SLOT_KEY, "i", "j",
        hour_scaled("hour").alias("hour_scaled"),
        weekday_scaled("weekday").alias("weekday_scaled"),
        F.col("is_dry").cast("int").alias("is_dry"),
        (F.col("cars").cast("double") / F.lit(100.0)).alias("label"),
    )


def scoring_features(spark: SparkSession, tables_dir: str, horizon=FORECAST_HORIZON) -> DataFrame:
    """Scaled calendar and weather features of the slots to predict."""
    codes = weather_day_codes(read_table(spark, tables_dir, "weather_log"))
    slots = with_weather(slot_spine(days_between(spark, *horizon)), codes)
    return slots.select(
        *SLOT_KEY,
        hour_scaled("hour").alias("hour_scaled"),
        weekday_scaled("weekday").alias("weekday_scaled"),
        F.col("is_dry").cast("int").alias("is_dry"),
    )


def split_by_date(spark: SparkSession, tables_dir: str, backtest_train=BACKTEST_TRAIN,
                  backtest_test=BACKTEST_TEST, forecast_train=FORECAST_TRAIN) -> DataFrame:
    """Role of every stored slot in the backtest and forecast runs."""
    days = file_days(fleet_lines(spark, tables_dir, columns=("source_file",), with_fleet=False))
    slots = slot_spine(days)
    day = F.col("day")

    def within(rng):
        return day.between(F.lit(rng[0]).cast("date"), F.lit(rng[1]).cast("date"))

    backtest_role = F.when(within(backtest_train), "train").when(within(backtest_test), "test").otherwise("none")
    forecast_role = F.when(within(forecast_train), "train").otherwise("none")
    return slots.select(*SLOT_KEY, backtest_role.alias("backtest_role"), forecast_role.alias("forecast_role"))


def join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and weather codes of every stored slot."""
    days = file_days(fleet_lines(spark, tables_dir, columns=("source_file",), with_fleet=False))
    codes = weather_day_codes(read_table(spark, tables_dir, "weather_log"))
    return with_weather(slot_spine(days), codes)
