"""Forecasts for combinations of weekday and weather that were never trained on."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import low_rank, metrics
from fleetgrid.operators.frames import SLOT_KEY
from fleetgrid.operators.regions import areas_per_cell
from fleetgrid.plans.forecast_jobs import FORECAST_TRAIN, ForecastInputs

log = logging.getLogger(__name__)


def backtest_unseen_contexts(
    spark: SparkSession, tables_dir: str, period=FORECAST_TRAIN, rank: int = 2, store_path: str | None = None
) -> DataFrame:
    """Region scores of every slot, forecast without any day of the same weekday and weather.

    ``rmse`` is that of low-rank frames, ``rmse_calendar`` that of mean frames, which fall back to the weekday and hour in other
    weather.  Days of unknown weather are trained on but not scored.  All fits, one for each combination, share their passes.
    """
    inp = ForecastInputs.load(spark, tables_dir, period, store_path=store_path)
    slots = inp.calendar_slots(*period)
    data = low_rank.sum_by_context(inp.density_of(*period), slots)
    weekday, _, weather = low_rank.CONTEXTS.T
    known = [(d, w) for d in range(7) for w in (low_rank.DRY, low_rank.WET)]
    used = np.array([~((weekday == d) & (weather == w)) for d, w in known])
    model = low_rank.fit_low_rank(data, used, rank)

    area_counts = areas_per_cell(inp.areas())
    # At most as many rows as the grid has cells.
    cells = data.cells.join(F.broadcast(area_counts.select("i", "j")), ["i", "j"], "left_semi")
    forecasts = F.explode(F.array(
        F.struct(F.lit("low_rank").alias("model"), F.col("prediction").alias("cars")),
        F.struct(F.lit("calendar").alias("model"), F.col("calendar").alias("cars")),
    )).alias("f")
    contexts = low_rank.forecast_unused(cells, model).select("context", "i", "j", forecasts)
    scored = slots.where("is_dry IS NOT NULL").withColumn("context", low_rank.context_number())
    predicted = scored.join(contexts, "context").select("f.model", *SLOT_KEY, "i", "j", F.col("f.cars").alias("prediction"))
    models = F.explode(F.array(F.lit("low_rank"), F.lit("calendar"))).alias("model")
    errors = metrics.region_rmse(predicted, inp.density_of(*period).select("*", models), scored.select("*", models), area_counts, ("model",))

    def rmse_of(model: str):
        return F.max(F.when(F.col("model") == model, F.col("rmse")))

    both = errors.groupBy(*SLOT_KEY).agg(F.max("n_areas").alias("n_areas"), rmse_of("calendar").alias("rmse_calendar"), rmse_of("low_rank").alias("rmse"))
    scores = scored.join(both, SLOT_KEY).select(*SLOT_KEY, "weekday", "is_dry", "n_areas", "rmse_calendar", "rmse").checkpoint()
    means = scores.agg(F.avg("rmse_calendar").alias("calendar"), F.avg("rmse").alias("low_rank")).first()
    log.info("unseen contexts: mean region rmse %s with calendar means, %s with low-rank frames", means.calendar, means.low_rank)
    return scores
