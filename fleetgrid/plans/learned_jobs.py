"""Learned models on MLlib: a gradient-boosted density regressor and a frame realism classifier.

``forecast_learned`` fits a non-linear regressor of a cell's density on the
slot's hour, weekday and weather, the cell's position and its training mean,
and backtests it at the target areas exactly as the mean-frame models are
backtested.  Training rows are the dense frames of the training slots at the
cells the areas read (an area's value is one cell), so the fit grows with
slots x area cells, not with the grid or the pings.

``score_frame_realism`` trains a small multilayer perceptron that tells real
stored frames from synthetic frames drawn cell by cell from history (which
lose the correlation between cells), on frame-level statistics that measure
that correlation, and scores every frame's probability of being real, with
a held-out split.  ``logit_loss`` summarises those scores as
sigmoid cross-entropy terms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.grid import DEFAULT_GRID
from fleetgrid.operators import metrics
from fleetgrid.operators.frames import SLOT_KEY, frame_entries
from fleetgrid.operators.regions import area_cells
from fleetgrid.operators.synthetic import hashed_uniform, sample_frames
from fleetgrid.plans.forecast_jobs import BACKTEST_TEST, BACKTEST_TRAIN, ForecastInputs, region_backtest
from fleetgrid.plans.frame_jobs import density_and_slots
from fleetgrid.sources.workspace import ensure_checkpoint_dir

FEATURES = ["hour", "weekday", "is_dry", "i", "j", "cell_mean"]
UNKNOWN_WEATHER = -1


def _area_cells(inp: ForecastInputs) -> DataFrame:
    """Distinct on-grid centre cells of the target areas; at most one row per grid cell."""
    cells = area_cells(inp.areas()).where(F.col("center_i").isNotNull())
    return cells.select(F.col("center_i").alias("i"), F.col("center_j").alias("j")).distinct()


def _training_rows(inp: ForecastInputs, first_day: str, last_day: str) -> DataFrame:
    """Mean density of every grid cell per weekday, hour and weather: (weekday, hour, is_dry, i, j, cars, n_slots).

    With ``n_slots`` as weight, a squared-error fit on these means has the same optimum as one on all slots.
    Their number is bounded by contexts x cells, however many days there are.
    """
    context = ["weekday", "hour", "is_dry"]
    slots = inp.calendar_slots(first_day, last_day).withColumn("is_dry", F.coalesce("is_dry", F.lit(UNKNOWN_WEATHER)))
    counted = inp.density_of(first_day, last_day).join(slots.select(*SLOT_KEY, "weekday", "is_dry"), SLOT_KEY)
    sums = counted.groupBy(*context, "i", "j").agg(F.sum("cars").alias("cars"))
    every = slots.groupBy(*context).agg(F.count("*").alias("n_slots")).withColumn("pos", F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_GRID.n_cells - 1))))
    every = every.select(*context, "n_slots", DEFAULT_GRID.i_of(F.col("pos")).alias("i"), DEFAULT_GRID.j_of(F.col("pos")).alias("j"))
    mean = F.coalesce(F.col("cars"), F.lit(0)) / F.col("n_slots")
    return every.join(sums, [*context, "i", "j"], "left").select(*context, "i", "j", mean.alias("cars"), "n_slots")


def _scored_rows(inp: ForecastInputs, first_day: str, last_day: str) -> DataFrame:
    """(day, hour, weekday, is_dry, i, j) of the period's slots at the area cells, the only ones a region score reads."""
    slots = inp.calendar_slots(first_day, last_day).select(*SLOT_KEY, "weekday", "is_dry")
    cells = _area_cells(inp).agg(F.collect_list(F.struct("i", "j")).alias("cells")).first()["cells"]
    listed = F.array(*(F.struct(F.lit(c.i).alias("i"), F.lit(c.j).alias("j")) for c in cells))
    return slots.withColumn("cell", F.explode(listed)).select(*slots.columns, "cell.i", "cell.j")


def _with_features(rows: DataFrame, cell_means: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(cell_means), ["i", "j"], "left").select(
        *rows.columns,
        F.col("hour").cast("double").alias("hour_f"),
        F.col("weekday").cast("double").alias("weekday_f"),
        F.coalesce(F.col("is_dry"), F.lit(UNKNOWN_WEATHER)).cast("double").alias("is_dry_f"),
        F.col("i").cast("double").alias("i_f"),
        F.col("j").cast("double").alias("j_f"),
        F.coalesce(F.col("cell_mean"), F.lit(0.0)).alias("cell_mean_f"),
    )


def fit_learned(inp: ForecastInputs, train=BACKTEST_TRAIN, max_iter: int = 30, max_depth: int = 5, seed: int = 7):
    """Fit the GBT pipeline on the training rows; returns (model, per-cell training means)."""
    ensure_checkpoint_dir(inp.spark)
    rows = _training_rows(inp, *train).checkpoint()
    cell_mean = F.sum(F.col("cars") * F.col("n_slots")) / F.sum("n_slots")
    cell_means = rows.groupBy("i", "j").agg(cell_mean.alias("cell_mean"))
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in FEATURES], outputCol="features")
    gbt = GBTRegressor(labelCol="cars", featuresCol="features", weightCol="n_slots", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(_with_features(rows, cell_means)), cell_means


def predict_learned(model, cell_means: DataFrame, rows: DataFrame) -> DataFrame:
    """Sparse integer forecast (day, hour, i, j, prediction): clamped at 0 and truncated."""
    scored = model.transform(_with_features(rows, cell_means))
    pred = F.greatest(F.col("prediction"), F.lit(0.0)).cast("int")
    return scored.select(*SLOT_KEY, "i", "j", pred.alias("prediction")).where(F.col("prediction") != 0)


def forecast_learned(spark: SparkSession, tables_dir: str, train=BACKTEST_TRAIN, test=BACKTEST_TEST) -> DataFrame:
    """GBT density regressor backtested at area centres: (day, hour, n_areas, rmse) per test slot."""
    inp = ForecastInputs.load(spark, tables_dir, train, test)
    model, cell_means = fit_learned(inp, train)
    pred = predict_learned(model, cell_means, _scored_rows(inp, *test))
    return region_backtest(inp, pred, test).checkpoint()


def learned_loss_curve(spark: SparkSession, tables_dir: str, rounds: int = 30, train=BACKTEST_TRAIN, test=BACKTEST_TEST) -> DataFrame:
    """Training and held-out loss of the learned forecast after every boosting round: (round, train_loss, test_loss, best).

    A loss is the mean squared difference, in hundreds of cars, over all slots and cells, before anything is cut off.  Round 0 forecasts the
    mean of the training labels; ``best`` marks the round with the least held-out loss.

    All slots of a context are forecast alike, so their loss follows from the context's mean and the sum of all squares.
    """
    inp = ForecastInputs.load(spark, tables_dir, train, test)
    model, cell_means = fit_learned(inp, train, max_iter=rounds)
    assembler, boosted = model.stages
    losses, first = [], None
    for period in (train, test):
        rows = _with_features(_training_rows(inp, *period), cell_means)
        scored = assembler.transform(rows).select("cars", "n_slots", "features")
        for k, tree in enumerate(boosted.trees):
            scored = tree.setFeaturesCol("features").setPredictionCol(f"tree_{k}").transform(scored)
        sums = [F.sum(F.col("n_slots")).alias("n"), F.sum(F.col("n_slots") * F.col("cars")).alias("cars")]
        forecast = F.lit(0.0)
        for k, weight in enumerate(boosted.treeWeights):
            forecast = forecast + F.lit(weight) * F.col(f"tree_{k}")
            scored = scored.withColumn(f"round_{k + 1}", forecast)
            forecast = F.col(f"round_{k + 1}")
            sums.append(F.sum(F.col("n_slots") * forecast * (forecast - 2 * F.col("cars"))).alias(f"loss_{k + 1}"))
        total = scored.agg(*sums).first()
        squares = inp.density_of(*period).agg(F.sum(F.col("cars") * F.col("cars"))).first()[0] or 0
        mean = total.cars / total.n
        first = mean if first is None else first
        changes = [first * (first - 2 * mean) * total.n, *(total[f"loss_{k}"] for k in range(1, len(boosted.trees) + 1))]
        losses.append([(squares + change) / total.n / 100**2 for change in changes])
    best = min(range(len(losses[1])), key=losses[1].__getitem__)
    curve = [(k, *both, int(k == best)) for k, both in enumerate(zip(*losses))]
    return spark.createDataFrame(curve, "round int, train_loss double, test_loss double, best int")


# -- realism classifier ---------------------------------------------------------

def _real_frames(density: DataFrame, slots: DataFrame) -> DataFrame:
    ent = frame_entries(density, slots, "cars")
    return ent.select(
        F.lit(1).alias("is_real"), *SLOT_KEY, F.lit(None).cast("int").alias("sample"),
        F.transform("entries", lambda e: e["v"].cast("double")).alias("values"),
    )


def _synthetic_frames(density: DataFrame, slots: DataFrame, n_samples: int, seed: int) -> DataFrame:
    samples = sample_frames(density, slots, n_samples, seed)
    entry = F.struct(DEFAULT_GRID.position("i", "j").alias("pos"), F.col("cars").cast("double").alias("v"))
    # One group per sample holds exactly one entry per grid cell.
    packed = samples.groupBy("sample").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return packed.select(
        F.lit(0).alias("is_real"), F.lit(None).cast("date").alias("day"), F.lit(None).cast("int").alias("hour"),
        "sample", F.transform("entries", lambda e: e["v"]).alias("values"),
    )


def frame_statistics(values, grid=DEFAULT_GRID) -> list:
    """Frame-level statistics of a packed frame column, as named columns.

    A synthetic frame keeps each cell's distribution but draws cells from
    different slots, so what differs is how cells move together: the total,
    the number of busy cells, the peak, the energy, and the products of
    horizontally and vertically adjacent cells.
    """
    n, cols = grid.n_cells, grid.n_cols
    col = F.col(values)

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)

    left, right = F.slice(col, 1, n - 1), F.slice(col, 2, n - 1)
    up, down = F.slice(col, 1, n - cols), F.slice(col, cols + 1, n - cols)
    return [
        total(col).alias("total"),
        F.size(F.filter(col, lambda v: v > 0)).cast("double").alias("busy_cells"),
        F.array_max(col).alias("peak"),
        total(F.transform(col, lambda v: v * v)).alias("energy"),
        total(F.zip_with(left, right, lambda a, b: a * b)).alias("row_pairs"),
        total(F.zip_with(up, down, lambda a, b: a * b)).alias("column_pairs"),
    ]


STAT_NAMES = ["total", "busy_cells", "peak", "energy", "row_pairs", "column_pairs"]


def frame_realism_scores(
    spark: SparkSession,
    tables_dir: str,
    hidden: int = 8,
    max_iter: int = 200,
    holdout: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """(is_real, day, hour, sample, split, p_real, logit) for every real and synthetic frame.

    Synthetic frames are as many as real ones.  Frames are split by a hash of
    their key; the pipeline (statistics, standardisation, a multilayer
    perceptron) is fitted on the 'train' split only.  ``logit`` is the
    log-odds of being real, from the output layer.
    """
    ensure_checkpoint_dir(spark)
    density, slots = (frame.checkpoint() for frame in density_and_slots(spark, tables_dir))
    frames = _real_frames(density, slots).unionByName(_synthetic_frames(density, slots, slots.count(), seed))
    key = F.concat_ws(":", F.lit(str(seed)), F.col("is_real").cast("string"),
                      F.coalesce(F.col("day").cast("string"), F.lit("")),
                      F.coalesce(F.col("hour").cast("string"), F.lit("")),
                      F.coalesce(F.col("sample").cast("string"), F.lit("")))
    split = F.when(hashed_uniform(key) < F.lit(holdout), "holdout").otherwise("train")
    data = frames.select(
        "is_real", "day", "hour", "sample", split.alias("split"), *frame_statistics("values"),
        F.col("is_real").cast("double").alias("label"),
    ).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=STAT_NAMES, outputCol="stats"),
        StandardScaler(inputCol="stats", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[len(STAT_NAMES), hidden, 2], maxIter=max_iter, seed=seed,
                                       labelCol="label", featuresCol="features"),
    ])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return model.transform(data).select(
        "is_real", "day", "hour", "sample", "split",
        prob[1].alias("p_real"), (raw[1] - raw[0]).alias("logit"),
    )


def score_frame_realism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each stored or synthetic frame is real, from a classifier fitted on a split."""
    return frame_realism_scores(spark, tables_dir).checkpoint()


def logit_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid cross-entropy of the realism classifier's logits, one row per split: real, fake, total and generator terms."""
    return metrics.logit_loss(frame_realism_scores(spark, tables_dir), "split")

