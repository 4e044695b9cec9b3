"""Hourly density maintained from a stream of delivered shard lines.

Lines of both fleets arrive as files in any order, late or more than once.
Each micro-batch writes its distinct (day, hour, car, raw cell) visits to a
folder of its own, then counts the days it touched anew from all visits of
those days and replaces them in the density store.

No streaming state is kept, and no line is dropped for lateness: late lines
of any age find the earlier visits of their day in the visits table.

Restart safety: a batch that is replayed after a stop, wherever it was,
replaces its own visits and counts its days again in full.  So a day that was
deleted but not yet written again is restored, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.operators import density as dens
from fleetgrid.operators.frames import slot_spine
from fleetgrid.sources import store
from fleetgrid.sources.tables import FLEET_SCHEMAS
from fleetgrid.sources.workspace import ensure_checkpoint_dir, output_dir

VISITS_SCHEMA = "hour int, car_id string, qi int, qj int, batch long, day date"


def line_stream(spark: SparkSession, path: str, fleet: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one fleet's delivered lines from Parquet files under ``path``."""
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
        + list(FLEET_SCHEMAS[fleet].fields)
    )
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("source_file", "car_id", "date_time", "lat", "lon")


def recount_days(batch: DataFrame, batch_id: int, visits_path: str, store_path: str) -> None:
    """Add one micro-batch's visits to the visits table and count its days anew in the density store."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    own = f"{visits_path}/batch={batch_id}"
    dens.car_cell_visits(batch).write.mode("overwrite").partitionBy("day").parquet(own)
    visits = spark.read.schema(VISITS_SCHEMA).parquet(visits_path)
    days = visits.where(F.col("batch") == batch_id).select("day").distinct().checkpoint()
    if days.isEmpty():
        return
    # One row per day the batch touched: the visits of other days are pruned by partition.
    of_days = visits.join(F.broadcast(days), "day").select("day", "hour", "car_id", "qi", "qj").distinct()
    store.write_density_store(dens.density_from_visits(of_days), slot_spine(days), store_path)


def start_density_stream(
    lines: DataFrame,
    store_path: str,
    visits_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the streaming density query writing into ``store_path``; returns the StreamingQuery."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: recount_days(df, batch_id, visits_path, store_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_hourly_density(
    spark: SparkSession,
    landing: dict[str, str],
    out_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume each fleet's landing folder of line files to the end; return the resulting density store.

    ``landing`` maps a fleet name to the folder its line files arrive in.
    Running again with the same ``out_path`` resumes from the checkpoint and
    reads only files that arrived since.
    """
    out_path = out_path or output_dir(spark, "density_stream")
    streams = [line_stream(spark, path, fleet, max_files_per_trigger) for fleet, path in landing.items()]
    lines = streams[0]
    for s in streams[1:]:
        lines = lines.unionByName(s)
    query = start_density_stream(lines, f"{out_path}/store", f"{out_path}/visits", f"{out_path}/checkpoint")
    query.awaitTermination()
    return store.read_density(spark, f"{out_path}/store")
