"""Column profiles: count, mean, sample deviation, min, exact quartiles and max per group.

Everything is worked out from counts per distinct value, so the source is read once and
a value that many rows share (a zero speed, say) is one row after the first aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgrid.sources.workspace import ensure_checkpoint_dir

QUANTILES = (0.25, 0.5, 0.75)


def exact_quantiles(counts: DataFrame, group: Sequence[str], quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at rank q * (n - 1): (group..., q array).

    ``counts`` holds (group..., value, n), each value once.  They are dealt out by ranges of
    value, so no group is gathered in one task; the counts of whole ranges tell how many
    values lie before each range, and every rank is read in the range that holds it.
    """
    group = list(group)
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = counts.select(*group, "value", "n").repartitionByRange(*group, "value")
    # The checkpoint keeps each row's range for good, also if an executor is lost.
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    parts = ranged.groupBy(*group, "part").agg(F.sum("n").alias("in_part")).select(
        *group, "part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"), F.sum("in_part").over(whole).alias("total")
    )
    upto = Window.partitionBy("part", *group).orderBy("value")
    placed = ranged.join(parts, [*group, "part"]).withColumn("end", F.col("before") + F.sum("n").over(upto))

    wanted = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q")
    at = F.col("q") * (F.col("total") - 1)
    holds = [(F.col("end") - F.col("n") <= rank) & (rank < F.col("end")) for rank in (F.floor(at), F.ceil(at))]
    found = placed.select(*group, "value", "n", "end", "total", wanted).where(holds[0] | holds[1])
    ends = found.groupBy(*group, "q").agg(
        F.max(F.when(holds[0], F.col("value"))).alias("low"), F.max(F.when(holds[1], F.col("value"))).alias("high"),
        F.max(at - F.floor(at)).alias("share"),
    )
    quantile = F.struct("q", (F.col("low") + F.col("share") * (F.col("high") - F.col("low"))).alias("v"))
    return ends.groupBy(*group).agg(F.array_sort(F.collect_list(quantile)).alias("qs")).select(*group, F.col("qs.v").alias("q"))


def describe(counts: DataFrame, group: Sequence[str], all_groups: DataFrame) -> DataFrame:
    """Profile of the counted values per group: n, mean, std (n-1), min, p25, p50, p75, max.

    ``counts`` holds (group..., value, n), each value once and none of them null.  Groups of
    ``all_groups`` without any value get a row with n = 0 and null statistics.
    """
    group = list(group)
    sums = counts.groupBy(*group).agg(
        F.sum("n").alias("total"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    off = F.col("value") - F.col("mean")
    spread = counts.join(sums, group).groupBy(*group).agg(F.sum(off * off * F.col("n")).alias("squares"))
    out = all_groups.join(sums, group, "left").join(spread, group, "left").join(exact_quantiles(counts, group), group, "left")
    return out.select(
        *group,
        F.coalesce("total", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("total") > 1, F.sqrt(F.col("squares") / (F.col("total") - 1))).alias("std"),
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )
