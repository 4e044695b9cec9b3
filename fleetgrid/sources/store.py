"""The density store: hourly density frames kept as Parquet, by day and in whole versions.

Layout under a store folder::

    density/commit=C/day=YYYY-MM-DD/*.parquet   (hour int, i int, j int, cars bigint), sorted by hour, i, j
    slots/commit=C/day=YYYY-MM-DD/*.parquet     (hour int, n_rows bigint), every stored hour
    versions/00000001.json, ...                 for each day the commit that holds it

A write puts the days that it replaces under a new commit, and then names a new version file, in one step, that
points to this commit for these days and to earlier ones for all others.  So a reader sees a version whole or not at all,
also while another is written or after a write that stopped half-way; and earlier versions stay readable.
The ``slots`` manifest lists every stored hour with its number of non-empty cells, so an empty hour
(``n_rows = 0``) is told apart from a missing one.  A range of days opens the files of these days only.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.operators.frames import SLOT_KEY
from fleetgrid.sources.workspace import ensure_checkpoint_dir

DENSITY_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("cars", T.LongType()),
    T.StructField("commit", T.StringType()),
    T.StructField("day", T.DateType()),
])

SLOTS_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("commit", T.StringType()),
    T.StructField("day", T.DateType()),
])


@dataclass(frozen=True)
class Version:
    """A published state of the store: for each day (yyyy-MM-dd) its commit, and whether it has any density rows.

    ``label`` is a name that the writer gave it, such as the date of a nightly run.
    """

    number: int = 0
    label: str | None = None
    days: dict[str, tuple[str, bool]] = field(default_factory=dict)

    def paths(self, store_path: str, table: str, first_day: str | None, last_day: str | None) -> list[str]:
        chosen = ((day, *at) for day, at in self.days.items() if (first_day or day) <= day <= (last_day or day))
        return [f"{store_path}/{table}/commit={commit}/day={day}" for day, commit, busy in chosen if busy or table == "slots"]


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def versions(spark: SparkSession, store_path: str) -> list[int]:
    """Numbers of all published versions, oldest first; none if there is no store."""
    files, folder = _folder(spark, f"{store_path}/versions")
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())


def read_version(spark: SparkSession, store_path: str, number: int | None = None) -> Version:
    """A published version, by default the latest; an empty one if nothing was published yet."""
    number = number or max(versions(spark, store_path), default=0)
    if number == 0:
        return Version()
    files, path = _folder(spark, f"{store_path}/versions/{number:08d}.json")
    stream = files.open(path)
    try:
        found = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return Version(number, found["label"], {day: tuple(at) for day, at in found["days"].items()})


def _publish(spark: SparkSession, store_path: str, label: str | None, days: dict[str, tuple[str, bool]]) -> Version:
    """Name the next version, which has these days beside all others of the version before it.

    The file is written under another name and then renamed, which fails if a writer beside this one was faster; its
    version is then the one to build on.
    """
    while True:
        before = read_version(spark, store_path)
        version = Version(before.number + 1, label, before.days | days)
        files, draft = _folder(spark, f"{store_path}/versions/_{uuid.uuid4().hex}")
        _, final = _folder(spark, f"{store_path}/versions/{version.number:08d}.json")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"label": label, "days": version.days}), "utf-8"))
        finally:
            stream.close()
        if not files.exists(final) and files.rename(draft, final):
            return version
        files.delete(draft, False)


def manifest_of(density: DataFrame, slots: DataFrame, *by: str) -> DataFrame:
    """(by..., day, hour, n_rows) for every slot, 0 where the slot has no density rows."""
    key = [*by, *SLOT_KEY]
    counts = density.groupBy(*key).agg(F.count("*").alias("n_rows"))
    return slots.join(counts, key, "left").select(*key, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def _write(density: DataFrame, slots: DataFrame, store_path: str) -> list[Version]:
    """Write the days of all labels at once, then publish one version for each label, in order."""
    spark = density.sparkSession
    ensure_checkpoint_dir(spark)
    commit = F.concat(F.lit(f"{uuid.uuid4().hex[:12]}-"), F.substring(F.md5("label"), 1, 12)).alias("commit")
    # Checkpointed, so that both tables are written from the same result; it is small next to the pings.
    density = density.select(
        "label", commit, "day", F.col("hour").cast("int"), F.col("i").cast("int"), F.col("j").cast("int"), F.col("cars").cast("bigint")
    ).checkpoint()
    manifest = manifest_of(density, slots, "label").select("*", commit).checkpoint()
    for table, rows, order in (("density", density, ["hour", "i", "j"]), ("slots", manifest, ["hour"])):
        by_day = rows.drop("label").repartition("commit", "day").sortWithinPartitions("commit", "day", *order)
        by_day.write.mode("append").partitionBy("commit", "day").parquet(f"{store_path}/{table}")
    # One row for each version and day that it replaces.
    replaced: dict[str, dict] = {}
    for row in manifest.groupBy("label", "commit", "day").agg(F.sum("n_rows").alias("n")).collect():
        replaced.setdefault(row.label, {})[row.day.isoformat()] = (row.commit, row.n > 0)
    return [_publish(spark, store_path, label, replaced[label]) for label in sorted(replaced)]


def write_versions(density: DataFrame, slots: DataFrame, store_path: str) -> list[Version]:
    """Publish one version for each value of the text column ``label``, in order.

    Both frames have ``label``; a version replaces the days of its ``slots`` by its ``density`` (day, hour, i, j, cars).
    Labels that the store has already are left out, so a job that is run again publishes nothing twice.
    """
    spark = density.sparkSession
    known = [read_version(spark, store_path, number).label for number in versions(spark, store_path)]
    new = ~F.col("label").isin(known)
    return _write(density.where(new), slots.where(new), store_path)


def write_density_store(density: DataFrame, slots: DataFrame, store_path: str) -> None:
    """Replace the days of ``slots`` in the store with ``density`` (day, hour, i, j, cars), as a new version."""
    label = F.lit(f"run {uuid.uuid4().hex[:12]}").alias("label")
    _write(density.select("*", label), slots.select("*", label), store_path)


def _read(spark: SparkSession, store_path: str, table: str, schema: T.StructType, first_day, last_day, version) -> DataFrame:
    paths = read_version(spark, store_path, version).paths(store_path, table, first_day, last_day)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store_path}/{table}").parquet(*paths)


def read_slots(spark: SparkSession, store_path: str, first_day: str | None = None, last_day: str | None = None,
               version: int | None = None) -> DataFrame:
    """The manifest of a version, by default the latest: (day, hour, n_rows) of every stored slot in the day range."""
    return _read(spark, store_path, "slots", SLOTS_SCHEMA, first_day, last_day, version).select("day", "hour", "n_rows")


def read_density(spark: SparkSession, store_path: str, first_day: str | None = None, last_day: str | None = None,
                 version: int | None = None) -> DataFrame:
    """Sparse density (day, hour, i, j, cars) of a version, by default the latest; only the files of the day range are read."""
    return _read(spark, store_path, "density", DENSITY_SCHEMA, first_day, last_day, version).select("day", "hour", "i", "j", "cars")
