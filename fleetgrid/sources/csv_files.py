"""Delivered fleet CSV files: typed scans by header name, and scans with inferred types.

Shard files arrive as CSV with a header line.  Spark binds a schema to CSV columns
by position, so a typed scan first reads the headers and then scans files of one
column order together, each with the schema in that order.  An inferred scan
lets Spark guess the types, then re-reads with chosen columns pinned to text:
casting a guessed integer back to text would lose leading zeros (``007``).

Every scan records the file each line came from as ``source_file``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_source(df: DataFrame) -> DataFrame:
    # A folder layout that already names the file (source_file=... partitions) wins.
    if "source_file" in df.columns:
        return df
    return df.select(F.col("_metadata.file_name").alias("source_file"), "*")


def csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(path, names) of every CSV file under a folder; only first lines are read."""

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, names = batch.column(0).to_pylist(), []
            for path in paths:
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and "://" not in path else path)
                with store.open_input_stream(name) as file, io.TextIOWrapper(file, "utf-8-sig", newline="") as text:
                    names.append(next(csv.reader(text), []))
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(names, pa.list_(pa.string()))], ["path", "names"])

    # The file contents are not read here, as only the paths are selected.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    return files.select("path").mapInArrow(first_lines, "path string, names array<string>")


def read_csv_by_name(spark: SparkSession, folder: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """All CSV files under a folder with fixed types, columns bound by header name in whatever order they come.

    Columns that ``schema`` doesn't name are ignored; a file that lacks one raises ValueError.  Files with the
    same header are scanned together.  ``mode='FAILFAST'`` aborts on a malformed line instead of reading it as nulls.
    """
    types = {f.name: f.dataType for f in schema.fields}
    same = csv_headers(spark, folder).groupBy("names").agg(F.collect_list("path").alias("paths")).collect()
    scans = []
    for names, paths in same:
        lacking = [name for name in types if name not in names]
        if lacking:
            raise ValueError(f"{paths[0]} has no column {', '.join(lacking)}")
        found = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
        reader = spark.read.schema(found).option("header", True).option("enforceSchema", False).option("mode", mode)
        scans.append(_with_source(reader.option("basePath", folder).csv(paths)).select("source_file", *types))
    if not scans:
        return spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType()), *schema.fields]))
    return reduce(DataFrame.unionByName, scans)


def inferred_schema(spark: SparkSession, paths: Sequence[str] | str, text_columns: Sequence[str] = (),
                    sampling_ratio: float = 1.0) -> T.StructType:
    """Column types Spark infers from the files, with ``text_columns`` pinned to strings."""
    sample = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    pinned = set(text_columns)
    return T.StructType([
        T.StructField(f.name, T.StringType() if f.name in pinned else f.dataType, True)
        for f in sample.schema.fields
    ])


def read_csv_inferred(spark: SparkSession, paths: Sequence[str] | str, text_columns: Sequence[str] = ("system_mode",),
                      sampling_ratio: float = 1.0) -> DataFrame:
    """CSV files with inferred column types, except ``text_columns``, which stay text as delivered.

    Inference is one pass over the files (or over ``sampling_ratio`` of
    them); the second pass reads with the patched schema, so pinned values are
    never parsed as numbers.
    """
    schema = inferred_schema(spark, paths, text_columns, sampling_ratio)
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
    return _with_source(reader.csv(list(paths) if not isinstance(paths, str) else paths))
