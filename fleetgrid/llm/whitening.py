"""Whitening of embeddings: principal directions, each scaled to a variance of one.

The centred rows are a block matrix spread over the cluster.  Its transpose times itself is the scatter matrix,
which is only as large as the vectors are wide; the driver works out its eigenvectors, and a second product
projects every row on them.  No task holds more than some blocks of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored
from fleetgrid.llm.vectors import whole_vectors

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
# A block's number has that of the task above these bits, until gaps are closed.
BLOCK_BITS = 33


def _in_blocks(rows: DataFrame, height: int) -> DataFrame:
    """Rows (vec_id, x) in a stored table of blocks (at, ids, x) of up to ``height`` rows, numbered from 0 without gaps."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << BLOCK_BITS
        for batch in batches:
            for start in range(0, batch.num_rows, height):
                part = batch.slice(start, height)
                x = part["x"].flatten().to_numpy().astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([x])], ["at", "ids", "x"])
                at += 1

    blocks = stored(rows.mapInArrow(pack, "at long, ids array<long>, x binary"), "vector-blocks")
    task = F.shiftright("at", BLOCK_BITS)
    gaps, before = [], 0
    for number, count in sorted(blocks.groupBy(task.alias("task")).count().collect()):
        gaps.append((number, (number << BLOCK_BITS) - before))
        before += count
    # One line for each task that wrote the table.
    gap = blocks.sparkSession.createDataFrame(gaps, "task long, gap long")
    return blocks.withColumn("task", task).join(F.broadcast(gap), "task").select((F.col("at") - F.col("gap")).alias("at"), "ids", "x")


def _centred(blocks: DataFrame, mean: np.ndarray, height: int) -> BlockMatrix:
    """The vectors of a table of blocks less their mean, as a block matrix one block wide."""

    def block(row) -> tuple[tuple[int, int], DenseMatrix]:
        x = np.frombuffer(row.x, "<i8").reshape(-1, len(mean)) - mean
        return (row.at, 0), DenseMatrix(*x.shape, x.ravel(), isTransposed=True)

    return BlockMatrix(blocks.select("at", "x").rdd.map(block), height, len(mean), height * blocks.count(), len(mean))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, added up over many tasks before the last."""
    splits = min(matrix.numRowBlocks, matrix.blocks.getNumPartitions())
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(embeddings: DataFrame, components: int = 4, steps: float = 256, height: int = 1024) -> DataFrame:
    """Every vector projected on the leading principal directions, each scaled to a variance of one.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are not read.  Components are rounded down
    to steps of 1 / ``steps``, and means and covariances count each distinct vector x once, so copies don't
    pull the directions.  Rows with a null vector, or a null or non-finite component, are left out; repeated rows
    are each returned; shorter vectors are filled up with zeros; an empty table gives no rows.

    One row per vector and component: ``n`` distinct vectors, ``deviation`` the sum over dimensions of
    (n * x - sum of x)^2 (null if beyond a long), ``whitened`` the scaled projection, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the covariance of all ``whitened`` values is from the identity.
    Directions in which the distinct vectors don't vary are left out.  Blocks have up to ``height`` rows.
    """
    spark = embeddings.sparkSession
    whole, width = whole_vectors(embeddings, steps, "vec_id")
    if width == 0:
        return spark.createDataFrame([], SCHEMA)
    fitted = stored(whole.dropDuplicates(["x"]), "distinct-vectors")
    # A decimal, as a sum of longs may exceed a long.
    totals = fitted.agg(F.count("*"), *(F.sum(F.col("x")[d].cast("decimal(20,0)")) for d in range(width))).first()
    n, sums = totals[0], [int(s) for s in totals[1:]]
    mean = np.array([s / n for s in sums])

    # Products read their factors several times.  Blocks lost with an executor are made again from the stored table.
    fit = _centred(_in_blocks(fitted, height), mean, height).persist(StorageLevel.MEMORY_AND_DISK)
    values, vectors = np.linalg.eigh(_scatter(fit) / n)
    order = [k for k in np.argsort(-values)[:components] if values[k] > width * np.finfo(float).eps * max(values.max(), 0)]
    if not order:
        return spark.createDataFrame([], SCHEMA)
    scaled = vectors[:, order] / np.sqrt(values[order])
    to_white = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel(), isTransposed=True))], 1), width, len(order))
    error = float(np.abs(_scatter(fit.multiply(to_white)) / n - np.eye(len(order))).max())

    fit._java_matrix_wrapper._java_model.blocks().unpersist(False)

    # Sums wrap around in a long, and so do differences from them; those that fit come out right.
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).astype(np.int64)
    explained = values[order] / values.sum()

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, z in zip(*(batch[name].to_pylist() for name in ("ids", "x", "z"))):
                x, z = np.frombuffer(x, "<i8").reshape(-1, width), np.frombuffer(z).reshape(-1, len(order))
                too_large = ((x - mean) ** 2).sum(1) * float(n) ** 2 >= 2**63
                deviation = pa.array(((n * x - wrapped) ** 2).sum(1), mask=too_large)
                for k in range(len(order)):
                    same = [np.full(len(ids), value) for value in (k + 1, n, explained[k], error)]
                    columns = [ids, same[0].astype(np.int32), same[1], deviation, z[:, k], *same[2:]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in SCHEMA.split(", ")])

    blocks = _in_blocks(whole, height)
    white = _centred(blocks, mean, height).multiply(to_white).blocks.map(lambda block: (block[0][0], block[1].toArray().tobytes()))
    return blocks.join(spark.createDataFrame(white, "at long, z binary"), "at").select("ids", "x", "z").mapInArrow(rows_of, SCHEMA)
