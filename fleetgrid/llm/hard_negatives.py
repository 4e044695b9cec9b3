"""Mining of hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Candidates are stored in blocks of one label, in the order of a Hilbert curve through the widest dimensions, so that
rows of a block are near each other.  A block's row also holds the least and greatest value of every dimension.  From
these alone follow bounds on the inner products of any anchor with the block, and only blocks that may hold a positive, or
a score within one of the anchor's windows, are read and multiplied with it.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored
from fleetgrid.llm.vectors import whole_vectors

CURVE_DIMENSIONS, CURVE_BITS = 8, 7
BLOCK = (
    "block long, label long, low array<double>, high array<double>, ids array<long>, vectors binary, "
    "anchors array<struct<anchor_id: long, least: double, vector: binary>>"
)
RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
STEP_ROWS = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole coordinates under 2**bits on the Hilbert curve through their space."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


class Best:
    """The ``k`` highest scores seen for each of ``n`` searches, ties by smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows, k = np.unique(at), self.scores.shape[1]
        at = np.concatenate([at, rows.repeat(k)])
        scores = np.concatenate([scores, self.scores[rows].ravel()])
        ids = np.concatenate([ids, self.ids[rows].ravel()])
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        kept = rank < k
        self.scores[at[kept], rank[kept]] = scores[order][kept]
        self.ids[at[kept], rank[kept]] = ids[order][kept]

    def found(self) -> pa.RecordBatch:
        at, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_pydict({"search": at, "id": self.ids[at, place], "score": self.scores[at, place].astype(np.int64)})


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(-1, width)


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each anchor can have with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _store_blocks(rows: DataFrame, width: int, block_rows: int, anchor_every: int, positives: int) -> DataFrame:
    """Rows (vec_id, label, x) in a stored table of blocks in curve order, with the anchors among them."""
    spread = rows.agg(*(f(F.col("x")[d].cast("double")) for f in (F.min, F.max, F.stddev_pop) for d in range(width))).first()
    low, high, deviation = np.array(spread, float).reshape(3, width)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    scale = (2**CURVE_BITS - 1) / np.maximum(high - low, 1)[axes]

    def vectors_of(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors_of(batch["x"])
            key = hilbert_keys((x[:, axes] - low[axes]) * scale, CURVE_BITS)
            vectors = pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(key), vectors], ["vec_id", "label", "key", "x"])

    def block_of(number: int, label: int, ids: list[int], vectors: list[bytes]) -> dict:
        x, own = _matrix(vectors, width), np.array(ids)
        chosen = np.flatnonzero(own % anchor_every == 0)
        scores = np.where(own[chosen, None] == own, -np.inf, x[chosen] @ x.T)
        # Every positive scores at least as much as the last of those in the anchor's own block.
        least = np.sort(scores, axis=1)[:, -positives] if len(own) >= positives else np.full(len(chosen), -np.inf)
        anchors = [{"anchor_id": ids[k], "least": s, "vector": vectors[k]} for k, s in zip(chosen, least.tolist())]
        return {"block": number, "label": label, "low": x.min(0), "high": x.max(0), "ids": ids, "vectors": b"".join(vectors), "anchors": anchors}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, label, ids, vectors = TaskContext.get().partitionId() << 32, None, [], []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("vec_id", "label", "x"))):
                if ids and (row[1] != label or len(ids) == block_rows):
                    yield pa.RecordBatch.from_pylist([block_of(number, label, ids, vectors)], schema)
                    number, ids, vectors = number + 1, [], []
                # Copies of a row are neighbours; they count once.
                if not ids or (row[0], row[2]) != (ids[-1], vectors[-1]):
                    label = row[1]
                    ids.append(row[0])
                    vectors.append(row[2])
        if ids:
            yield pa.RecordBatch.from_pylist([block_of(number, label, ids, vectors)], schema)

    schema = pa.schema([
        ("block", pa.int64()), ("label", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
        ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
        ("anchors", pa.list_(pa.struct([("anchor_id", pa.int64()), ("least", pa.float64()), ("vector", pa.binary())]))),
    ])
    curve = ["label", "key", "vec_id", "x"]
    keyed = rows.mapInArrow(with_key, "vec_id long, label long, key long, x binary")
    return stored(keyed.repartitionByRange(*curve).sortWithinPartitions(*curve).mapInArrow(packed, BLOCK), "vector-blocks")


def _search(
    blocks: DataFrame, width: int, anchors: pa.Table, low: np.ndarray, high: np.ndarray, best: int, same_label: bool
) -> DataFrame:
    """The ``best`` rows of the anchors' own or other labels that score from ``low`` to ``high``.

    Both hold a line for each anchor and a column for each of its windows.  Rows (search, id, score), ``search`` counting
    windows line by line.  First the blocks' bounds are read alone, then the blocks that they leave.
    """
    spark, (n, windows) = blocks.sparkSession, low.shape
    own = anchors["label"].to_numpy(), anchors["anchor_id"].to_numpy(), _matrix(anchors["vector"].to_pylist(), width)
    shared = spark.sparkContext.broadcast((*own, low, high))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, _, x, low, high = shared.value
        for batch in batches:
            for block, label, lows, highs in zip(*(batch[name].to_pylist() for name in ("block", "label", "low", "high"))):
                asked = np.flatnonzero((labels == label) == same_label)
                least, most = _bounds(x[asked], np.array([lows]), np.array([highs]))
                needed = asked[((most >= low[asked]) & (least <= high[asked])).any(1)]
                if len(needed):
                    bits = np.packbits(np.bincount(needed, minlength=n).astype(bool)).tobytes()
                    yield pa.RecordBatch.from_pydict({"block": [block], "needed": [bits]})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, anchor_ids, x, low, high = shared.value
        found = Best(n * windows, best)
        for batch in batches:
            for ids, vectors, bits in zip(batch["ids"].to_numpy(zero_copy_only=False), batch["vectors"].to_pylist(), batch["needed"].to_pylist()):
                candidates = _matrix([vectors], width)
                needed = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=n))
                for part in np.split(needed, range(STEP_ROWS, len(needed), STEP_ROWS)):
                    scores = x[part] @ candidates.T
                    scores[anchor_ids[part, None] == ids] = np.nan
                    for k in range(windows):
                        search = part * windows + k
                        floor = np.maximum(low[part, k], found.scores[search, -1])
                        line, column = np.nonzero((scores >= floor[:, None]) & (scores <= high[part, k, None]))
                        found.add(search[line], scores[line, column], ids[column])
        yield found.found()

    chosen = blocks.select("block", "label", "low", "high").mapInArrow(choose, "block long, needed binary")
    parts = blocks.join(chosen, "block").select("ids", "vectors", "needed").mapInArrow(score, "search long, id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _mined(blocks: DataFrame, width: int, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of some anchors, in a stored table."""
    least = anchors["least"].to_numpy()[:, None]
    near = _search(blocks, width, anchors, least, np.full_like(least, np.inf), positives, same_label=True).toArrow()
    at, place, scores = near["search"].to_numpy(), near["rank"].to_numpy() - 1, near["score"].to_numpy()
    low, high = np.full((len(anchors), positives), np.inf), np.full((len(anchors), positives), -np.inf)
    low[at, place], high[at, place] = -(-window[0] * scores // 100), window[1] * scores // 100
    pairs = pa.table({
        "search": at * positives + place, "anchor_id": anchors["anchor_id"].take(pa.array(at)), "positive_id": near["id"], "positive_score": near["score"],
    })
    hard = _search(blocks, width, anchors, low, high, negatives, same_label=False)
    # One line for each anchor of this turn and positive.
    named = hard.join(F.broadcast(blocks.sparkSession.createDataFrame(pairs)), "search")
    return stored(named.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).select(*RESULT), "hard-negatives")


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    steps: float = 256,
    block_rows: int = 1024,
    wave: int = 65_536,
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels in a window below the positive's score.

    ``embeddings`` needs ``vec_id``, ``embedding`` and a whole-number ``label``; other columns are not read.  A score is the inner
    product of vectors in steps of 1 / ``steps``, rounded down; it is exact up to 2**53.  Anchors are rows whose id is divisible by
    ``anchor_every``, positives the first ``positives`` other rows of the anchor's label, negatives the first ``negatives`` that
    score between the percentages ``window`` of the positive's score; ties go to the smaller id.

    Rows without id or label, and those with a null vector or a null or non-finite component, take no part.  Repeated rows count once.
    Shorter vectors are filled up with zeros.  An empty table gives no rows.  At most about ``wave`` anchors are searched, and sent to
    executors, at a time.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL")
    whole, width = whole_vectors(rows, steps, "vec_id", "label")
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if width == 0:
        return empty
    blocks = _store_blocks(whole, width, block_rows, anchor_every, positives)
    anchors = blocks.select("label", F.inline("anchors"))
    waves = -(-anchors.count() // wave)
    turn = F.pmod(F.xxhash64("anchor_id"), F.lit(max(waves, 1)))
    found = (_mined(blocks, width, anchors.where(turn == k).toArrow(), positives, negatives, window) for k in range(waves))
    return reduce(DataFrame.unionByName, found, empty)
