"""Mixing of text sources to target weights, in shards that each hold the whole mix.

A source's share of the mix may be less than the source or more, up to twice of it.  Its documents fall into
buckets by a hash of their id, and neighbouring buckets into blocks of about equal size.  A splitting tree deals
out the blocks: at every fork the number of blocks of each source that go left is drawn from the multivariate
hypergeometric distribution, so every shard is a fair sample of the mix and all quotas are met exactly.  Each
shard then takes its number of blocks from the source's permuted blocks, and shuffles its documents by itself.

The plan is made from the sizes of buckets alone; only the last step moves documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Lines of the plan, about 50 bytes each, up to which it is sent to every executor.
MOST_BROADCAST = 1_000_000


def target_sizes(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """``share`` of all sizes, divided by weight; no source gives over ``most`` times its size, the others make up for it."""
    caps, capped = most * sizes, np.zeros(len(sizes), bool)
    while not capped.all():
        rest = share * sizes.sum() - caps[capped].sum()
        target = np.where(capped, caps, rest * weights / weights[~capped].sum())
        if not (target > caps).any():
            return target
        capped |= target > caps
    return caps


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``, rows differ by one at most."""
    if shards == 1:
        return quotas[None]
    total, left = int(quotas.sum()), shards // 2
    # The larger shards come first, on either side of every fork.
    here = total // shards * left + min(total % shards, left)
    drawn = rng.multivariate_hypergeometric(quotas, here)
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _fitting(sizes: np.ndarray, order: np.ndarray, room: float) -> tuple[list[int], float]:
    """Those of ``order`` that fit into the room one after another, and the room that is left."""
    taken = []
    for k in order.tolist():
        if 0 < room >= sizes[k]:
            taken.append(k)
            room -= sizes[k]
    return taken, room


def _part_round(members: list[np.ndarray], buckets: np.ndarray, room: float, rng: np.random.Generator) -> tuple[list[np.ndarray], float]:
    """Blocks that fit into the room in a random order, then a block of single buckets from the others; and the room left."""
    sizes = np.array([buckets[block].sum() for block in members])
    order = rng.permutation(len(members))
    whole, room = _fitting(sizes, order, room)
    others = np.setdiff1d(order, whole, assume_unique=True)
    single, room = _fitting(buckets, np.concatenate([np.empty(0, int), *(members[k] for k in others)]), room)
    return [*(members[k] for k in whole), np.array(single, int)], room


def _drawn_blocks(buckets: np.ndarray, target: float, blocks: int, rng: np.random.Generator, tries: int = 32) -> list[np.ndarray]:
    """Blocks of bucket numbers that add up to about ``target``.

    The source is taken whole as often as it fits, then in part.  Where a source has few documents, some orders fill
    the last round better than others; the best of ``tries`` is kept, or the first that leaves under a thousandth.
    """
    total = buckets.sum()
    if total == 0:
        return []
    place = np.minimum((np.cumsum(buckets) - buckets / 2) * blocks // total, blocks - 1).astype(int)
    members = [block for block in (np.flatnonzero(place == k) for k in range(blocks)) if len(block)]
    whole, rest = divmod(target, total)
    best = None
    for _ in range(tries):
        part, room = _part_round(members, buckets, rest, rng)
        if best is None or room < best[1]:
            best = part, room
        if best[1] <= total / 1000:
            break
    return [block for block in [*(members * int(whole)), *best[0]] if len(block)]


def _plan(sources: dict[str | None, np.ndarray], weights, share, most, shards, blocks_per_shard, seed) -> Iterator[tuple]:
    """Rows (source, bucket, source_size, target, shards) for the buckets of all sources."""
    names = sorted(sources, key=lambda name: (name is None, name or ""))
    sizes = np.array([sources[name].sum() for name in names])
    targets = target_sizes(sizes, np.array([w for w, _ in zip(cycle(weights), names)], float), share, most)
    block = max(targets.sum() / (shards * blocks_per_shard), 1)
    rng = np.random.default_rng(seed)
    drawn = []
    for name, size, target in zip(names, sizes, targets):
        blocks = _drawn_blocks(sources[name], target, min(max(round(size / block), 1), len(sources[name])), rng)
        drawn.append([blocks[k] for k in rng.permutation(len(blocks))])
    quotas = split_quotas(np.array([len(blocks) for blocks in drawn]), shards, rng)
    for name, size, target, blocks, counts in zip(names, sizes, targets, drawn, quotas.T):
        taken = [[] for _ in sources[name]]
        for members, shard in zip(blocks, np.repeat(np.arange(shards), counts).tolist()):
            for bucket in members.tolist():
                taken[bucket].append(shard)
        yield from ((name, bucket, int(size), float(target), into) for bucket, into in enumerate(taken))


def draw_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2,
    shards: int = 64,
    blocks_per_shard: int = 64,
    buckets: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """All documents with the shards that take them; the same documents and seed give the same shards.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns pass through, but for those replaced.  Sources
    in order of their names, null last, have the ``weights`` in turn.  New columns: ``size`` in words (0 for a null or blank
    text), the document's ``bucket``, ``source_size`` and ``target`` of its source, and ``shards``, one number for
    each time that the mix takes the document.  Repeated rows are drawn together; an empty table gives no rows.
    The driver holds one number for each source and bucket; use more buckets for more than buckets / 64 shards.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), F.lit(buckets)).cast("int")
    sized = documents.drop("source_size", "target", "shards").withColumns({"size": size, "bucket": bucket})
    sources = defaultdict(lambda: np.zeros(buckets, np.int64))
    for row in sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")).toLocalIterator():
        sources[row.source][row.bucket] = row["size"]
    rows = list(_plan(sources, weights, share, most, shards, blocks_per_shard, seed))
    schema = "source string, bucket int, source_size long, target double, shards array<int>"
    plan = documents.sparkSession.createDataFrame(rows, schema).withColumnsRenamed({"source": "_source", "bucket": "_bucket"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    return sized.join(F.broadcast(plan) if len(rows) <= MOST_BROADCAST else plan, same).drop("_source", "_bucket")


def mix_documents(drawn: DataFrame, shards: int = 64, seed: int = 0) -> DataFrame:
    """The mix itself: each drawn document once for every one of its ``shards``, in random order within ``shard``.

    ``turn`` counts how often the document was taken before.  Each task orders whole shards of its own.
    """
    rows = drawn.drop("turn", "shard").select("*", F.posexplode("shards").alias("turn", "shard")).drop("shards")
    order = F.xxhash64(F.lit(seed), "shard", "doc_id", "turn")
    return rows.repartition(shards, "shard").sortWithinPartitions("shard", order)
