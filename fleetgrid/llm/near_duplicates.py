"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

1.  Each text becomes its set of word shingles, MinHash samples of the set, keys of
    bands of these samples, and an odd sketch: a bitmap in which every value of a bottom
    sample flips one bit.  The XOR of two sketches has few bits set if the sets are alike.
2.  Texts with equal sets form a class; only its first document goes on.
3.  Documents that share a band key are candidates.  Each is first compared with the
    heads of two of its buckets, and again with other heads, so a group of copies grows
    together by a few comparisons for each member.  Documents of one bucket that are still
    in different components after that are compared with each other.
4.  Candidates whose sketches are close enough are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm.components import connected_components
from fleetgrid.llm.storage import stored
from fleetgrid.llm.word_tables import hold, in_slices

ROWS, BANDS = 5, 32
SAMPLES, SKETCHED, SKETCH_BITS = ROWS * BANDS, 1024, 1024
# Ids of 8 bytes that may be sent to every executor at once.
MOST_SENT = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(0, 2**32, (2, SAMPLES, 1), np.uint32) | np.uint32(1)
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]


class WordHashes(dict):
    """Word -> 64-bit hash; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    out = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


def samples(grams: np.ndarray) -> np.ndarray:
    """MinHash samples: the least value of the set under each of ``SAMPLES`` hash functions."""
    short, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at : at + 512] * FACTORS[0] + FACTORS[1]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands; ``least`` holds samples row by row."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS)).copy()
    for i in range(ROWS):
        keys = mixed(keys + least[:, i::ROWS])
    return keys.view(np.int64)


def odd_sketch(grams: np.ndarray) -> np.ndarray:
    """Bitmap in which each of the set's ``SKETCHED`` least hashes, its bottom MinHash sample, flips one bit."""
    spots = (grams[:SKETCHED] % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(spots, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def close_sketches(a: str, b: str, percent: int) -> Column:
    """Whether the sketches and set sizes that two rows or structs hold allow a similarity of ``percent``.

    The XOR of two sketches has at most as many bits set as the samples have hashes that only one holds.  Sets
    within the sample's size are in it whole, so this bound is strict for them; for larger sets, of which the
    samples hold the share ``seen``, it is widened by five standard deviations.
    """
    counts = [F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in SKETCH]
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    seen = F.least(F.lit(1.0), SKETCHED / F.greatest(*sizes))
    shared = (sizes[0] + sizes[1]) * (percent / (100 + percent)) * seen
    apart = F.least(sizes[0], F.lit(SKETCHED)) + F.least(sizes[1], F.lit(SKETCHED)) - 2 * shared
    return sum(counts[1:], counts[0]) <= apart + 10 * F.sqrt(shared * (1 - seen)) + 1e-6


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets only), bands and sketch of every document."""
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, " + ", ".join(f"{x} long" for x in SKETCH)
    names = ["doc_id", "n_shingles", "set_key", "bands", *SKETCH]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold(HASHES)
        for batch in in_slices(batches):
            sizes, keys, least = [], [], np.zeros((batch.num_rows, SAMPLES), np.uint32)
            sketches = np.zeros((batch.num_rows, len(SKETCH)), np.int64)
            for i, text in enumerate(batch.column(1).to_pylist()):
                grams = shingles(text, words)
                sizes.append(len(grams))
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                least[i], sketches[i] = samples(grams), odd_sketch(grams)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(least).ravel()), BANDS).cast(pa.list_(pa.int64()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), bands]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x) for x in sketches.T)], names)

    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold(HASHES)
        last, of_last = None, None
        for batch in in_slices(batches):
            alike = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if other != last:
                    last, of_last = other, shingles(other, words)
                mine = shingles(one, words)
                shared = len(np.intersect1d(mine, of_last, assume_unique=True))
                alike.append(100 * shared >= percent * (len(mine) + len(of_last) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def alike_sketches(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow the asked similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("node").alias(side), F.struct("n_shingles", *SKETCH).alias(f"of_{side}")), side)
    return pairs.where(close_sketches("of_a", "of_b", percent)).select("a", "b").distinct()


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids to send to every executor if there are at most ``MOST_SENT``, so that the texts they pick out aren't shuffled."""
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def _open_rows(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket rows (band, node, component) of buckets that still hold several components."""
    joined = rows.select("band", "node").join(groups, "node", "left")
    placed = joined.select("band", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(apart.select("band"), "band", "left_semi"), "open-buckets")


def _head_pairs(rows: DataFrame, turn: int, most: int) -> DataFrame:
    """Each node with the heads of up to ``most`` of its buckets, where they are of another component.

    A bucket's head is the node with the least hash, another one each turn: copies that were edited again and again
    are not all close to any one of them, but close to many.
    """
    key = F.xxhash64("node", F.lit(turn))
    heads = rows.groupBy("band").agg(F.min(F.struct(key.alias("key"), "node", "component")).alias("head"))
    pairs = rows.join(heads, "band").where("component != head.component").select("node", "head.key", F.col("head.node").alias("head")).distinct()
    chosen = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy("key", "head"))).where(F.col("rank") <= most)
    return chosen.select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()


def linked_groups(sketches: DataFrame, texts: DataFrame, words: int, percent: int, turns: int = 4) -> DataFrame:
    """Components (node, component) of linked documents; the first one of a component names it and isn't listed.

    In each of several turns a node is held against the heads of two of its buckets, as long as it is in another
    component than they.  A group of copies so grows together by a few comparisons for each member.  Nodes that are
    still apart in a bucket after the last turn are compared with all nodes of other components there.
    """
    buckets = sketches.select(F.explode("bands").alias("band"), "node")
    shared = buckets.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    rows = stored(buckets.join(shared.select("band"), "band", "left_semi").withColumn("component", F.col("node")), "open-buckets")
    nodes = stored(rows.select("node").distinct(), "open-nodes")
    listed = sent_if_few(nodes)
    sketches = stored(sketches.join(listed, "node", "left_semi"), "candidate-sketches")
    texts = stored(texts.join(listed.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi"), "candidate-texts")
    groups = nodes.select("node", F.col("node").alias("component")).limit(0)
    tried = groups.toDF("a", "b")

    def joined_up(pairs: DataFrame) -> DataFrame:
        links = stored(confirmed(alike_sketches(pairs, sketches, percent), texts, words, percent), "links")
        return groups if links.isEmpty() else connected_components(links.union(groups.toDF("a", "b")))

    for turn in range(turns):
        pairs = stored(_head_pairs(rows, turn, 2).join(tried, ["a", "b"], "left_anti"), "head-pairs")
        if pairs.isEmpty():
            break
        tried, groups = tried.union(pairs), joined_up(pairs)
        rows = _open_rows(rows, groups)

    # Alike texts share many bands, and each pair is made in the first of them alone: a band that two components share is open.
    sketched = rows.join(sketches, "node")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") > F.col("y.component")) & close_sketches("x", "y", percent)
    first_shared = F.get(F.array_intersect("x.bands", "y.bands"), 0) == F.col("x.band")
    across = sketched.alias("x").join(sketched.alias("y"), apart & first_shared)
    across = across.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
    return joined_up(stored(across.join(tried, ["a", "b"], "left_anti"), "rest-pairs"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if 100 * shared >= ``percent`` * all of their distinct shingles; ``component_id`` is
    the least doc_id that links reach, ``kept`` marks the document that bears it.  A document without words
    is linked with nothing.  Rows that repeat a doc_id are one document with several texts, each with a row.
    Rows without doc_id are left out, as nothing can name them.  A pair of exactly the asked similarity has
    a common band with a probability above 0.99999 at 80 percent.
    """
    named = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored(signatures(named, words), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = filled.join(classes.withColumnRenamed("first", "doc_id"), ["set_key", "doc_id"]).dropDuplicates(["set_key"])
    sketches = stored(firsts.select(F.col("doc_id").alias("node"), "n_shingles", "bands", *SKETCH), "set-sketches")
    groups = linked_groups(sketches, named, words, percent)

    named_classes = classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
    named_classes = named_classes.select("set_key", F.coalesce("component", "first").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(named_classes, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _numbered_texts(documents: DataFrame) -> DataFrame | None:
    """(doc_id, text_key, number) of every distinct text, numbered by doc_id; None if no doc_id has different texts."""
    keys = documents.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"))
    clashes = keys.groupBy("doc_id").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    if clashes.isEmpty():
        return None
    ordered = keys.distinct().orderBy("doc_id", "text_key")
    return stored(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered-texts")


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates, with all columns; of rows that repeat doc_id and text one stays.

    Different texts with the same doc_id are different documents.  Only ids of the documents that go are joined
    with the texts.  Rows without doc_id stay.
    """
    numbers = _numbered_texts(documents)
    if numbers is not None:
        keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct(*documents.columns).alias("row"))
        numbered = keyed.join(numbers, ["doc_id", "text_key"], "left").select(F.col("number").alias("doc_id"), "text", "row")
        return _one_of_each_id(stored(numbered, "numbered-documents"), words, percent).select("row.*")
    return _one_of_each_id(documents, words, percent)


def _one_of_each_id(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``one_of_each`` for documents in which a doc_id stands for one text."""
    groups = stored(near_duplicates(documents, words, percent), "duplicate-groups")
    left = documents.join(sent_if_few(groups.where("NOT kept").select("doc_id")), "doc_id", "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(documents.columns)
