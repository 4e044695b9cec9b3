"""Operators on embeddings and on the mix of sources, against brute force on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from fleetgrid.llm import hard_negatives, mixing, queries, whitening

VECTORS = "vec_id long, embedding array<float>, label int, block string, at string, x string, rank string"


@pytest.fixture(scope="module")
def clustered():
    """Ids, vectors and labels: close groups, vectors that occur many times, and labels that cut across the groups."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12))
    vectors = centres[rng.integers(0, 9, 1500)] + rng.normal(size=(1500, 12)) * 0.2
    vectors[rng.random(1500) < 0.3] = centres[0]
    return np.arange(1500), vectors.astype(np.float32), np.where(rng.random(1500) < 0.5, 1, rng.integers(0, 4, 1500))


@pytest.fixture(scope="module")
def odd_vectors():
    """Rows that take no part, one without movement, a short vector, and one row twice."""
    nan, inf = float("nan"), float("inf")
    unusable = [None, [None, 1.0], [nan, 1.0], [inf, 1.0]]
    return [(10 + k, v, 1) for k, v in enumerate(unusable)] + [(50, [0.5, 0.25], None), (0, [0.5], 2), (0, [0.5], 2), (2, [-0.5, 0.0], 2), (3, [0.0, 0.0], 1)]


def _frame(spark, rows):
    return spark.createDataFrame([(int(i), None if v is None else [None if c is None else float(c) for c in v], None if k is None else int(k), *"abcd") for i, v, k in rows], VECTORS)


def _negatives_by_hand(ids, vectors, labels, every):
    x, found = np.floor(256 * vectors.astype(float)), []
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fitting = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(ids[a], ids[p], r, ids[k], scores[p], scores[k]) for r, k in enumerate(fitting[:3], 1)]
    return sorted(found)


def test_hilbert_curve_visits_every_point_by_single_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_block():
    rng = np.random.default_rng(5)
    block, anchors = rng.normal(size=(40, 6)), rng.normal(size=(9, 6))
    least, most = hard_negatives._bounds(anchors, block.min(0)[None], block.max(0)[None])
    scores = anchors @ block.T
    assert (least <= scores.min(1, keepdims=True)).all() and (most >= scores.max(1, keepdims=True)).all()


@pytest.mark.parametrize("settings", [{}, {"block_rows": 16, "wave": 20}])
def test_hard_negatives_match_brute_force(spark, clustered, settings):
    found = hard_negatives.mine_hard_negatives(_frame(spark, zip(*clustered)), anchor_every=20, **settings)
    assert sorted(map(tuple, found.collect())) == _negatives_by_hand(*clustered, 20)


def test_hard_negatives_of_odd_rows(spark, odd_vectors):
    frame = _frame(spark, odd_vectors)
    assert hard_negatives.mine_hard_negatives(frame.limit(0)).collect() == []
    # Only ids 0, 2 and 3 take part; the window below a score of -16384 is empty.
    assert hard_negatives.mine_hard_negatives(frame, anchor_every=1).collect() == []
    more = frame.union(_frame(spark, [(4, [0.5, 0.0], 2), (5, [0.4, 0.9], 7)]))
    found = hard_negatives.mine_hard_negatives(more, anchor_every=4).collect()
    assert sorted(map(tuple, found)) == [(0, 4, 1, 5, 16384, 13056), (4, 0, 1, 5, 16384, 13056)]


def test_whitening_matches_a_local_computation(spark, clustered):
    ids, vectors, _ = clustered
    rows = whitening.whiten(_frame(spark, zip(*clustered)), height=100).toPandas()
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(rows) == 4 * len(ids) and (rows.n == n).all() and (rows.identity_error < 1e-9).all()
    for k in range(4):
        own = rows[rows.component == k + 1].set_index("vec_id").loc[ids]
        want = (x - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(want[0] * own.whitened.iloc[0])
        np.testing.assert_allclose(own.whitened * sign, want, atol=1e-9)
        np.testing.assert_allclose(own.explained, values[-1 - k] / values.sum())
        assert (own.deviation == ((n * x - sums) ** 2).sum(1)).all()


def test_whitening_of_odd_rows(spark, odd_vectors):
    frame = _frame(spark, odd_vectors)
    assert whitening.whiten(frame.limit(0)).collect() == []
    assert whitening.whiten(frame.where("vec_id = 0")).collect() == []
    found = whitening.whiten(frame).collect()
    assert sorted((x.vec_id, x.component) for x in found) == sorted((i, k) for i in (0, 0, 2, 3, 50) for k in (1, 2))
    assert {x.n for x in found} == {4}
    line = whitening.whiten(_frame(spark, [(1, [-1.0], 1), (2, [0.0], 1), (3, [1.0], 1)])).collect()
    assert sorted((x.vec_id, round(abs(x.whitened), 6)) for x in line) == [(1, 1.224745), (2, 0.0), (3, 1.224745)]


def _sources(spark):
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(["w"] * int(n)), s, "a", "b") for k, (n, s) in enumerate(zip(rng.integers(1, 60, 2000), rng.choice(["b", "a", "z", None], 2000, p=[0.7, 0.1, 0.1, 0.1])))]
    rows += [(9001, None, "a", "a", "b"), (9002, " \n\t", None, "a", "b"), (9003, "w " * 3000, "z", "a", "b"), (9003, "w " * 3000, "z", "a", "b"), (9004, "", "empty", "a", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size string")


def test_targets_share_out_what_small_sources_cannot_give():
    sizes, weights = np.array([100, 10, 90]), np.array([3.0, 1.0, 2.0])
    assert mixing.target_sizes(sizes, weights, 1.5, 2).tolist() == [168.0, 20.0, 112.0]
    assert mixing.target_sizes(np.array([10, 1000, 0]), weights, 1.5, 2).tolist() == [20.0, 1495.0, 0.0]


def test_quotas_are_split_exactly():
    quotas = np.array([700, 41, 0, 3])
    dealt = mixing.split_quotas(quotas, 13, np.random.default_rng(1))
    assert dealt.shape == (13, 4) and (dealt.sum(0) == quotas).all()
    assert set(dealt.sum(1)) == {57, 58}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = _sources(spark)
    drawn = mixing.draw_documents(docs, shards=8)
    rows = drawn.collect()
    assert len(rows) == docs.count() and drawn.where("shard != 'a'").count() == 0
    by_source = {}
    for row in rows:
        sizes = by_source.setdefault(row.source, [row.source_size, row.target, 0, 0])
        sizes[2] += row["size"]
        sizes[3] += row["size"] * len(row.shards)
        assert len(row.shards) <= 2
    for size, target, counted, taken in by_source.values():
        assert size == counted and taken <= target
        assert taken == pytest.approx(target, abs=max(0.002 * size, 1))
    mixed = mixing.mix_documents(drawn, shards=8).select("doc_id", "turn", "shard").collect()
    assert sorted((x.doc_id, x.shard) for x in mixed) == sorted((x.doc_id, s) for x in rows for s in x.shards)
    assert mixed == mixing.mix_documents(mixing.draw_documents(docs, shards=8), shards=8).select("doc_id", "turn", "shard").collect()
    assert mixing.draw_documents(docs.limit(0)).collect() == []


def test_every_shard_holds_the_mix(spark):
    mixed = mixing.mix_documents(mixing.draw_documents(_sources(spark), shards=4, blocks_per_shard=500), shards=4)
    words = {(x.shard, x.source): x.words for x in mixed.groupBy("shard", "source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "words").collect()}
    for source in ("a", "b", None):
        held = [words[k, source] for k in range(4)]
        assert min(held) > 0.5 * max(held)


def test_queries_on_tables(spark, odd):
    white = queries.whitened_vectors(spark, odd)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    mix = queries.source_mix(spark, odd).toPandas()
    assert list(mix.columns) == ["doc_id", "size", "source_size", "target", "taken"]
    assert len(mix) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.01)
