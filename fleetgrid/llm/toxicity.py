"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight per term the machine learns a vector per term; the product of two
terms' vectors is the weight of their meeting in one text.  So an insult can count
more beside a word that names people than alone, which additive weights cannot say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored
from fleetgrid.llm.word_tables import hold

BUCKETS = 1 << 20
MARKS = ".,;:!?\"'()[]*#$%&|<>"
STEMS = (5, 6, 7)


class Terms(dict):
    """Word -> the terms it stands for, as 32-bit integers; emptied when it holds ``limit`` words.

    They are the word without marks around it and its first letters, which it shares with its other forms.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        bare = word.decode().strip(MARKS)
        forms = [bare, *(f"{bare[:n]}-" for n in STEMS if len(bare) >= n)]
        hashes = [xxhash.xxh3_64_intdigest(x) % BUCKETS for x in forms]
        terms = self[word] = np.array(hashes, np.int32).tobytes()
        return terms


TERMS = Terms()


def terms_of(text: str | None) -> np.ndarray:
    """The distinct terms of a whole text, ascending."""
    return np.unique(np.frombuffer(b"".join(map(TERMS.__getitem__, set((text or "").encode().lower().split()))), np.int32))


@dataclass
class FactorizationMachine:
    """``terms`` (ascending) are the hashed terms it knows; others don't count."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms in all texts, and the text of each."""
        rows = np.repeat(np.arange(len(docs)), [len(x) for x in docs])
        terms = np.concatenate([*docs, np.zeros(0, np.int32)])
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return at[held], rows[held]

    def sums(self, at: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its terms' vectors."""
        total, squares = np.zeros((size, self.factors.shape[1])), np.zeros(size)
        np.add.at(total, rows, self.factors[at])
        np.add.at(squares, rows, (self.factors[at] ** 2).sum(axis=1))
        return self.bias + np.bincount(rows, self.weights[at], size) + ((total**2).sum(axis=1) - squares) / 2, total

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        odds, _ = self.sums(*self.known(docs), len(docs))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def telling_terms(docs: list[np.ndarray], labels: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` terms whose share of texts differs most between the labels, by chi-square; at least 5 texts hold each."""
    every = np.concatenate([*docs, np.zeros(0, np.int32)])
    terms, at = np.unique(every, return_inverse=True)
    of = np.repeat(labels, [len(x) for x in docs])
    held, toxic = np.bincount(at, minlength=len(terms)), np.bincount(at, of, len(terms))
    n, positive = len(labels), labels.sum()
    expected = held * positive / max(n, 1)
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - held / max(n, 1)), 1e-9)
    chi[held < 5] = 0
    return np.sort(terms[np.argsort(-chi, kind="stable")[:count]])


def train(
    docs: list[np.ndarray], labels: np.ndarray, count: int = 1024, factors: int = 8, epochs: int = 30, rate: float = 0.3, decay: float = 1e-3
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss; labels are 0 or 1.  Texts of one label alone give a constant score."""
    draw = np.random.default_rng(11)
    terms = telling_terms(docs, labels, count)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), draw.normal(0, 0.01, (len(terms), factors)))
    if labels.min(initial=1) >= labels.max(initial=0):
        return model
    seen = [np.full(x.shape, 1e-2) for x in (model.weights, model.factors)]
    for _ in range(epochs):
        for some in np.array_split(draw.permutation(len(docs)), -(-len(docs) // 128)):
            at, rows = model.known([docs[i] for i in some])
            odds, total = model.sums(at, rows, len(some))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]) / len(some)
            model.bias -= rate * error.sum()
            slopes = [np.zeros_like(model.weights), np.zeros_like(model.factors)]
            np.add.at(slopes[0], at, error[rows])
            np.add.at(slopes[1], at, error[rows, None] * (total[rows] - model.factors[at]))
            for value, slope, past in zip((model.weights, model.factors), slopes, seen):
                slope += decay * value / len(docs) * len(some)
                past += slope**2
                value -= rate * slope / np.sqrt(past)
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Terms and labels of at most ``most`` labelled texts, half of them toxic if there are as many."""
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    of = [marked.where(f"toxic = {x}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for x in (0, 1)]
    chosen = stored(of[0].union(of[1]), "toxicity-sample")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold(TERMS)
        for batch in batches:
            found = [terms_of(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(extract, "toxic int, terms array<int>").toArrow()
    docs = [np.asarray(x.values, np.int32) for x in rows["terms"]]
    order = sorted(range(len(docs)), key=lambda i: (len(docs[i]), docs[i].tobytes()))
    return [docs[i] for i in order], rows["toxic"].to_numpy().astype(float)[order]


def score_toxicity(documents: DataFrame, labels: DataFrame, most_labelled: int = 12_000) -> DataFrame:
    """Rows (doc_id, score, predicted): how likely each text is toxic, and whether the score reaches 0.5.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` doc_id and toxic (0 or 1; other rows are left
    out).  The machine learns from at most ``most_labelled`` labelled texts, chosen by a hash of doc_id;
    every text is scored whole.  Null and empty texts get the score of a text without known terms.
    Without any labels every score is 0.5.
    """
    model = train(*labelled_sample(documents, labels, most_labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold(TERMS)
        for batch in batches:
            scores = model.scores([terms_of(x) for x in batch.column(1).to_pylist()])
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
