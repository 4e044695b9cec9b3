"""Secrets in texts: fixed patterns, and a character network for tokens that no pattern names.

One pass over the texts notes the patterns' findings and every long token with a
digit, together with the characters around it.  Tokens within findings are labelled as
secrets, the others as harmless; a small convolutional network learns from all of
them and then reads every token.  Half of the training windows hide what stands around
the token, so that the network also knows keys without a name before them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored

KINDS = ("assign", "access", "hex", "learned")
NAMES = re.compile(rb"password|passwd|secret|token|api_?key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH, WINDOW, FILTERS = BEFORE + INSIDE + AFTER, 5, 24

Span = tuple[str, int, int]
# Character rows of some windows, their labels (1: secret), and which are held out.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
Work = Callable[[Iterable[Block]], np.ndarray]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the patterns' findings by start, then kind; findings of one kind don't overlap.

    ``assign``: a name for a secret and a value of 6 or more characters; ``access``: an access key id of 20 or
    more; ``hex``: 24 or more hexadecimal digits.
    """
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if NAMES.search(text.encode().lower()):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def window_of(text: str, start: int, end: int) -> bytes:
    """The token between the characters around it, each part of fixed width; long tokens show both ends."""
    token = text[start:end] if end - start <= INSIDE else text[start : start + INSIDE // 2] + text[end - INSIDE // 2 : end]
    parts = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), token.ljust(INSIDE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0")
    return "".join(parts).encode("ascii", "replace")


def tokens_of(text: str) -> list[tuple[int, int, bytes]]:
    """(start, end, window) of every token of 16 or more characters with a digit."""
    return [(*m.span(), window_of(text, *m.span())) for m in TOKEN.finditer(text)] if DIGIT.search(text) else []


@dataclass
class CharacterNetwork:
    """Convolution over characters, the strongest response of each filter, and one output.

    ``kernel`` (window place x character x filter) holds what a character adds at a place; ``scale`` and
    ``shift`` turn the output into a calibrated log-odds, ``threshold`` is the least probability of a finding.
    """

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    constant: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spans = WIDTH - WINDOW + 1
        response = sum(self.kernel[i][rows[:, i : i + spans]] for i in range(WINDOW)) + self.bias
        best = response.argmax(axis=1)
        top = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return top @ self.output + self.constant, top, best

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        values = [self.forward(rows[at : at + 512])[0] for at in range(0, len(rows), 512)]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate([*values, []]) + self.shift, -30, 30)))


def as_rows(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH) & 127


def shown(windows: list[bytes], hidden: np.ndarray) -> np.ndarray:
    """Character rows of the windows, without what stands around the token where ``hidden`` says so."""
    rows = as_rows(windows).copy()
    rows[hidden, :BEFORE] = 0
    rows[hidden, -AFTER:] = 0
    return rows


def learn(net: CharacterNetwork, past: list[np.ndarray], weights: np.ndarray, turn: int, rate: float, blocks: Iterable[Block]) -> np.ndarray:
    """One pass over the windows that aren't held out: their number, and the values it leads to (see ``packed``)."""
    net, past, learned = *deepcopy((net, past)), 0
    draw = np.random.default_rng(turn)
    for rows, labels, held in blocks:
        order = draw.permutation(np.flatnonzero(~held))
        learned += len(order)
        for some in (order[at : at + 64] for at in range(0, len(order), 64)):
            odds, top, best = net.forward(rows[some])
            error = weights[labels[some].astype(int)] * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]) / len(some)
            back = error[:, None] * net.output * (top > 0)
            slopes = [np.zeros_like(net.kernel), back.sum(axis=0), top.T @ error]
            for i in range(WINDOW):
                np.add.at(slopes[0][i], (np.take_along_axis(rows[some], best + i, 1), np.arange(FILTERS)), back)
            for value, slope, seen in zip((net.kernel, net.bias, net.output), slopes, past):
                seen += slope**2
                value -= rate * slope / np.sqrt(seen)
            net.constant -= rate * error.sum()
    return np.concatenate([[learned], packed(net, past)])


def packed(net: CharacterNetwork, past: list[np.ndarray]) -> np.ndarray:
    """All values that learning changes, in one row."""
    return np.concatenate([np.ravel(x) for x in (net.kernel, net.bias, net.output, *past, net.constant)])


def unpack(row: np.ndarray, net: CharacterNetwork, past: list[np.ndarray]) -> None:
    """Put the values of ``packed`` back in place."""
    places = [net.kernel, net.bias, net.output, *past]
    for place, part in zip(places, np.split(row[:-1], np.cumsum([x.size for x in places])[:-1])):
        place[...] = part.reshape(place.shape)
    net.constant = float(row[-1])


def calibrate(net: CharacterNetwork, blocks: Iterable[Block]) -> np.ndarray:
    """Number of held-out windows, and the scale and shift that make log-odds of the network's output on them."""
    seen = [(net.forward(rows[at : at + 512][held[at : at + 512]])[0], labels[at : at + 512][held[at : at + 512]]) for rows, labels, held in blocks for at in range(0, len(rows), 512)]
    odds, wanted = (np.concatenate([*x, []]) for x in (zip(*seen) if seen else ((), ())))
    scale, shift = 1.0, 0.0
    for _ in range(500 if len(odds) else 0):
        error = 1 / (1 + np.exp(-np.clip(scale * odds + shift, -30, 30))) - wanted
        scale -= 0.05 * float((error * odds).mean() + 0.01 * (scale - 1))
        shift -= 0.05 * float(error.mean())
    return np.array([len(odds), scale, shift])


def least_likely(net: CharacterNetwork, most: int, blocks: Iterable[Block]) -> np.ndarray:
    """The ``most`` lowest probabilities of held-out secrets."""
    low = np.zeros(0)
    for rows, labels, held in blocks:
        low = np.sort(np.concatenate([low, net.probabilities(rows[held & (labels == 1)])]))[:most]
    return low


def label_counts(blocks: Iterable[Block]) -> np.ndarray:
    """Numbers of harmless tokens and secrets, then of held-out secrets."""
    found = [[(labels == 0).sum(), (labels == 1).sum(), (held & (labels == 1)).sum()] for _, labels, held in blocks]
    return np.array([[0.0, 0.0, 0.0], *found]).sum(axis=0)


def averaged(parts: list[np.ndarray]) -> np.ndarray:
    """Mean of the parts' values, each weighted by its first number."""
    return sum(x[0] * x[1:] for x in parts) / sum(x[0] for x in parts)


def fit(each: Callable[[Work], list[np.ndarray]], recall: float = 0.98, epochs: int = 12, rate: float = 0.05) -> CharacterNetwork:
    """A network that has learned from all labelled windows; ``each`` applies a function to every part of them.

    In every pass each part goes on from the same network, and the mean of what they come to is the next one.  The
    windows held out of this calibrate it.  The threshold is the highest at which ``recall`` of the held-out secrets
    are found.  With under 20 windows of either label the network finds nothing.
    """
    draw = np.random.default_rng(5)
    net = CharacterNetwork(draw.normal(0, 0.1, (WINDOW, 128, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.1, FILTERS), 0.0)
    *counts, held_secrets = sum(each(label_counts), np.zeros(3))
    if min(counts) < 20:
        return net
    weights, past = 0.5 * sum(counts) / np.array(counts), [np.full(x.shape, 1e-3) for x in (net.kernel, net.bias, net.output)]
    for turn in range(epochs):
        unpack(averaged(each(partial(learn, net, past, weights, turn, rate))), net, past)
    if held_secrets:
        net.scale, net.shift = map(float, averaged(each(partial(calibrate, net))))
        place = int((1 - recall) * held_secrets)
        net.threshold = float(np.sort(np.concatenate(each(partial(least_likely, net, place + 1))))[place])
    return net


def train(windows: list[bytes], labels: np.ndarray) -> CharacterNetwork:
    """``fit`` for labelled windows in memory; every fifth is held out."""
    rows = shown(windows, np.random.default_rng(3).random(len(windows)) < 0.5)
    return fit(lambda work: [work([(rows, labels, np.arange(len(labels)) % 5 == 0)])])


def labelled_tokens(scanned: DataFrame, part: int = 20_000) -> Callable[[Work], list[np.ndarray]]:
    """Applies functions to all distinct labelled tokens, in tasks of about ``part`` of them; a fifth is held out."""
    every = scanned.select(F.explode("tokens").alias("t")).select("t.window", F.col("t.found").cast("double").alias("secret"))
    distinct = stored(every.distinct(), "secret-tokens")
    parts = 1 + distinct.count() // part
    place = F.pmod(F.xxhash64("window"), F.lit(10))
    dealt = distinct.withColumn("place", place).repartition(parts, "window").sortWithinPartitions(F.xxhash64("window", "place"), "window", "secret")
    tokens = stored(dealt, "dealt-tokens").coalesce(parts)

    def each(work: Work) -> list[np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns = ((b.column(0).to_pylist(), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches)
            result = work((shown(windows, places >= 5), labels, places % 5 == 0) for windows, labels, places in columns)
            yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()])], ["result"])

        return [np.frombuffer(x.result) for x in tokens.mapInArrow(run, "result binary").collect()]

    return each


def find_secrets(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, spans): secrets in every whole text by start, then kind; code points, ends exclusive.

    ``documents`` needs ``doc_id`` and ``text``.  Null and empty texts have none.  The patterns' findings always
    stand; ``learned`` spans are tokens outside them that the network takes for secrets.  It learns from all
    tokens, each distinct one once, and reads all of them.
    """
    spans = "array<struct<kind string, start long, end long>>"
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    token_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("window", pa.binary()), ("found", pa.bool_())]))

    def as_dicts(found: list[Span]) -> list[dict]:
        return [dict(zip(("kind", "start", "end"), x)) for x in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, tokens = [], []
            for text in batch.column(1).to_pylist():
                fixed = pattern_spans(text or "")
                found.append(as_dicts(fixed))
                tokens.append([{"start": a, "end": b, "window": w, "found": any(a < y and x < b for _, x, y in fixed)} for a, b, w in tokens_of(text or "")])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span_type), pa.array(tokens, token_type)], ["doc_id", "spans", "tokens"])

    schema = f"doc_id long, spans {spans}, tokens array<struct<start long, end long, window binary, found boolean>>"
    scanned = stored(documents.select("doc_id", "text").mapInArrow(scan, schema), "secret-candidates")
    net = fit(labelled_tokens(scanned))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            open_tokens = [(i, t) for i, row in enumerate(batch.column(2).to_pylist()) for t in row if not t["found"]]
            for (i, t), p in zip(open_tokens, net.probabilities(as_rows([t["window"] for _, t in open_tokens]))):
                if p >= net.threshold:
                    found[i].append({"kind": "learned", "start": t["start"], "end": t["end"]})
            ordered = [sorted(x, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ordered, span_type)], ["doc_id", "spans"])

    return scanned.mapInArrow(judge, f"doc_id long, spans {spans}")
