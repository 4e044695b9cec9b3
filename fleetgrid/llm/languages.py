"""Language of texts by a string kernel, with Nystroem landmarks and one-versus-rest ridge regression.

Two texts are as alike as the share of character n-grams (2 to 4 characters, present or
not) that they have in common.  A few landmark texts stand for the whole training set:
a text's kernel values with them are its features, and ridge regression separates each
language from the rest.  For a batch of texts all values come from one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored
from fleetgrid.llm.word_tables import hold, in_slices

GRAMS, BITS = (2, 3, 4), 15
JUDGED = 64


def presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams of letters and spaces the whole text holds."""
    found = np.zeros(1 << BITS, bool)
    letters = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(letters), 1 << 16):
        part = letters[at : at + (1 << 16) + GRAMS[-1] - 1]
        hashes = np.zeros(len(part), np.uint32)
        for n in range(1, GRAMS[-1] + 1):
            if len(part) < n:
                break
            hashes = hashes[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :]
            if n in GRAMS:
                found[((hashes + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return found


@dataclass
class KernelRidge:
    """``weights``: what each n-gram adds for each language, all landmarks taken together.

    ``least``: a text whose best value is below it is in none of the languages.
    """

    languages: list[str]
    weights: np.ndarray
    least: float = -np.inf

    def values(self, texts: np.ndarray) -> np.ndarray:
        """Regression values (texts x languages) of presence rows: about 1 for a text's own language, -1 for others."""
        sizes = np.sqrt(np.maximum(1, texts.sum(axis=1, dtype=np.float32)))
        return texts.astype(np.float32) @ self.weights / sizes[:, None]


def unit_rows(bits: np.ndarray) -> np.ndarray:
    """Presence rows, given as packed bits, at length one."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))


def train(bits: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> KernelRidge:
    """Fit on presence rows, packed eight to a byte, and their languages; only the landmarks are unpacked at once.

    There are at least two landmarks for each language, as far as there are texts.
    """
    names = sorted(set(languages))
    if not names:
        return KernelRidge([], np.zeros((1 << BITS, 0), np.float32))
    chosen = unit_rows(bits[np.linspace(0, len(bits) - 1, min(max(landmarks, 2 * len(names)), len(bits))).astype(int)])
    blocks = [unit_rows(bits[at : at + 128]) @ chosen.T for at in range(0, len(bits), 128)]
    kernel, among = np.concatenate(blocks).astype(np.float64), (chosen @ chosen.T).astype(np.float64)
    of = np.array([names.index(x) for x in languages])
    wanted = 2.0 * (of[:, None] == np.arange(len(names))) - 1
    balance = (len(of) / np.bincount(of))[of][:, None]
    left = kernel.T @ (balance * kernel) + ridge * len(of) * (among + 1e-6 * np.eye(len(among)))
    solved = np.linalg.solve(left, kernel.T @ (balance * wanted))
    return KernelRidge(names, (chosen.T @ solved).astype(np.float32))


def least_value(bits: np.ndarray, languages: list[str]) -> float:
    """A third of the best value that 99 % of the labelled texts reach when they are held out of training.

    Texts in other languages have values around 0.  Every fifth text is held out; those of under ``JUDGED``
    n-grams don't count.
    """
    held = np.arange(len(bits)) % 5 == 0
    rows = np.unpackbits(bits[held], axis=1)
    rows = rows[rows.sum(axis=1) >= JUDGED]
    model = train(bits[~held], [x for x, out in zip(languages, held) if not out])
    return float(np.quantile(model.values(rows).max(axis=1), 0.01)) / 3 if len(rows) and model.languages else -np.inf


def fits(model: KernelRidge, text: str, n_grams: int, best: float) -> bool:
    """Whether a text can be in a learned language; under ``JUDGED`` n-grams, if a quarter of what it shows are letters.

    In a text that mixes languages each speaks against the other, so one of its eighths is enough.
    """
    if best >= model.least:
        return True
    if n_grams < JUDGED:
        return 4 * sum(map(str.isalpha, text)) >= len("".join(text.split()))
    size = -(-len(text) // 8)
    parts = np.array([presence(text[at : at + size]) for at in range(0, len(text), size)])
    return bool((model.values(parts[parts.sum(axis=1) >= JUDGED]) >= model.least).any())


def labelled_sample(documents: DataFrame, most: int) -> tuple[np.ndarray, list[str]]:
    """Packed presence rows and languages of ``most`` texts, as many of each language as there are.

    Every language counts, and 16 texts of each are taken even if that makes more than ``most``.  They are those with
    the least hash of doc_id.  So that no task sorts a whole language, hashes far above the expected place are left out first.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(x)).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["lang", "bits"])

    known = documents.where("lang IS NOT NULL AND doc_id IS NOT NULL AND length(text) > 0").select("doc_id", "lang")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return np.zeros((0, (1 << BITS) // 8), np.uint8), []
    each = max(most // len(counts), 16)
    sizes = known.sparkSession.createDataFrame([(x["lang"], (each + 8 * each**0.5 + 32) / x["count"]) for x in counts], "lang string, share double")
    place = F.xxhash64("doc_id")
    low = known.join(F.broadcast(sizes), "lang").where(place / 2.0**64 + 0.5 <= F.col("share"))
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id")))
    chosen = ranked.where(F.col("rank") <= each).select("doc_id", "lang")
    chosen = stored(chosen, "language-sample")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    rows = texts.mapInArrow(extract, "lang string, bits binary").toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")])
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(-1, (1 << BITS) // 8)
    return bits, rows["lang"].to_pylist()


def predict(model: KernelRidge, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 for a text without letters or below the model's least value."""
    names, scores = ["und"] * len(texts), np.zeros(len(texts))
    lettered = [i for i, x in enumerate(texts) if model.languages and x and any(map(str.isalpha, x))]
    for at in range(0, len(lettered), 64):
        some = lettered[at : at + 64]
        rows = np.array([presence(texts[i]) for i in some])
        values = 4 * model.values(rows)
        odds = np.exp(values - values.max(axis=1, keepdims=True))
        for i, n_grams, row, score in zip(some, rows.sum(axis=1), values, odds.max(axis=1) / odds.sum(axis=1)):
            if fits(model, texts[i], n_grams, row.max() / 4):
                names[i], scores[i] = model.languages[row.argmax()], min(1.0, score)
    return names, scores


def identify_languages(documents: DataFrame, labelled: DataFrame, most_labelled: int = 2000) -> DataFrame:
    """Rows (doc_id, lang_pred, score): the language of each whole text, and a score from 0 to 1.

    ``documents`` needs ``doc_id`` and ``text``; ``labelled`` has doc_id, text and lang, and about
    ``most_labelled`` of its texts, chosen by a hash of doc_id, are learned from, or 16 of each language if that is more.  A text that is null or has no
    letter is ``und``, with score 0; so is every text if there is nothing to learn from.
    """
    model = train(*labelled_sample(labelled, most_labelled))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(model, batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def in_learned_language(documents: DataFrame, labelled: DataFrame, most_labelled: int = 2000) -> DataFrame:
    """The documents in one of the labelled languages, with all their columns.

    Texts that are null, have no letter or are like no labelled text go.  A text of a few words tells too little of
    its language: it stays unless it is mostly digits and signs.  With no labels every text with a letter stays.
    """
    sample = labelled_sample(labelled, most_labelled)
    model = train(*sample)
    model.least = least_value(*sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        for batch in in_slices(batches):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            if model.languages:
                known = [x != "und" for x in predict(model, texts)[0]]
            else:
                known = [bool(x and any(map(str.isalpha, x))) for x in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
