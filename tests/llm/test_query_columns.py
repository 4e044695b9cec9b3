"""Columns that the corpus queries derive, against plain versions of their rules on random texts.

All texts and credentials below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from fleetgrid.llm import queries
from fleetgrid.sources.workspace import output_dir

PARTS = [*"ab \n\t=:\"'#|é日", "a b c d e ", "\na b\n", "token", "Api_Key", "PASSWORD = ", "abc123", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", " "]
PATTERNS = {
    "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(21)
    texts = [None, "", *("".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(600))]
    folder = output_dir(spark, "query-columns")
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_secrets_of_fixed_patterns(spark, corpus):
    folder, texts = corpus
    found = {x.doc_id: x for x in queries.secret_spans(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, least)) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (counts["assign"], counts["access"], counts["hex"])
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert found[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[i].spans.split(","))


def test_quality_counts(spark, corpus):
    folder, texts = corpus
    found = {x.doc_id: x for x in queries.document_quality(spark, folder).collect()}
    for i, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + n for k, window in enumerate(windows) if often[window] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        x = found[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == expected
        assert x.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (x.base_failed and x.kept)
