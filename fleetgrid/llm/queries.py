"""Each operator over the whole corpus of a tables folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm import (
    decontamination,
    host_quality,
    languages,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    secrets,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from fleetgrid.llm.storage import documents, stored
from fleetgrid.sources.tables import read_table
from fleetgrid.sources.workspace import output_dir


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Part of the corpus that a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Numbers of spans of the given kinds, a checksum of their list, and the list of all spans."""
    fixed = F.filter("spans", lambda x: x.kind.isin(*kinds))
    return found.select("doc_id", *map(_count_of, kinds), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer("word_bpe_49k.json"), with_ids=False)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between them."""
    return decontamination.find_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(documents(spark, tables_dir), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, and list its documents as read back from them."""
    folder = output_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), folder, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles, and the one of each that stays."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), words=2, percent=80)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return _span_digest(secrets.find_secrets(documents(spark, tables_dir)), ("assign", "access", "hex"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    texts = documents(spark, tables_dir)
    found = languages.identify_languages(texts.select("doc_id", "text"), texts.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass."""
    return host_quality.apply_host_rules(documents(spark, tables_dir))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_section_tokens(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return _span_digest(personal_data.find_personal_data(documents(spark, tables_dir)), ("email", "ip", "card", "phone"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its four leading principal directions, scaled to a variance of one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of half as many words again takes from every document, beside its source's size and target.

    Documents alike in id, size and source are one line, which counts the words of all of them.
    """
    drawn = stored(mixing.draw_documents(documents(spark, tables_dir)).drop("text"), "drawn-documents")
    line = ["doc_id", "size", "source_size", "target"]
    mixed = mixing.mix_documents(drawn).select(*line, F.col("size").alias("taken"))
    return mixed.unionByName(drawn.select(*line, F.lit(0).alias("taken"))).groupBy(*line).agg(F.sum("taken").alias("taken"))
