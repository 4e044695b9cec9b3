"""Quality rules for documents, with a verdict on whole hosts.

A few failures say little about a small host.  So each host's share of failing
documents is drawn towards that of all hosts: a beta distribution fitted to the
hosts' shares is the prior, and its two parameters count as earlier documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _next_of(array: str) -> Column:
    """The array without its first element, so that zip_with pairs neighbours."""
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def rule_counts(documents: DataFrame, host: str) -> DataFrame:
    """What the rules count in every whole text: words, their characters, symbols, repeated lines and passages.

    ``n_repeat_words`` counts the words in windows of five words that the text holds more than once, first
    ones included: windows are sorted by a 64-bit hash, equal neighbours give the places of repeats, and each
    place covers the words up to the next one, five at most.
    """
    texts = documents.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select(
        "doc_id",
        "host",
        F.length(F.translate("text", SPACE, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.split(F.trim(F.translate("text", SPACE, " " * len(SPACE))), " +").alias("words"),
    )
    numbered = counted.withColumn("n_words", F.when(F.col("word_chars") == 0, 0).otherwise(F.size("words")))
    places = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), F.col("n_words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: F.struct(F.xxhash64(F.slice("words", i, WINDOW)).alias("hash"), i.alias("place")))
    hashed = numbered.withColumn("windows", F.sort_array(windows))
    repeats = F.zip_with("windows", _next_of("windows"), lambda a, b: F.when(a.hash == b.hash, F.array(a.place, b.place)))
    placed = hashed.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(repeats, lambda x: x.isNotNull())))))
    covered = F.zip_with("places", _next_of("places"), lambda a, b: F.when(a.isNull(), 0).otherwise(F.least(b - a, F.lit(WINDOW))))
    return placed.select(
        "doc_id",
        "host",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, x: total + x).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(counts: DataFrame, worst_rate: float) -> DataFrame:
    """Per host: documents, failures, the share of failures drawn towards all hosts', and whether the host is kept."""
    hosts = counts.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = stored(hosts, "host-failures")
    share = F.col("n_failed") / F.col("n_docs")
    total, failed, hosts_seen, spread, chance = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.count("*"), F.var_samp(share), F.avg(1 / F.col("n_docs"))
    ).first()
    mean = ((failed or 0) + 0.5) / ((total or 0) + 1)
    own = max((spread or 0.0) - mean * (1 - mean) * (chance or 0.0), 1e-6)
    weight = min(max(mean * (1 - mean) / own - 1, 1.0), 1000.0)
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("host", rate.alias("host_fail_rate"), (rate <= worst_rate).alias("host_kept"))


def apply_host_rules(documents: DataFrame, host: str = "source", worst_rate: float = 0.5) -> DataFrame:
    """One row per document: the counts of ``rule_counts``, base_failed, host_fail_rate and kept.

    A document fails with under 10 words, or if over 20 % of its words are in repeated passages.  It is kept
    if it passes and its host's share of failures, drawn towards that of all hosts, is at most ``worst_rate``.
    Null and empty texts have no words and fail; documents without host count as one host.  The prior is
    fitted by moments: hosts whose shares differ no more than chance explains get a strong one.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = stored(rule_counts(documents, host).withColumn("base_failed", failed), "rule-counts")
    verdicts = host_verdicts(counts, worst_rate).withColumnRenamed("host", "of_host")
    joined = counts.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")))
    return joined.select(*(x for x in counts.columns if x != "host"), "host_fail_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
