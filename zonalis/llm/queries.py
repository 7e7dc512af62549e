"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.llm import lines, mixing, quality_rules, simhash, token_files
from zonalis.llm.decontamination import flag_contaminated
from zonalis.llm.extraction import extract_main_text
from zonalis.llm.language_model import train_language_model
from zonalis.llm.pii import train_tagger
from zonalis.llm.pii_examples import generate_synthetic_examples
from zonalis.llm.pii_patterns import PATTERN_KINDS
from zonalis.llm.quality_classifier import train_quality_model
from zonalis.scale.scratch import new_scratch_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the standard tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"


def held_out(n_folds: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the holdout fold. Null IDs are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return F.coalesce(fold == 0, F.lit(True)).alias("held_out")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on four of five label folds."""
    docs = table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, table(spark, data_dir, "labels").filter(~held_out(5))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out(5), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy or paraphrase a benchmark item, and identify the matching item."""
    docs = table(spark, data_dir, "documents")
    return flag_contaminated(docs, table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on nine of ten folds."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(~held_out(10)), new_scratch_path(spark, "language-model")
    )
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    return mixing.mix_sources(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).summary()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash each document's remaining text."""
    cleaned = lines.drop_common_lines(table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
       AS kept_sha256
FROM judged GROUP BY doc_id
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 hash of the validated spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagged_docs = train_tagger(generate_synthetic_examples(spark)).find(
        table(spark, data_dir, "documents")
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])
    return tagged_docs.select(
        "doc_id",
        *(count_spans(validated_spans, kind) for kind in PATTERN_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        table(spark, data_dir, "documents"), output_dir, tokenizer_file()
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes all quality rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.evaluate_rules(
        table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = quality_rules.TOO_SHORT.fails(
        metrics
    ) | quality_rules.REPETITIVE.fails(metrics)
    return results.select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
           AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY third IS NOT NULL),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS n FROM repeated GROUP BY ALL) USING (doc_id)
"""
