"""Pipeline that converts raw documents into binary token files for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialised to shared storage and read back, so losing an executor recomputes at most
part of one stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonalis.llm.decontamination import drop_contaminated
from zonalis.llm.mixing import mix_sources
from zonalis.llm.quality_rules import drop_rejected
from zonalis.llm.queries import SOURCE_WEIGHTS, table, tokenizer_file
from zonalis.llm.simhash import drop_near_duplicates
from zonalis.llm.token_files import read_token_files, write_token_files
from zonalis.scale.scratch import ScratchTable, new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS).apply(docs)


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files, then read back and return each document's token IDs."""
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, tokenizer_file())
    return read_token_files(spark, folder)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token files are written to ``token_folder``, a new directory that defaults to a scratch path.
    """
    docs = table(spark, sf_dir, "documents")
    scratch_table = ScratchTable(spark)
    for _, stage in STAGES:
        stage_kwargs = {"folder": token_folder} if stage is token_output else {}
        docs = scratch_table.store(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
