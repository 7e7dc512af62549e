"""The shared document schema and helpers for joining operator results back to documents.

A document has a ``doc_id`` and a ``text``. Ids may be null or duplicated, so results that omit the
text use a composite join key derived from both: see :func:`document_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Parquet options for intermediate tables that are about as large as the corpus.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}
_COPIES_PER_CHUNK = 1_024


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_keys: Column) -> Column:
    """Build the ``doc`` join key from the id and a text hash. The struct makes it null-safe."""
    return F.struct(
        doc_id(), F.xxhash64(sanitize_text()).alias("text_key"), *extra_keys
    ).alias("doc")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text`` of every row."""
    return docs.select(doc_id(), sanitize_text())


def select_documents(
    docs: DataFrame, copy_counts: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Return the rows of ``docs`` listed in ``copy_counts (doc, copies)``, each ``copies`` times.

    Rows that share a :func:`document_key` are deduplicated to an arbitrary one. A single aggregation
    performs both the deduplication and the join, so the text is shuffled once. Only rows with high
    copy counts are shuffled again, to spread their replication across tasks.
    """
    keyed = docs.select(document_key(*extra_keys), F.struct("*").alias("row"))
    grouped = keyed.unionByName(copy_counts, allowMissingColumns=True).groupBy("doc")
    joined = grouped.agg(
        F.first("row", True).alias("row"), F.max("copies").alias("copies")
    )
    selected = joined.filter("copies > 0 AND row IS NOT NULL")
    is_skewed = F.col("copies") > _COPIES_PER_CHUNK
    if not copy_counts.filter(is_skewed).isEmpty():
        selected = (
            selected.filter(~is_skewed)
            .select("row", "copies")
            .union(_distribute_copies(selected.filter(is_skewed)))
        )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose :func:`document_key` appears in the ``doc`` column of ``excluded``."""
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed.join(excluded.select("doc"), "doc", "left_anti").select("row.*")


def _distribute_copies(df: DataFrame) -> DataFrame:
    """Spread each row's ``copies`` across shuffle partitions, then split them into small chunks."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = f"least(ceil(copies / {_COPIES_PER_CHUNK}), {n_partitions})"
    return (
        df.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS part")
        .repartition(n_partitions, "doc", "part")
        .selectExpr("row", f"(copies + part) div {n_salts} AS share")
        .selectExpr(
            "row", f"explode(sequence(share, 1, -{_COPIES_PER_CHUNK})) AS remaining"
        )
        .selectExpr("row", f"least(remaining, {_COPIES_PER_CHUNK}) AS copies")
    )
