"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row copies size fingerprint score kept line n_words lot spans ids rank".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        Random(seed).choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\f\n", None),
        (4, "One", "b"),
        (5, "ÉCOLE École école 😀😀\x00\x1c   KK\r\n\n", "b"),
        (6, generate_text(6, 70_000), "a"),
        (7, "x" * 100_000, "é"),
        (8, generate_text(8, 80), None),
        (8, generate_text(8, 80), None),
        (8, generate_text(9, 80), "b"),
        (None, generate_text(10, 80), "a"),
        (None, generate_text(11, 80), "a"),
        (-(2**63), generate_text(12, 60), "Z"),
        (2**63 - 1, generate_text(12, 60).upper(), "Z"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    padded = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        padded, "doc_id long, text string, source string"
    ).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))).cache()


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as :func:`tests.rows.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
