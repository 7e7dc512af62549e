"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to ``max_repeats`` times. A document's
virtual finish time is ``cumulative source words / source target``. Sorting all queues by finish
time interleaves them so that every prefix has the target proportions, to within one document per
source. The mix is the longest prefix that fits the budget.

Running totals are computed over range partitions, so neither a skewed source nor a large number of
sources is ever collected into a single partition.

A null source is treated as a separate source and sorts last. Documents without words are never
sampled. Duplicate rows count as separate documents. The shuffle order is a hash of id and text, so
it is deterministic across runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import (
    document_key,
    select_documents,
    sanitize_text,
    split_words,
)
from zonalis.llm.totals import add_running_totals
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import materialize

MAX_REPEATS = 3

# A mapping by source (unlisted sources get zero), or a sequence cycled over sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixResult:
    """``documents`` has one row per input row, ``schedule`` one per sample; join on ``row``."""

    documents: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, copies)`` per input row."""
        copy_counts = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        docs_with_copies = self.documents.join(copy_counts, "row", "left").fillna(
            {"copies": 0}
        )
        return docs_with_copies.selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "doc.source",
            "copies",
        )

    def order(self) -> DataFrame:
        """Return ``(doc_id, source, start, size)`` per sample; ``start`` is its word offset."""
        return self.schedule.selectExpr(
            "doc.doc_id", "doc.source", "total - size AS start", "size"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with all columns, emitting each row as often as it is sampled."""
        copy_counts = self.schedule.groupBy("doc").agg(F.count("*").alias("copies"))
        return select_documents(docs, materialize(copy_counts), _source())


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> MixResult:
    """Sample up to ``budget`` words from ``docs``, defaulting to its total word count.

    A source's target is its weighted share of the budget, capped at ``max_repeats`` times its
    size. Any shortfall is redistributed among the other sources by weight.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not any(weight_values) or not all(0 <= weight < inf for weight in weight_values):
        raise ValueError(
            f"weights must be finite, not negative and not all zero: {weights}"
        )
    doc_sizes = materialize(
        docs.select(
            document_key(_source()),
            F.struct(_source()).alias("queue"),
            F.size(split_words(sanitize_text())).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    if budget is None:
        budget = source_sizes.agg(F.sum("source_size")).first()[0] or 0
    sources = _with_targets(
        _with_source_weights(source_sizes, weights), budget, max_repeats
    )
    documents = join_skewed(doc_sizes, sources, ["queue"], "inner")

    eligible_docs = documents.filter("size > 0 AND target > 0")
    shuffled = eligible_docs.withColumn("lot", F.xxhash64("doc", F.lit(seed)))
    queued = add_running_totals(
        shuffled, ["rank", "lot", "doc", "row"], so_far=F.col("size")
    )
    repeated = queued.withColumn(
        "pass", F.explode(F.sequence(F.lit(1), F.lit(max_repeats)))
    )
    finish_time = F.expr("(so_far - source_end + pass * source_size) / target")
    candidates = repeated.select(
        "row", "doc", "size", "rank", finish_time.alias("finish")
    )
    schedule = add_running_totals(
        materialize(candidates), ["finish", "rank"], total=F.col("size")
    )
    return MixResult(documents, schedule.filter(F.col("total") <= budget))


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``rank`` by name, cumulative word count ``source_end``, and ``weight``."""
    source_name = F.col("queue.source")
    ranked = add_running_totals(
        source_sizes,
        [source_name.asc_nulls_last()],
        rank=F.lit(1),
        source_end=F.col("source_size"),
    )
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight_array = F.lit([float(value) for value in weights])
        weight = weight_array[((F.col("rank") - 1) % len(weights)).cast("int")]
    return materialize(ranked.withColumn("weight", weight))


def _with_targets(sources: DataFrame, budget: int, max_repeats: int) -> DataFrame:
    """Add each source's ``target``, allocating the budget by weighted water-filling."""
    capacity = max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight
