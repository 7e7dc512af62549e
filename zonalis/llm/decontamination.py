"""Detect benchmark contamination in a corpus, including paraphrased items.

Each window of two adjacent passages is embedded in a latent space and compared with the benchmark
passages by cosine similarity. A candidate is a leak if the IDF-weighted longest common subsequence
(LCS) covers most of the item's passage, half of its wider context, or a third of that context when
the document also contains the item's answer. An exact match of ``quote_words`` consecutive words is
also a leak, regardless of item length. Item passages overlap to catch matches across boundaries.

Term counting, model fitting and search all scan the full corpus without shuffling text. The
benchmark is indexed in blocks that exceed ``block_bytes`` by at most one item. Fitting takes one
corpus pass per block, and each search pass covers ``blocks_per_pass`` blocks.

Documents with null text or no words are never flagged. Items under ``min_item_words`` words are too
short to match reliably and are ignored. Duplicate rows get the same result, and ties are broken by
the lowest ``item_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import drop_documents, document_key, texts, sanitize_text
from zonalis.llm.latent import (
    PAD,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    hash_to_buckets,
    fit_latent_space,
    compute_idf,
    extract_normalized_words,
)
from zonalis.llm.shared import LazyBroadcast
from zonalis.llm.totals import add_running_totals
from zonalis.llm.words import TokenizedTexts, split_batches
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import materialize

_LEAKS = (
    "doc struct<doc_id: long, text_key: long>, item_id long, cosine double, overlap double, "
    "has_answer boolean"
)
_EVIDENCE = np.dtype([("cosine", "f8"), ("overlap", "f8"), ("has_answer", "?")])
_CONTEXT_WORDS = 2 * PASSAGE_WORDS
_WINDOWS_AT_ONCE = 128
# Each fitting task emits a matrix of several megabytes, regardless of its input size.
_FIT_BYTES_PER_TASK = 256 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Contamination search settings. Overlap thresholds are fractions of an item's IDF weight."""

    rank: int = 256
    block_bytes: int = 1 << 19
    blocks_per_pass: int = 4
    min_item_words: int = 5
    min_cosine: float = 0.25
    min_projection: float = 0.3
    min_shared_terms: float = 0.4
    passage_overlap: float = 0.8
    context_overlap: float = 0.5
    overlap_with_answer: float = 1 / 3
    quote_words: int = 13
    # Number of trailing words to use as the answer when an item has no ``answer``.
    closing_words: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(doc, item_id, cosine, overlap, has_answer)`` for each document-item match.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``.
    """
    corpus = texts(docs)
    idf = compute_idf(corpus)
    n_bytes = _count_text_bytes(corpus)
    blocks = _iter_benchmark_blocks(benchmark, config)
    indexes = (
        _build_block_index(block, corpus, n_bytes, idf, config) for block in blocks
    )
    leak_dfs = [
        _search(docs, batch) for batch in batched(indexes, config.blocks_per_pass)
    ]
    return reduce(
        DataFrame.union, leak_dfs or [docs.sparkSession.createDataFrame([], _LEAKS)]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_id, overlap)`` per row; ``item_id`` is null if clean."""
    best_match = F.min(F.struct((-F.col("overlap")).alias("deficit"), "item_id")).alias(
        "best"
    )
    leaks = materialize(
        find_leaks(docs, benchmark, config).groupBy("doc").agg(best_match)
    )
    return join_skewed(docs.select(document_key()), leaks, ["doc"], "left").selectExpr(
        "doc.doc_id",
        "best IS NOT NULL AS contaminated",
        "best.item_id",
        "ifnull(-best.deficit, 0) AS overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config)
    return drop_documents(docs, materialize(leaks.select("doc").distinct()))


def weighted_overlap(
    item: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the fraction of ``weights`` covered by the weighted LCS of ``item`` and ``region``."""
    matches = item[:, None] == region
    scores = np.zeros(len(region) + 1)
    for i in np.flatnonzero(matches.any(axis=1)):
        next_scores = np.maximum(scores[1:], scores[:-1] + weights[i] * matches[i])
        np.maximum.accumulate(next_scores, out=scores[1:])
    return round(float(scores[-1] / weights.sum(dtype=float)), 6)


def has_common_ngram(item: np.ndarray, region: np.ndarray, n_words: int) -> bool:
    """Return whether ``item`` and ``region`` share an n-gram of ``n_words`` words."""
    item_heads, region_heads = (
        seq[: max(len(seq) - n_words + 1, 0)] for seq in (item, region)
    )
    item_starts, region_starts = np.nonzero(item_heads[:, None] == region_heads)
    for offset in range(1, n_words):
        is_match = item[item_starts + offset] == region[region_starts + offset]
        item_starts = item_starts[is_match]
        region_starts = region_starts[is_match]
    return len(item_starts) > 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """A block of benchmark items with their passage embeddings."""

    item_ids: pa.Array
    items: Passages
    answers: TokenizedTexts
    idf: np.ndarray
    space: LatentSpace
    vectors: np.ndarray
    search: SearchConfig

    def leaks(self, docs: Passages) -> dict[tuple[int, int], tuple[float, float, bool]]:
        """Map each document-item match to the evidence from its most similar confirmed candidate."""
        matches = {}
        for cosine, window, passage in sorted(self.candidates(docs), reverse=True):
            pair = docs.owners[window], self.items.owners[passage]
            if pair not in matches and (
                evidence := self.confirm(docs, window, passage)
            ):
                matches[pair] = cosine, *evidence
        return matches

    def candidates(self, docs: Passages) -> Iterator[tuple[float, int, int]]:
        """Yield each ``(cosine, window, passage)`` passing the projection, cosine and term filters."""
        embeddings = self.space.embed(docs.terms)
        embeddings[:-1] += (
            embeddings[1:] * (docs.owners[1:] == docs.owners[:-1])[:, None]
        )
        norms = np.linalg.norm(self.vectors, axis=1)
        for offset in range(0, len(embeddings), _WINDOWS_AT_ONCE):
            dots = embeddings[offset : offset + _WINDOWS_AT_ONCE] @ self.vectors.T
            hits = np.flatnonzero(dots > self.search.min_projection * norms**2)
            window, passage = np.divmod(hits, len(norms))
            window += offset
            cosine = dots.flat[hits] / (
                np.linalg.norm(embeddings[window], axis=1) * norms[passage]
            )
            keep = np.flatnonzero(cosine >= self.search.min_cosine)
            keep = keep[self._share_terms(docs, window[keep], passage[keep])]
            yield from zip(
                cosine[keep].tolist(), window[keep].tolist(), passage[keep].tolist()
            )

    def confirm(
        self, docs: Passages, window: int, passage: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the text around a window matches an item, else None."""
        config = self.search
        region = _get_context_window(docs, window, 2 * _CONTEXT_WORDS)
        context = _get_context_window(self.items, passage, _CONTEXT_WORDS)
        overlap = self._overlap(context, region)
        answer = self._answer(self.items.owners[passage])
        has_answer = overlap >= config.overlap_with_answer and has_common_ngram(
            answer, _get_word_hashes(docs.words, docs.owners[window]), len(answer)
        )
        if (
            has_answer
            or overlap >= config.context_overlap
            or has_common_ngram(context, region, config.quote_words)
            or self._overlap(_get_context_window(self.items, passage, 0), region)
            >= config.passage_overlap
        ):
            return overlap, has_answer
        return None

    def _share_terms(
        self, docs: Passages, windows: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return a mask of windows with enough bag-of-words overlap or most of a quotation's terms.

        This prefilter eliminates most candidates before the LCS check.
        """
        next_passages = np.minimum(windows + 1, len(docs.terms) - 1)
        doc_terms = np.hstack([docs.terms[windows], docs.terms[next_passages]])
        item_terms = self.items.terms[passages]
        present = (item_terms[:, :, None] == doc_terms[:, None, :]).any(axis=2) & (
            item_terms != PAD
        )
        overlap = (self.idf[item_terms] * present).sum(axis=1) / self.idf[
            item_terms
        ].sum(axis=1)
        run_length = min(self.search.quote_words, PASSAGE_WORDS // 2) * 3 // 4
        has_quote = (
            sliding_window_view(present, run_length, axis=1).all(axis=2).any(axis=1)
        )
        return has_quote | (overlap >= self.search.min_shared_terms)

    def _overlap(self, item: np.ndarray, region: np.ndarray) -> float:
        return weighted_overlap(item, self.idf[hash_to_buckets(item)], region)

    def _answer(self, item_idx: int) -> np.ndarray:
        answer = _get_word_hashes(self.answers, item_idx)
        trailing_words = _get_word_hashes(self.items.words, item_idx)[
            -self.search.closing_words :
        ]
        return answer if len(answer) else trailing_words


def _get_word_hashes(words: TokenizedTexts, text: int) -> np.ndarray:
    return words.hashes[words.bounds[text] : words.bounds[text + 1]]


def _get_context_window(
    passages: Passages, passage_idx: int, margin: int
) -> np.ndarray:
    """Return a passage's word hashes plus ``margin`` words on each side, clipped to its text."""
    text_start, text_end = passages.words.bounds[passages.owners[passage_idx] :][:2]
    start = passages.starts[passage_idx]
    end = passages.ends[passage_idx]
    return passages.words.hashes[
        max(text_start, start - margin) : min(text_end, end + margin)
    ]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[pa.Table]:
    """Yield the distinct items that meet the minimum length, in broadcast-sized blocks."""
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    with_size = items.filter("text != ''").withColumn(
        "size", F.octet_length(F.concat("text", "answer"))
    )
    with_offset = add_running_totals(with_size, items.columns, end=F.col("size"))
    block_expr = f"(end - size) div {config.block_bytes} AS block"
    with_block = materialize(with_offset.selectExpr(*items.columns, block_expr))
    for (block_id,) in sorted(with_block.select("block").distinct().collect()):
        table = with_block.filter(F.col("block") == block_id).drop("block").toArrow()
        n_words = extract_normalized_words(table["text"].combine_chunks()).counts
        if (is_long_enough := n_words >= config.min_item_words).any():
            yield table.filter(is_long_enough)


def _count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _build_block_index(
    block: pa.Table,
    corpus: DataFrame,
    corpus_bytes: int,
    idf: np.ndarray,
    config: SearchConfig,
) -> BenchmarkIndex:
    """Index a block in a latent space fitted on its vocabulary, weighting it above the corpus."""
    item_ids, item_texts, answers = (
        column.combine_chunks() for column in block.columns
    )
    items = Passages.cut(item_texts).with_seams()
    spark = corpus.sparkSession
    weight = F.lit(1 + corpus_bytes / len(items.words.data))
    block_df = (
        spark.createDataFrame(block.select(["text"]))
        .coalesce(1)
        .withColumn("weight", weight)
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, ceil(corpus_bytes / _FIT_BYTES_PER_TASK)
    )
    corpus_df = corpus.select("text", F.lit(1.0).alias("weight")).coalesce(n_tasks)
    vocabulary = np.unique(hash_to_buckets(items.words.hashes))
    space = fit_latent_space(block_df, vocabulary, idf, config.rank, bulk=corpus_df)
    vectors = space.embed(items.terms)
    return BenchmarkIndex(
        item_ids, items, extract_normalized_words(answers), idf, space, vectors, config
    )


def _search(docs: DataFrame, indexes: tuple[BenchmarkIndex, ...]) -> DataFrame:
    """Scan the corpus once, materializing the leaks so the broadcast indexes can be unpersisted."""
    broadcast_indexes = LazyBroadcast(docs.sparkSession, lambda: indexes)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            passages = Passages.cut(chunk["text"])
            for index in broadcast_indexes.value:
                if matches := index.leaks(passages):
                    row_idx, item_idx = np.array(list(matches)).T
                    evidence = np.array(list(matches.values()), _EVIDENCE)
                    pairs = {
                        "doc": chunk["doc"].take(row_idx),
                        "item_id": index.item_ids.take(item_idx),
                    }
                    yield pa.record_batch(
                        pairs | {n: evidence[n].copy() for n in _EVIDENCE.names}
                    )

    leaks = materialize(
        docs.select(document_key(), sanitize_text()).mapInArrow(scan_partition, _LEAKS)
    )
    broadcast_indexes.unpersist()
    return leaks
