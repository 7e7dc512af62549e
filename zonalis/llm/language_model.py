"""An interpolated Kneser-Ney trigram model stored in sharded Elias-Fano tries.

The model stores every training n-gram and grows with the corpus, so it is never broadcast. It is
sharded by context into files of bounded size, and n-grams to be scored are shuffled to the task
that memory-maps their file. The contexts of a frequent word are spread across many shards.
Discounts for each order are estimated from its counts of counts across all shards.

Rare words are not collapsed into an unknown token. Up to ``max_words`` frequent words have compact
IDs, and only that table is broadcast. Other words are shuffled as hashes, get local IDs in each
trie, and have their counts looked up by a join. ``max_words`` therefore trades memory against
shuffle volume without affecting scores.

Tokens are the words of a text, with A-Z lowercased, plus one end token; a null text has only the
end token. Every row is counted and scored, including duplicates. A model trained on an empty corpus
assigns probability one to every text. Scores are independent of sharding and partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.llm.blobs import BlobFolder
from zonalis.llm.corpus import ZSTD_WRITE_OPTIONS, texts
from zonalis.llm.gram_keys import (
    WORD_MASK,
    is_wide,
    argsort_keys,
    find_run_starts,
    pack_ngrams,
    wide_codes,
)
from zonalis.llm.ngram_trie import NgramTrie, build_trie
from zonalis.llm.parcels import (
    PARCEL_SCHEMA,
    KeyValuePairs,
    coalesce_parcels,
    contents,
    deliver,
    evened_out,
    post,
    sum_by_key,
    sum_by_sorted_key,
)
from zonalis.llm.shared import LazyBroadcast
from zonalis.llm.vocabulary import RARE, START, Vocabulary, count_tokens, hash_tokens
from zonalis.llm.words import (
    to_binary_array,
    split_batches,
    flatten_to_bytes,
    sizes_to_offsets,
    run_starts,
    mix64,
)
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import ScratchTable, materialize

MAX_WORDS = 1 << 20
SHARD_TOKENS = 1 << 21
# Discounts for counts of one, two, and three or more, used when they cannot be estimated.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing pseudo-count for the baseline unigram model.
BASELINE_COUNT = 0.1

# Written last, so it also serves as the model's completion marker.
_SETTINGS_FILE = "settings.json"
# Skew threshold: a shard receiving several times the usual three bytes per token has a hot context.
_TASK_BYTES_PER_TOKEN = 16
# Each row holds the counts for an entire shard, so Parquet must not buffer many rows.
_SINGLE_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}
_ROWS_PER_ADDRESS = 1 << 12
_TEXT_BYTES_PER_CHUNK = 6 << 20
# About a million tokens.
_ID_BYTES_PER_CHUNK = 2 << 20
# Sum logarithms as fixed-point integers in this unit so the result is independent of order.
_LOG_UNIT = 1e-7
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, unigram_score double, "
    "rare array<long>, ids binary"
)
_RARE_TOKENS_SCHEMA = "row long, previous long, earlier long, word long"
_RARE_TERMS_SCHEMA = "row long, n_known long, base_score double, unigram_score double"


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of contexts into shard files. Each word's range is sized by its count.

    Words without an ID are distributed by hash across one shared range.
    """

    folder: BlobFolder
    vocabulary: Vocabulary
    shard_tokens: int

    def of_trigrams(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard in the previous word's range, salted by the earlier word."""
        previous, earlier, _ = trigrams.view(np.uint64).T
        return self._at(trigrams[:, 0], mix64(mix64(previous) ^ earlier))

    def of_bigrams(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the previous word's first shard; vocabulary size bounds its successor count."""
        return self._at(bigrams[:, 0], np.uint64(0))

    def write(
        self,
        order: int,
        shard: int,
        ngram_counts: KeyValuePairs,
        discounts: tuple[float, ...],
    ) -> None:
        """Smooth a shard's n-gram counts and write them as a trie."""
        ngrams, counts = ngram_counts
        context_starts = find_run_starts(ngrams[:, :-1])
        discounted = counts - np.array(discounts)[np.minimum(counts, 3) - 1]
        totals = np.add.reduceat(counts, context_starts)
        discounted_totals = np.add.reduceat(discounted, context_starts)
        probs = discounted / np.repeat(
            totals, np.diff(context_starts, append=len(ngrams))
        )
        with self.folder.create(f"{order}-grams-{shard}.trie") as stream:
            stream.write(
                build_trie(order, ngrams, probs, 1 - discounted_totals / totals)
            )

    def interpolate(
        self, order: int, shard: int, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate the probabilities of a shard's n-grams with those of the next lower order."""
        filename = f"{order}-grams-{shard}.trie"
        if not self.folder.has(filename):
            return lower_order_probs
        with self.folder.open(filename) as source:
            return NgramTrie(order, source.read_buffer()).interpolate(
                ngrams, lower_order_probs
            )

    def _at(self, word_codes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        is_rare = is_wide(word_codes)
        ids = np.where(is_rare, RARE, word_codes)
        salts = np.where(is_rare, word_codes.view(np.uint64), salts)
        offsets = (salts >> 1).view(np.int64) % np.maximum(
            self.vocabulary.counts[ids], 1
        )
        return (self._stretches[ids] + offsets) // self.shard_tokens

    @cached_property
    def _stretches(self) -> np.ndarray:
        return sizes_to_offsets(self.vocabulary.counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, consisting of a broadcast :class:`ShardLayout` and all word counts."""

    shards: LazyBroadcast
    counts: DataFrame

    @property
    def vocabulary(self) -> Vocabulary:
        """The frequent words and total counts of the training corpus."""
        return self.shards.value.vocabulary

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
        model with additive smoothing. ``n_known`` counts the tokens seen in training.
        """
        layout_bc = self.shards

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _encode_texts(chunk, layout_bc.value.vocabulary)
                for chunk in split_batches(batches)
            )

        unindexed_df = texts(docs_df).mapInArrow(encode, _ENCODED_SCHEMA)
        encoded_df = materialize(
            unindexed_df.withColumn("row", F.monotonically_increasing_id()),
            ZSTD_WRITE_OPTIONS,
        )
        rare_df = self._rare_tokens(encoded_df)
        partial_scores_df = (
            encoded_df.drop("rare", "ids")
            .unionByName(self._rare_terms(rare_df), allowMissingColumns=True)
            .unionByName(self._lifts(encoded_df, rare_df), allowMissingColumns=True)
        )
        return (
            partial_scores_df.groupBy("row")
            .agg(
                F.max("doc_id").alias("doc_id"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_tokens", "n_known", "base_score")
                ),
                (F.sum("unigram_score") + F.sum("lift") * _LOG_UNIT).alias("score"),
            )
            .drop("row")
        )

    def _rare_tokens(self, encoded_df: DataFrame) -> DataFrame:
        """Return each token without an ID, along with its context and training count ``n``."""

        def extract_rare_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, _ID_BYTES_PER_CHUNK, "ids"):
                trigrams, row_ids = _decode_trigrams(chunk)
                rare_idx = np.flatnonzero(is_wide(trigrams[:, 2]))
                columns = [
                    row_ids[rare_idx],
                    trigrams[rare_idx, 0],
                    trigrams[rare_idx, 1],
                    chunk["rare"].flatten(),
                ]
                yield pa.record_batch(columns, ["row", "previous", "earlier", "word"])

        tokens_df = encoded_df.select("row", "ids", "rare").mapInArrow(
            extract_rare_tokens, _RARE_TOKENS_SCHEMA
        )
        return join_skewed(tokens_df, self.counts, ["word"], "left").fillna(0, "n")

    def _rare_terms(self, rare_df: DataFrame) -> DataFrame:
        """Compute the unigram score terms for tokens without an ID."""
        layout_bc = self.shards

        def compute_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = _compute_unigram_terms(
                    batch["n"].to_numpy(), layout_bc.value.vocabulary
                )
                yield pa.record_batch({"row": batch["row"]} | terms)

        return rare_df.mapInArrow(compute_terms, _RARE_TERMS_SCHEMA)

    def _lifts(self, encoded_df: DataFrame, rare_df: DataFrame) -> DataFrame:
        """Return ``(row, lift)``: each row's log ratio of trigram to unigram probability."""
        layout_bc = self.shards

        def route_lookups(
            trigrams: np.ndarray, row_ids: np.ndarray, counts: np.ndarray
        ) -> pa.RecordBatch:
            sort_idx = np.argsort(pack_ngrams(trigrams))
            trigrams = trigrams.take(sort_idx, 0)
            payload = np.column_stack([row_ids[sort_idx], counts[sort_idx]])
            return post(layout_bc.value.of_trigrams(trigrams), trigrams, payload)

        def emit_frequent_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, _ID_BYTES_PER_CHUNK, "ids"):
                trigrams, row_ids = _decode_trigrams(chunk)
                frequent_idx = np.flatnonzero(~is_wide(trigrams[:, 2]))
                # Frequent word counts are broadcast, so they do not need to be shuffled.
                yield route_lookups(
                    trigrams.take(frequent_idx, 0),
                    row_ids[frequent_idx],
                    np.zeros_like(frequent_idx),
                )

        def emit_rare_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trigrams, payload in coalesce_parcels(
                map(_build_rare_lookups, batches)
            ):
                yield route_lookups(trigrams, *payload.T)

        def score_lookups(
            shard: int, lookups: Iterator[KeyValuePairs]
        ) -> Iterator[pa.RecordBatch]:
            for trigrams, payload in coalesce_parcels(lookups):
                row_ids, counts = payload.T
                sort_idx = np.argsort(row_ids)
                lifts = _compute_log_lift(layout_bc.value, shard, trigrams, counts)
                row_ids, sums = sum_by_key([(row_ids[sort_idx], lifts[sort_idx])])
                yield post(row_ids // _ROWS_PER_ADDRESS, row_ids, sums)

        def sum_lifts(
            _: int, partial_lifts: Iterator[KeyValuePairs]
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(list(sum_by_key(partial_lifts)), ["row", "lift"])

        lookups_df = encoded_df.select("row", "ids", "rare").mapInArrow(
            emit_frequent_lookups, PARCEL_SCHEMA
        )
        lookups_df = lookups_df.union(
            rare_df.mapInArrow(emit_rare_lookups, PARCEL_SCHEMA)
        )
        partial_lifts_df = deliver(
            lookups_df, score_lookups, PARCEL_SCHEMA, whole=False
        )
        return deliver(partial_lifts_df, sum_lifts, "row long, lift long")


def train_language_model(
    docs_df: DataFrame,
    folder: str,
    max_words: int = MAX_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train on all texts in ``docs_df`` and write the model to a new shared ``folder``."""
    if not 0 < max_words < WORD_MASK:
        raise ValueError(f"max_words must lie between 1 and {WORD_MASK - 1}")
    spark = docs_df.sparkSession
    text_df = texts(docs_df).select("text")
    count_tokens(text_df).write.parquet(f"{folder}/counts")
    counts_df = spark.read.parquet(f"{folder}/counts")
    vocabulary = Vocabulary.of(counts_df, max_words)
    tokens_per_core = ceil(
        (vocabulary.n_tokens + 1) / spark.sparkContext.defaultParallelism
    )
    layout = ShardLayout(
        BlobFolder.at(spark, folder), vocabulary, min(shard_tokens, tokens_per_core)
    )
    layout_bc = LazyBroadcast(spark, lambda: layout)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
            trigram_arrays = []
            for hashes, offsets in (
                hash_tokens(part["text"]) for part in split_batches([chunk])
            ):
                ids = layout_bc.value.vocabulary.ids(hashes)
                trigram_arrays.append(
                    _build_trigrams(ids, hashes[ids == RARE], offsets)
                )
            trigrams = np.concatenate(trigram_arrays)
            trigrams = trigrams.take(np.argsort(pack_ngrams(trigrams)), 0)
            trigrams, counts = sum_by_sorted_key(
                trigrams, np.ones(len(trigrams), np.int64)
            )
            yield post(layout_bc.value.of_trigrams(trigrams), trigrams, counts)

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (trigrams, counts) in chain.from_iterable(map(contents, batches)):
            # A bigram's continuation count is the number of distinct words that precede it.
            bigrams, continuations = sum_by_key(
                [(_trigrams_to_bigrams(trigrams), np.ones_like(counts))]
            )
            yield post(layout_bc.value.of_bigrams(bigrams), bigrams, continuations)

    task_bytes = _TASK_BYTES_PER_TOKEN * shard_tokens
    with ScratchTable(spark) as scratch:
        trigrams_df = _write_ngram_tries(
            3,
            text_df.mapInArrow(count_trigrams, PARCEL_SCHEMA),
            layout_bc,
            scratch,
            task_bytes,
        )
        _write_ngram_tries(
            2,
            trigrams_df.mapInArrow(count_continuations, PARCEL_SCHEMA),
            layout_bc,
            scratch,
            task_bytes,
        )
    with layout.folder.create(_SETTINGS_FILE) as stream:
        stream.write(json.dumps([max_words, layout.shard_tokens]).encode())
    return LanguageModel(layout_bc, counts_df)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a previously trained model from ``folder``."""
    blob_folder = BlobFolder.at(spark, folder)
    counts_df = spark.read.parquet(f"{folder}/counts")
    with blob_folder.open(_SETTINGS_FILE) as source:
        max_words, shard_tokens = json.loads(source.read())
    layout = ShardLayout(blob_folder, Vocabulary.of(counts_df, max_words), shard_tokens)
    return LanguageModel(LazyBroadcast(spark, lambda: layout), counts_df)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three Chen-Goodman discounts from the numbers of n-grams seen 1 to 4 times."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _write_ngram_tries(
    order: int,
    counts_df: DataFrame,
    layout_bc: LazyBroadcast,
    scratch: ScratchTable,
    task_bytes: int,
) -> DataFrame:
    """Write the tries for one order and return its aggregated counts, stored in ``scratch``."""
    count_columns = ["n1", "n2", "n3", "n4"]

    def aggregate_counts(
        shard: int, partial_counts: Iterator[KeyValuePairs]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = sum_by_key(partial_counts)
        batch = post(np.full(len(counts), shard), ngrams, counts)
        for frequency, name in enumerate(count_columns, 1):
            batch = batch.append_column(
                name, pa.array([np.count_nonzero(counts == frequency)])
            )
        yield batch

    with evened_out(counts_df, task_bytes) as balanced_df:
        schema = ", ".join([PARCEL_SCHEMA, *(f"{name} long" for name in count_columns)])
        totals_df = scratch.store(
            deliver(balanced_df, aggregate_counts, schema), _SINGLE_ROW_GROUP_OPTIONS
        )
    discounts = estimate_discounts(
        *totals_df.select(*map(F.sum, count_columns)).first()
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ngram_counts in chain.from_iterable(map(contents, batches)):
            layout_bc.value.write(order, shard, ngram_counts, discounts)
        yield from ()

    totals_df.mapInArrow(write_shards, PARCEL_SCHEMA).write.format("noop").mode(
        "append"
    ).save()
    return totals_df


def _build_trigrams(
    ids: np.ndarray, rare_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build each token's trigram in trie order: previous word, the word before that, the token."""
    codes = ids.astype(np.int64)
    codes[ids == RARE] = wide_codes(rare_hashes)
    previous = np.roll(codes, 1)
    previous[offsets[:-1]] = START
    earlier = np.roll(previous, 1)
    earlier[offsets[:-1]] = START
    return np.column_stack([previous, earlier, codes])


def _trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return np.column_stack([trigrams[:, 0], trigrams[:, 2]])


def _build_rare_lookups(tokens: pa.RecordBatch) -> KeyValuePairs:
    column_names = ("previous", "earlier", "word", "row", "n")
    previous, earlier, hashes, row_ids, counts = (
        tokens[name].to_numpy() for name in column_names
    )
    return np.column_stack([previous, earlier, wide_codes(hashes)]), np.column_stack(
        [row_ids, counts]
    )


def _compute_log_lift(
    layout: ShardLayout, shard: int, trigrams: np.ndarray, rare_counts: np.ndarray
) -> np.ndarray:
    """Return fixed-point log10 trigram/unigram probability ratios for a shard's sorted trigrams."""
    bigrams = _trigrams_to_bigrams(trigrams)
    sort_idx = argsort_keys(bigrams)
    inverse_idx = np.empty(len(trigrams), np.int64)
    starts = find_run_starts(bigrams.take(sort_idx, 0))
    inverse_idx[sort_idx] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(trigrams))
    )
    bigrams = bigrams.take(sort_idx[starts], 0)
    counts = rare_counts[sort_idx[starts]]
    is_frequent = ~is_wide(bigrams[:, 1])
    counts[is_frequent] = layout.vocabulary.counts[bigrams[is_frequent, 1]]
    unigram_probs = layout.vocabulary.probabilities(counts)
    bigram_shards = layout.of_bigrams(bigrams)
    bigram_probs = np.empty(len(bigrams))
    for bigram_shard in np.unique(bigram_shards[run_starts(bigram_shards)]):
        idx = np.flatnonzero(bigram_shards == bigram_shard)
        bigram_probs[idx] = layout.interpolate(
            2, bigram_shard, bigrams.take(idx, 0), unigram_probs[idx]
        )
    trigram_probs = layout.interpolate(3, shard, trigrams, bigram_probs[inverse_idx])
    return np.rint(
        np.log10(trigram_probs / unigram_probs[inverse_idx]) / _LOG_UNIT
    ).astype(np.int64)


def _compute_unigram_terms(
    counts: np.ndarray, vocabulary: Vocabulary
) -> dict[str, np.ndarray]:
    """Compute each token's context-independent score terms from its training count."""
    baseline_total = vocabulary.n_tokens + BASELINE_COUNT * (vocabulary.n_types + 1)
    return {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + BASELINE_COUNT) / baseline_total),
        "unigram_score": np.log10(vocabulary.probabilities(counts)),
    }


def _encode_texts(chunk: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Encode each text as token IDs, rare word hashes and its frequent words' unigram terms."""
    hashes, offsets = hash_tokens(chunk["text"])
    ids = vocabulary.ids(hashes)
    is_frequent = ids != RARE
    terms = _compute_unigram_terms(vocabulary.counts[ids], vocabulary)
    columns = {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(offsets),
        **{
            name: np.add.reduceat(values * is_frequent, offsets[:-1])
            for name, values in terms.items()
        },
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(~is_frequent)[offsets], hashes[~is_frequent]
        ),
        "ids": _encode_varint_ids(ids, offsets),
    }
    return pa.record_batch(columns)


def _decode_trigrams(chunk: pa.RecordBatch) -> KeyValuePairs:
    """Return the trigram and row ID of every encoded token."""
    ids, offsets = _decode_varint_ids(chunk["ids"])
    trigrams = _build_trigrams(ids, chunk["rare"].flatten().to_numpy(), offsets)
    return trigrams, np.repeat(chunk["row"].to_numpy(), np.diff(offsets))


def _encode_varint_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each text's IDs as base-128 varints of 1-3 bytes; the high bit marks the last byte."""
    digits = np.column_stack([ids >> 14, ids >> 7 & 127, ids & 127 | 128]).astype(
        np.uint8
    )
    data = digits[np.column_stack([ids >= 1 << 14, ids >= 1 << 7, ids >= 0])]
    return to_binary_array(data, np.append(0, np.flatnonzero(data > 127) + 1)[offsets])


def _decode_varint_ids(encoded_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_varint_ids` into IDs and per-text offsets."""
    data, byte_offsets = flatten_to_bytes(encoded_ids)
    last_byte_idx = np.flatnonzero(data > 127)
    ids = (data[last_byte_idx] & 127).astype(np.int32)
    sizes = np.diff(last_byte_idx, prepend=-1)
    for i in (1, 2):
        ids |= (data.take(last_byte_idx - i, mode="clip") * (sizes > i)).astype(
            np.int32
        ) << 7 * i
    return ids, np.searchsorted(last_byte_idx, byte_offsets)
