"""Test that sharded trie scores match a dictionary-based Kneser-Ney reference model."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.texts import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.rows import collect_sorted
from zonalis.llm import elias_fano, gram_keys, parcels
from zonalis.llm.language_model import load_language_model, train_language_model
from zonalis.llm.ngram_trie import WORD_BITS, NgramTrie, build_trie


def tokens(text: str | None) -> list[str]:
    return [*words(ascii_lower(text or "")), "\n"]


def round_to_quantised(probability: float) -> float:
    """Round a probability to the nearest 8-bit quantisation level."""
    level = round(255 * (-log10(probability) / 16) ** 0.5) if probability else np.inf
    return 10 ** (-16 * (level / 255) ** 2)


class ReferenceModel:
    """In-memory Kneser-Ney trigram model that keys n-grams by unencoded words."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.total = self.counts.total()
        self.after = defaultdict(Counter)
        for text in texts:
            for a, b, word in self.trigrams(text):
                self.after[b,][word] += word not in self.after[a, b]
                self.after[a, b][word] += 1
        self.context, self.discounts = cache(self.context), cache(self.discounts)

    def discounts(self, width):
        counters = (
            successors
            for context, successors in self.after.items()
            if len(context) == width
        )
        n = Counter(count for successors in counters for count in successors.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return 0.5, 1, 1.5
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else (0.5, 1, 1.5)

    def trigrams(self, text):
        doc_tokens = tokens(text)
        return zip([" ", " ", *doc_tokens], [" ", *doc_tokens], doc_tokens)

    def unigram(self, word):
        floor = (0.75 * len(self.counts) + 1) / (len(self.counts) + 1)
        return (max(self.counts[word] - 0.75, 0) + floor) / (self.total + 1)

    def context(self, context):
        successors = self.after[context]
        discounts = self.discounts(len(context))
        total = successors.total()
        discounted_probs = {
            word: (n - discounts[min(n, 3) - 1]) / total
            for word, n in successors.items()
        }
        return discounted_probs, 1 - sum(discounted_probs.values())

    def row(self, text):
        score = 0
        for a, b, word in self.trigrams(text):
            probability = self.unigram(word)
            for discounted_probs, backoff in map(self.context, [(b,), (a, b)]):
                probability = (
                    round_to_quantised(discounted_probs.get(word, 0))
                    + round_to_quantised(backoff) * probability
                )
            score += log10(probability)
        counts = [self.counts[token] for token in tokens(text)]
        unigram_score = sum(
            log10((n + 0.1) / (self.total + 0.1 * (len(self.counts) + 1)))
            for n in counts
        )
        return len(counts), sum(map(bool, counts)), unigram_score, score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1).map(sorted),
    st.data(),
)
def test_elias_fano_supports_random_access_and_successor_queries(values, data):
    encoded = elias_fano.EliasFano(
        np.frombuffer(elias_fano.encode(np.array(values)), np.uint8)
    )
    assert encoded[np.arange(len(encoded))].tolist() == values
    random_targets = data.draw(st.lists(st.integers(0, 2**46)))
    targets = np.array([0, *values, *(value + 1 for value in values), *random_targets])
    indices, is_exact_match = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_matches_only_stored_ngrams():
    word_ids = np.random.default_rng(0).integers(0, [20, 30, 2000], (60_000, 3))
    all_ngrams = np.unique(word_ids @ (1 << WORD_BITS * np.array([2, 1, 0])))
    stored_ngrams = all_ngrams[::2]
    buffer = build_trie(
        3, stored_ngrams, np.full(len(stored_ngrams), 0.25), np.full(600, 0.5)
    )
    actual = NgramTrie(3, buffer).interpolate(
        all_ngrams, np.full(len(all_ngrams), 0.01)
    )
    assert actual[::2] == approx(0.255, rel=0.03) and actual[1::2] == approx(
        0.005, rel=0.03
    )
    assert len(buffer) < 2.5 * len(stored_ngrams)


@pytest.mark.parametrize(("min_count", "shard_tokens"), [(1, 1 << 21), (4, 2_000)])
def test_scores_match_reference_model(big_spark, folder, min_count, shard_tokens):
    train_rows = make_edge_case_rows()
    rows = [*train_rows, (20, generate_text(20, 300)), (21, "never seen ONE")]
    reference = ReferenceModel([row[1] for row in train_rows])
    max_words = sum(n >= min_count for n in reference.counts.values())
    train_language_model(
        documents(big_spark, train_rows), folder, max_words, shard_tokens
    )
    model = load_language_model(big_spark, folder)
    expected = sort_rows((row[0], *reference.row(row[1])) for row in rows)
    actual = collect_sorted(model.score(documents(big_spark, rows)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-6
    )


def test_non_broadcast_word_scores_higher_in_seen_context(spark, folder):
    train_docs = documents(spark, list(enumerate(["a ripe plum", "a loud bell"] * 3)))
    model = train_language_model(train_docs, folder, max_words=1)
    scored = model.score(documents(spark, [(1, "a ripe plum"), (2, "a ripe bell")]))
    (_, seen_score), (_, swapped_score) = collect_sorted(scored, "doc_id", "score")
    assert seen_score > swapped_score + 0.5


def test_singleton_trigram_scores_higher_than_unseen_trigram(spark, folder):
    model = train_language_model(documents(spark, [(1, "a b c"), (2, "x b y")]), folder)
    scored = model.score(documents(spark, [(1, "a b c"), (2, "a b y")]))
    (_, seen_score), (_, unseen_score) = collect_sorted(scored, "doc_id", "score")
    assert seen_score > unseen_score + 0.3


def test_discounts_use_counts_of_counts_from_all_shards(spark, folder):
    texts = [
        " ".join(map(str, row)) for row in np.random.default_rng(0).zipf(1.5, (100, 30))
    ]
    reference = ReferenceModel(texts)
    docs = documents(spark, list(enumerate(texts)))
    assert 0.5 < reference.discounts(1)[0] < reference.discounts(2)[0] < 1
    actual = collect_sorted(
        train_language_model(docs, folder, 20, 500).score(docs), "doc_id", "score"
    )
    assert [score for _, score in actual] == approx(
        [reference.row(text)[3] for text in texts]
    )


def test_argsort_keys_handles_short_id_overflow():
    codes = [1, 2, gram_keys.WORD_MASK - 1, 2**40, 2**62, -(2**50), -1]
    ngrams = np.random.default_rng(0).choice(codes, (500, 3))
    unsigned = ngrams.view(np.uint64)
    assert unsigned[gram_keys.argsort_keys(ngrams)].tolist() == sorted(
        unsigned.tolist()
    )


def test_hot_address_counts_are_pre_aggregated(spark):
    batches = [
        parcels.post(*np.array([[0, 0, n], [5, 9, 9], [1, n, 2]])) for n in range(1, 41)
    ]
    skewed_df = spark.createDataFrame(pa.Table.from_batches(batches))

    def sum_counts(address, payloads):
        payloads = list(payloads)
        sums = parcels.sum_by_key(payloads)[1].tolist()
        yield pa.record_batch(
            {"address": [address], "few": [len(payloads) <= 4], "sums": [sums]}
        )

    with parcels.evened_out(skewed_df, max_task_bytes=10) as balanced_df:
        actual = collect_sorted(
            parcels.deliver(
                balanced_df, sum_counts, "address long, few boolean, sums array<long>"
            )
        )
    assert actual == [(0, True, [40, 820]), *((n, True, [2]) for n in range(1, 41))]


def test_text_probabilities_sum_to_one(spark, folder):
    train_docs = documents(spark, list(enumerate(["", "a", "b", "a b", "a"] * 30)))
    texts, longest_texts = [""], [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unseen")
        ]
        texts += longest_texts
    scored = train_language_model(train_docs, folder).score(
        documents(spark, list(enumerate(texts)))
    )
    assert sum(10**score for score, in collect_sorted(scored, "score")) == approx(
        1, abs=0.02
    )


def test_training_and_scoring_handle_empty_input(spark, no_docs, folder):
    model = train_language_model(no_docs, folder)
    assert model.score(no_docs).collect() == []
    assert collect_sorted(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
