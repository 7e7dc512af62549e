"""Test that copied and paraphrased benchmark items are detected with near brute-force recall."""

from __future__ import annotations

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import collect_sorted
from zonalis.llm import decontamination, latent
from zonalis.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    flag_contaminated,
    has_common_ngram,
    weighted_overlap,
)

BENCHMARK_ITEMS = [generate_text(1000 + n, 18 + n % 40) for n in range(300)]


def benchmark(spark, rows, schema="item_id long, text string"):
    return spark.createDataFrame(list(rows), schema)


def hidden(seed: int, passage: str) -> str:
    return f"{generate_text(seed, 40 + seed % 50)} {passage} {generate_text(5000 + seed, 90)}"


def replace_random_words(item: str, rate: float, seed: int) -> str:
    rng = Random(seed)
    word_pairs = zip(item.split(), generate_text(9000 + seed, 100).split())
    return " ".join(new if rng.random() < rate else old for old, new in word_pairs)


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=8),
    st.lists(st.integers(1, 5), max_size=9),
)
def test_weighted_overlap_matches_max_weight_common_subsequence(item, region):
    @cache
    def max_weight(i, j):
        if i == len(item) or j == len(region):
            return 0
        match_weight = item[i] + max_weight(i + 1, j + 1) if item[i] == region[j] else 0
        return max(max_weight(i + 1, j), max_weight(i, j + 1), match_weight)

    actual = weighted_overlap(np.array(item), np.array(item, float), np.array(region))
    assert actual == approx(max_weight(0, 0) / sum(item), abs=1e-6)


@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(1, 6))
def test_has_common_ngram_matches_substring_search(item, region, n_words):
    expected = any(
        item[i : i + n_words] in region for i in range(len(item) - n_words + 1)
    )
    word_arrays = (np.array(list(text.encode())) for text in (item, region))
    assert has_common_ngram(*word_arrays, n_words) == expected


def test_randomised_svd_matches_exact_svd(spark):
    texts = [
        generate_text(seed % 12, 25) + " " + generate_text(seed, 5)
        for seed in range(200)
    ]
    weighted_df = documents(spark, list(enumerate(texts))).selectExpr(
        "text", "1d AS weight"
    )
    terms = latent.Passages.cut(pa.array(texts)).terms
    idf = latent.compute_idf(weighted_df)
    vocabulary = np.unique(terms)[:-1]
    counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    assert idf[vocabulary] == approx(
        np.log(202 / ((counts > 0).sum(axis=0) + 1)), rel=1e-5
    )

    norms = np.linalg.norm(idf[terms], axis=1, keepdims=True)
    singular_values = np.linalg.svd(counts * idf[vocabulary] / norms, compute_uv=False)[
        :10
    ]
    embeddings = (
        latent.fit_latent_space(weighted_df, vocabulary, idf, rank=10).embed(terms)
        / norms
    )
    assert np.linalg.norm(embeddings, axis=0) == approx(singular_values, rel=1e-3)


def test_search_recall_is_close_to_brute_force(spark):
    texts = [
        hidden(n, replace_random_words(BENCHMARK_ITEMS[n], n % 5 / 10, n))
        for n in range(150)
    ]
    texts += [generate_text(seed, 300) for seed in range(150, 300)]
    docs = documents(spark, list(enumerate(texts)))
    flags = flag_contaminated(
        docs,
        benchmark(spark, enumerate(BENCHMARK_ITEMS)),
        SearchConfig(block_bytes=50_000),
    )
    actual = set(collect_sorted(flags.filter("contaminated"), "doc_id", "item_id"))

    idf = latent.compute_idf(docs)
    expected = set()
    for i in range(150):
        item_hashes, doc_hashes = (
            latent.extract_normalized_words(pa.array([t[i]])).hashes
            for t in (BENCHMARK_ITEMS, texts)
        )
        if (
            weighted_overlap(
                item_hashes, idf[latent.hash_to_buckets(item_hashes)], doc_hashes
            )
            >= 0.5
        ):
            expected.add((i, i))
    assert len(expected) > 130 and len(actual & expected) >= 0.97 * len(expected)
    assert {(n, n) for n in range(0, 150, 5)} <= actual <= {(n, n) for n in range(150)}


def test_flags_short_quote_from_any_offset_in_long_item(spark):
    items = [generate_text(2000 + n, 120) for n in range(50)]

    def make_text_with_quote(doc_id: int, n_words: int) -> str:
        return hidden(
            doc_id, " ".join(items[doc_id % 50].split()[doc_id % 100 :][:n_words])
        )

    texts = [
        make_text_with_quote(doc_id, 13 if doc_id < 100 else 6) for doc_id in range(200)
    ]
    docs = documents(spark, list(enumerate(texts)))
    flags = flag_contaminated(docs, benchmark(spark, enumerate(items)))
    actual = set(collect_sorted(flags.filter("contaminated"), "doc_id", "item_id"))
    assert (
        actual <= {(doc_id, doc_id % 50) for doc_id in range(100)} and len(actual) >= 90
    )


def test_block_size_includes_answers_and_blocks_are_batched_per_pass(
    spark, monkeypatch
):
    original_search = decontamination._search
    block_sizes_per_pass = []

    def search_spy(docs, indexes):
        block_sizes_per_pass.append([len(index.item_ids) for index in indexes])
        return original_search(docs, indexes)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    rows = [
        (n, BENCHMARK_ITEMS[n], "x" * (1000 - len(BENCHMARK_ITEMS[n])))
        for n in range(9)
    ]
    items = benchmark(spark, rows, "item_id long, text string, answer string")
    docs = documents(spark, [(n, hidden(n, BENCHMARK_ITEMS[n])) for n in range(30)])
    flags = flag_contaminated(
        docs, items, SearchConfig(block_bytes=3000, blocks_per_pass=2)
    )
    assert collect_sorted(flags.filter("contaminated"), "doc_id", "item_id") == [
        (n, n) for n in range(9)
    ]
    assert block_sizes_per_pass == [[3, 3], [3]]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    item = " ".join(f"term{n}" for n in range(20))
    paraphrase = " ".join(
        word if n % 7 < 3 else "other" for n, word in enumerate(item.split())
    )
    texts = [
        hidden(1, f"{paraphrase} It is: Forty-Two!"),
        hidden(2, paraphrase),
        hidden(3, "forty two"),
    ]
    texts += [generate_text(seed, 3000) for seed in range(10)]
    items = benchmark(
        spark, [(7, item, "forty two")], "item_id int, text string, answer string"
    )
    flags = flag_contaminated(documents(spark, list(enumerate(texts))), items)
    assert collect_sorted(flags.filter("contaminated"), "doc_id", "item_id") == [(0, 7)]


def test_keeps_edge_case_rows_and_drops_obfuscated_copies(big_spark):
    reformatted = "“" + BENCHMARK_ITEMS[5].upper().replace(" ", ",\n") + "”"
    contaminated_rows = [
        (30, f"{generate_text(30, 50_000)} {BENCHMARK_ITEMS[5]}"),
        (None, reformatted),
        (8, reformatted),
        (8, reformatted),
    ]
    docs = documents(big_spark, make_edge_case_rows() + contaminated_rows)
    items = [
        (2, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (3, None),
        (4, ""),
        (None, "One"),
    ]
    clean_docs = drop_contaminated(docs, benchmark(big_spark, items))
    assert collect_sorted(clean_docs) == collect_sorted(
        documents(big_spark, make_edge_case_rows())
    )


def test_empty_inputs_flag_no_contamination(spark, no_docs):
    assert (
        flag_contaminated(
            no_docs, benchmark(spark, [(1, BENCHMARK_ITEMS[0])])
        ).collect()
        == []
    )
    flags = flag_contaminated(
        documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark(spark, [])
    )
    assert collect_sorted(flags) == [(1, False, None, 0)]


def test_fit_with_single_pass_bulk_rows_matches_exact_svd(spark):
    primary_texts = [
        generate_text(seed % 12, 25) + " " + generate_text(seed, 5)
        for seed in range(200)
    ]
    bulk_texts = [primary_texts[seed % 3] for seed in range(150)]
    primary_df, bulk_df = (
        documents(spark, list(enumerate(texts))).selectExpr("text", "1d AS weight")
        for texts in (primary_texts, bulk_texts)
    )
    terms = latent.Passages.cut(pa.array(primary_texts + bulk_texts)).terms
    vocabulary = np.unique(terms)[:-1]
    idf = latent.compute_idf(primary_df.union(bulk_df))
    counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    norms = np.linalg.norm(idf[terms], axis=1, keepdims=True)
    singular_values = np.linalg.svd(counts * idf[vocabulary] / norms, compute_uv=False)[
        :10
    ]
    space = latent.fit_latent_space(primary_df, vocabulary, idf, rank=10, bulk=bulk_df)
    assert np.linalg.norm(space.embed(terms) / norms, axis=0) == approx(
        singular_values, rel=1e-2
    )


def count_fitted_texts(spark, monkeypatch, operator) -> int:
    """Count how many of 2,500 distinct documents are used to fit the latent space."""
    original_gram_product = latent._gram_product
    fitted_texts = set()

    def gram_product_spy(df, space, idf):
        fitted_texts.update(text for text, in collect_sorted(df, "text"))
        return original_gram_product(df, space, idf)

    monkeypatch.setattr(latent, "_gram_product", gram_product_spy)
    texts = [f"{generate_text(n % 10, 8)} {n}" for n in range(2500)]
    operator(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, enumerate(BENCHMARK_ITEMS[:5])),
    )
    return len(fitted_texts.intersection(texts))


def test_flag_contaminated_fits_latent_space_on_all_documents(spark, monkeypatch):
    assert count_fitted_texts(spark, monkeypatch, flag_contaminated) == 2500


def test_drop_contaminated_fits_latent_space_on_all_documents(spark, monkeypatch):
    assert count_fitted_texts(spark, monkeypatch, drop_contaminated) == 2500
