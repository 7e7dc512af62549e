"""PII pattern spans match reference regexes, and the semi-CRF matches brute-force enumeration.

All names, addresses, numbers and secrets here are synthetic test data.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.texts import documents, make_edge_case_rows
from zonalis.llm import semi_crf
from zonalis.llm.pii import train_tagger
from zonalis.llm.pii_examples import (
    generate_synthetic_example,
    generate_synthetic_examples,
)
from zonalis.llm.pii_patterns import KINDS, Span, find_pattern_spans
from zonalis.llm.pii_segments import Tokens

LATTICE = [
    [(start, np.array([start, 4 + end])) for start in range(max(end - 2, 0), end + 1)]
    for end in range(4)
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def enumerate_labellings(start: int = 0):
    if start == 4:
        yield []
    for end in range(start + 1, min(start + 3, 4) + 1):
        for label in range(end > start + 1, 3):
            yield from (
                [(start, end, label), *rest] for rest in enumerate_labellings(end)
            )


def total_score(weights, segments) -> float:
    labels = [0, *(label for *_, label in segments), 0]
    transition_score = sum(weights[-3:][a, b] for a, b in zip(labels, labels[1:]))
    return transition_score + sum(
        weights[[a, 3 + b], label].sum() for a, b, label in segments if label
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_labelling(seed):
    weights = np.random.default_rng(seed).normal(size=(11, 3))
    best = max(
        enumerate_labellings(), key=lambda segments: total_score(weights, segments)
    )
    assert semi_crf.viterbi_decode(weights, LATTICE) == [
        segment for segment in best if segment[2]
    ]


def test_gradient_step_matches_finite_differences():
    def log_likelihood(weights):
        scores = [total_score(weights, segments) for segments in enumerate_labellings()]
        return total_score(
            weights, [(0, 1, 0), (1, 3, 2), (3, 4, 1)]
        ) - np.logaddexp.reduce(scores)

    weights = np.random.default_rng(0).normal(size=(11, 3))
    deltas = 1e-6 * np.eye(33).reshape(33, 11, 3)
    gradient = [
        (log_likelihood(weights + delta) - log_likelihood(weights)) / 1e-6
        for delta in deltas
    ]
    updated_weights = weights.copy()
    semi_crf.apply_gradient_step(
        updated_weights, LATTICE, [(1, 3, 2), (3, 4, 1)], rate=1.0
    )
    assert (updated_weights - weights).ravel() == approx(gradient, abs=1e-4)


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*"a_@.-1 ", "a@b.c", "1.2", "256", "00"])).map("".join)
)
def test_guarded_patterns_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_matches = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    expected = [("email", *m.span()) for m in emails]
    expected += [
        ("ip", *m.span()) for m in ip_matches if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in find_pattern_spans(text) if span.kind != "card"
    ] == expected


def test_match_that_fails_validation_is_not_retried():
    assert find_pattern_spans("😀 4111-1111 1111 1111, +1 (555) 010-9999.") == [
        ("card", 2, 21),
        ("phone", 23, 40),
    ]
    assert (
        find_pattern_spans("4111111111111112, 7 4111111111111111, +1 555, 300.1.2.3.4")
        == []
    )


def test_unseen_examples_are_tagged_with_exact_boundaries(tagger):
    examples = [
        generate_synthetic_example(number) for number in range(100_000, 100_500)
    ]
    expected = {
        (n, Span(**span))
        for n, example in enumerate(examples)
        for span in example["spans"]
    }
    actual = {
        (n, span)
        for n, example in enumerate(examples)
        for span in tagger.tag(example["text"])
    }
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("kind", "sentence"),
    [
        ("email", "Please write to «jo.bloggs [at] example [dot] org» before noon."),
        ("email", "My address is «kim at example dot com» these days."),
        ("phone", "The office answers on «(555) 010-4477» until five."),
        ("phone", "ring «555-010-4477», or come by"),
        ("name", "We asked Dr. «Imre Vantongeren» about the results."),
        ("address", "They moved to «221 Quarry Road» last spring."),
        ("birthdate", "She was born on «12 March 1984» in a village."),
        ("ssn", "Form lists «000-12-3456» as the number."),
        (
            "secret",
            'set token = "«0123456789abcdef0123456789abcdef01234567»" and retry',
        ),
        (
            None,
            "Version 2.0 came out on 2021-03-04 and sold 1,200,000 copies at $19.99.",
        ),
        (None, "Order 4111111111111112 left gate 12 at 10:45, see page 310."),
    ],
)
def test_handwritten_sentences(tagger, kind, sentence):
    expected = (
        [(kind, sentence.index("«"), sentence.index("»") - 1, False)] if kind else []
    )
    assert tagger.spans(re.sub("[«»]", "", sentence)) == expected


def test_detects_entities_without_nearby_digits_or_keywords(spark, tagger):
    filler = "and so it went on " * 20
    rows = [
        (1, "write to kim at example.de"),
        (2, f"7 {filler}\nMY NAME IS JOHN SMITH"),
    ]
    actual = tagger.find(documents(spark, rows)).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == {
        1: [("email", 9, 26, False)],
        2: [("name", 374, 384, False)],
    }


@pytest.mark.parametrize(
    ("text", "start", "end"),
    [("Kevin Okafor called", 0, 2), ("password: correcthorse", 2, 3)],
)
def test_any_word_can_be_a_candidate(text, start, end):
    assert start in dict(Tokens([text]).lattices()[0][end - 1])


def test_pruned_batch_decoding_matches_full_per_text_decoding(tagger):
    texts = [
        generate_synthetic_example(number)["text"] for number in range(200_000, 200_300)
    ]
    texts += ["", " ".join(texts)]
    for text, actual in zip(texts, tagger._tag_all(texts), strict=True):
        tokens = Tokens([text])
        best = semi_crf.viterbi_decode(tagger.weights, tokens.lattices()[0])
        assert actual == [
            (KINDS[n - 1], tokens.starts[a], tokens.ends[b - 1]) for a, b, n in best
        ]


def test_tags_edge_case_rows_without_truncation(spark, no_docs, tagger):
    long_text = "7" * 50_000 + " " + "é " * 50_000 + "a@b.example"
    actual = tagger.find(
        documents(spark, [*make_edge_case_rows(), (50, long_text)])
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) + 1
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in actual if row.spans}
    assert spans == {50: [("email", 150_001, 150_012, True)]}
    assert tagger.find(no_docs).collect() == []
