"""The quality classifier follows the published FTRL update rule and generalizes to unseen text."""

from __future__ import annotations

from math import copysign, exp, sqrt

import numpy as np
import pyarrow as pa
from pytest import approx

from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.rows import collect_sorted
from zonalis.llm import quality_classifier
from zonalis.llm.quality_classifier import Ftrl, HashedNgrams, train_quality_model


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_ftrl_updates_match_scalar_reference():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i):
        thresholded = z[i] - copysign(0.4, z[i]) if abs(z[i]) > 0.4 else 0
        return -thresholded / ((1.0 + sqrt(n[i])) / 0.3 + 0.2)

    for _ in range(50):
        buckets, values, y = rng.permutation(6)[:3], rng.random(3), rng.integers(2)
        learner.update(state, buckets, values, y)
        p = 1 / (1 + exp(-sum(weight(i) * x for i, x in zip(buckets, values))))
        for i, x in zip(buckets, values):
            g = (p - y) * x
            z[i] += g - (sqrt(n[i] + g * g) - sqrt(n[i])) / 0.3 * weight(i)
            n[i] += g * g
    assert learner.weights(state) == approx([weight(i) for i in range(6)])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "b", "", "b a a"]
    rows, buckets, values = HashedNgrams(order=3).of(pa.array(texts))
    for row, text in enumerate(texts):
        _, expected_buckets, expected_values = HashedNgrams(order=3).of(
            pa.array([text])
        )
        assert (buckets[rows == row] == expected_buckets).all()
        assert (values[rows == row] == expected_values).all()


def test_learns_word_order_across_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_SHARD_ROWS", 100)
    phrases = ["bad not good", "good not bad"]
    docs = documents(
        spark, [(n, f"{generate_text(n, 8)} {phrases[n % 2]}") for n in range(400)]
    )
    train_labels = labels(spark, [(n, n % 2) for n in range(300)])
    model = train_quality_model(docs, train_labels)
    held_out_scores = collect_sorted(model.score(docs.filter("doc_id >= 300")))
    assert [round(score) for _, score in held_out_scores] == [0, 1] * 50
    assert (
        train_quality_model(docs.repartition(5), train_labels).weights == model.weights
    ).all()


def test_edge_case_rows_and_labels_produce_valid_probabilities(odd_docs):
    label_rows = [
        (1, 0),
        (2, 0),
        (6, 1),
        (8, 1),
        (8, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
        (99, 0),
    ]
    model = train_quality_model(odd_docs, labels(odd_docs.sparkSession, label_rows))
    scores = collect_sorted(model.score(odd_docs))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[1] == score_by_id[2] == score_by_id[3] < 0.5 < score_by_id[6]


def test_empty_training_set_gives_score_of_one_half(spark, no_docs):
    model = train_quality_model(no_docs, labels(spark, []))
    assert model.score(no_docs).collect() == []
    assert collect_sorted(model.score(documents(spark, [(1, "any text")]))) == [
        (1, 0.5)
    ]
