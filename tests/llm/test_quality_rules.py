"""Quality metrics match reference counts, and rule order affects only the cost of the cascade."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.rows import collect_sorted
from zonalis.llm import quality_rules
from zonalis.llm.corpus import split_words
from zonalis.llm.quality_rules import RULES, Rule

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, keyed by the rule that should reject each. None passes all rules.
TEXT_BY_FAILED_RULE = {
    None: generate_text(1, 50),
    "too_short": generate_text(1, 49),
    "repetitive": "buy it now " * 30 + generate_text(2, 60),
    "symbols": generate_text(3, 60).replace(" ", "### "),
    "duplicate_lines": "\n".join(
        [generate_text(4, 90), "home", generate_text(5, 90), "home"] + ["more"] * 3
    ),
    "shouting": generate_text(6, 60).upper(),
    "abusive": f"Idiot, {generate_text(7, 60)} you clowns",
    "word_length": " ".join(
        generate_text(seed, 3).replace(" ", "") for seed in range(60)
    ),
}


def build_text_metrics():
    return quality_rules.build_metrics(F.col("text"), split_words(F.col("text")))


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_counts(spark):
    texts = [
        *TEXT_BY_FAILED_RULE.values(),
        "a a a",
        "a a a a",
        "a bc d ab c d",
        "x\n \nx\n \nx \nX",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, rows), report=COUNT_METRICS
    )
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert collect_sorted(evaluated_df, "doc_id", *COUNT_METRICS) == sort_rows(expected)


def test_each_rule_rejects_expected_text_regardless_of_order(spark):
    docs = documents(spark, list(enumerate(TEXT_BY_FAILED_RULE.values())))
    for cascade in (RULES, RULES[::-1]):
        rule = quality_rules.first_failed_rule(cascade, build_text_metrics()).alias(
            "rule"
        )
        assert collect_sorted(docs.select("doc_id", rule)) == list(
            enumerate(TEXT_BY_FAILED_RULE)
        )


def test_cascade_short_circuits_on_first_failed_rule(spark):
    raising_rule = Rule(
        "trap", lambda m: F.raise_error(m["n_words"].cast("string")).isNull()
    )
    failed_rule = quality_rules.first_failed_rule(
        [quality_rules.TOO_SHORT, raising_rule], build_text_metrics()
    )
    assert (
        documents(spark, [(1, "short")]).select(failed_rule).first()[0] == "too_short"
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = [([True, True, False, False], 50), ([False, False, True, False], 10)]
    assert quality_rules.order_by_rejections_per_cost(
        outcomes, [2.0, 1.0, 1.0, 0.5]
    ) == [1, 2, 3, 0]
    assert quality_rules.order_by_rejections_per_cost(
        outcomes, [20.0, 10.0, 1.0, 0.5]
    ) == [2, 1, 3, 0]


def test_cascade_starts_with_rule_that_rejects_sampled_documents(spark):
    docs = documents(spark, [(n, generate_text(n, 60).upper()) for n in range(20)])
    assert quality_rules.plan_cascade(docs)[0].name == "shouting"


def test_filtering_preserves_schema_without_shuffle_or_python_udf(odd_docs):
    filtered_df = quality_rules.drop_rejected(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert [doc_id for doc_id, in collect_sorted(filtered_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        6,
        8,
        8,
        8,
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "EvalPython", "Arrow"))


def test_empty_input_produces_no_verdicts(no_docs):
    assert quality_rules.evaluate_rules(no_docs).collect() == []
