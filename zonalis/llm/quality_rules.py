"""Rejecting junk by a short-circuit cascade of rules, in built-in functions only.

Each rule is timed and tried on a sample. The rules then run as one ``CASE``, ordered by the
documents that they newly reject per second, so a document pays only until its first failure. The
order changes the cost and the rule that gets the blame, never the verdict.

A null text is an empty one and is too short. Every row is judged alone, so repeated rows and null
ids need no special case.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import ASCII_WHITESPACE, texts, sanitize_text, split_words
from zonalis.scale.scratch import materialize

SAMPLE_ROWS = 1_000
# A rule counts as taking this long at least; shorter times drown in the cost of starting a job.
CLOCK_NOISE_SECONDS = 0.005

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool garbage idiot imbecile jerk "
    "loser moron pathetic scum scumbag stupid trash worthless"
).split()

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named condition on the :func:`measures` of a text, true if the text is to go."""

    name: str
    fails: Callable[[Metrics], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"])


def _exceeds_ratio(
    count: str, share: float, total: str, least: int = 1
) -> Callable[[Metrics], Column]:
    """``count`` reaches ``least`` and exceeds a share of ``total``, which is computed only then."""
    return lambda m: _bind_once(
        m[count], lambda n: (n >= least) & (n > share * m[total])
    )


def _has_abnormal_word_length(m: Metrics) -> Column:
    return _bind_once(
        F.try_divide(m["word_chars"], m["n_words"]), lambda mean: ~mean.between(2, 12)
    )


RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", _exceeds_ratio("n_symbols", 0.1, "n_words")),
    Rule("duplicate_lines", _exceeds_ratio("n_dup_lines", 0.3, "n_lines", least=3)),
    Rule("shouting", _exceeds_ratio("n_capitals", 0.4, "word_chars", least=20)),
    Rule("abusive", _exceeds_ratio("n_insults", 0.002, "n_words", least=2)),
    Rule("word_length", _has_abnormal_word_length),
)


def build_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Counts over a text and its words. None costs anything until a rule reaches it."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)) != ""
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_insults": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(rf"\s(?i:{'|'.join(INSULTS)})s?\b")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": _bind_once(
            lines, lambda each: F.size(each) - F.size(F.array_distinct(each))
        ),
        "n_repeat_words": _bind_once(words, _count_repeated_trigram_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``(doc_id, *report, rejected_by)`` for every row; ``rejected_by`` is null if it stays.

    The measures named in ``report`` are computed for all rows, and the rules get them for free.
    """
    rows, known = _with_metrics(texts(docs), report)
    cascade = plan_cascade(docs, rules, report, sample_rows)
    return rows.select(
        "doc_id", *report, first_failed_rule(cascade, known).alias("rejected_by")
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that pass every rule, with all their columns. Nothing is shuffled."""
    cascade = plan_cascade(docs, rules, sample_rows=sample_rows)
    text = sanitize_text()
    verdict = _bind_once(
        split_words(text),
        lambda words: first_failed_rule(cascade, build_metrics(text, words)),
    )
    return docs.filter(verdict.isNull())


def first_failed_rule(cascade: Sequence[Rule], known: Metrics) -> Column:
    """The name of the first rule that fails; later rules are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in cascade:
        verdict = verdict.when(rule.fails(known), rule.name)
    return verdict


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules by their cost and their rejections on about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    # The sample is timed in a single task, so that the clock measures work and not parallelism.
    sample, known = _with_metrics(
        texts(docs).sample(share, seed=0).repartition(1), report
    )
    sample = materialize(sample)
    verdicts = [F.coalesce(rule.fails(known), F.lit(False)) for rule in rules]
    outcomes = sample.groupBy(F.array(*verdicts).alias("failed")).count().collect()
    reading = _time_expression(sample, F.lit(False))
    costs = [
        max(_time_expression(sample, verdict) - reading, CLOCK_NOISE_SECONDS)
        for verdict in verdicts
    ]
    return [rules[index] for index in order_by_rejections_per_cost(outcomes, costs)]


def order_by_rejections_per_cost(
    outcomes: Sequence[tuple[Sequence[bool], int]], costs: Sequence[float]
) -> list[int]:
    """Repeatedly pick the rule that rejects most survivors per cost; ties go to the cheaper.

    ``outcomes`` counts the sampled rows for each combination of failed rules.
    """
    order: list[int] = []
    waiting = sorted(range(len(costs)), key=costs.__getitem__)
    while waiting:
        rejections = [
            sum(n for failed, n in outcomes if failed[rule]) for rule in waiting
        ]
        yields = [n / costs[rule] for n, rule in zip(rejections, waiting)]
        order.append(waiting.pop(yields.index(max(yields))))
        outcomes = [(failed, n) for failed, n in outcomes if not failed[order[-1]]]
    return order


def _with_metrics(rows: DataFrame, names: Sequence[str]) -> tuple[DataFrame, Metrics]:
    """Add the words and some measures as columns; the returned measures make use of those."""
    split = rows.withColumn("words", split_words(F.col("text")))
    lazy = build_metrics(F.col("text"), F.col("words"))
    added = split.select("*", *(lazy[name].alias(name) for name in names))
    return added, lazy | {name: F.col(name) for name in names}


def _time_expression(sample: DataFrame, column: Column) -> float:
    writer = (
        sample.select("*", column.alias("verdict")).write.format("noop").mode("append")
    )
    start = time.perf_counter()
    writer.save()
    return time.perf_counter() - start


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable, so that many uses evaluate it only once."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _count_repeated_trigram_words(words: Column) -> Column:
    """Sort the three-word windows by hash, and count the words of those with an equal neighbour."""

    def window(at: Column) -> Column:
        key = F.xxhash64(words[at], words[at + 1], words[at + 2])
        return F.struct(key.alias("key"), at.alias("at"))

    def covered(ordered: Column) -> Column:
        def has_twin(this: Column, rank: Column) -> Column:
            before, after = (F.get(ordered, rank + step)["key"] for step in (-1, 1))
            return (this["key"] == before) | (this["key"] == after)

        starts = F.filter(ordered, has_twin)["at"]
        places = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
        return F.size(F.array_distinct(places))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(
        F.size(words) > 3, _bind_once(F.sort_array(windows), covered)
    ).otherwise(0)
