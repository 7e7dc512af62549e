"""Detect PII with regex patterns and a semi-Markov conditional random field (CRF).

Validated patterns match plain e-mails, IPs, cards and phone numbers. The tagger adds what they
miss: obfuscated addresses, local phone numbers, names, street addresses, birth dates, account
numbers and secrets. It scores whole candidate segments and predicts boundaries and kinds jointly.
Every candidate in a text is scored, and pruning before decoding depends only on its own score.

Null text is treated as empty and has no spans. Rows are tagged independently without a shuffle, so
duplicate rows and null ids need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.llm import semi_crf
from zonalis.llm.corpus import texts, sanitize_text
from zonalis.llm.pii_patterns import KINDS, Span, find_pattern_spans
from zonalis.llm.pii_segments import FEATURE_BITS, Tokens
from zonalis.llm.shared import LazyBroadcast
from zonalis.llm.training import train_with_parameter_mixing
from zonalis.llm.words import split_batches

MAX_EXAMPLES = 20_000
_SHARD_ROWS = 1_000
_PASSES_PER_EPOCH = 2
_TEXT_BYTES_PER_CHUNK = 1 << 19
_LABELS = (None, *KINDS)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "proven": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class Tagger:
    """A trained semi-Markov CRF tagger, with one column of weights per label."""

    weights: np.ndarray

    def tag(self, text: str) -> list[Span]:
        """Return the entities in the highest-scoring labelling of a text, from left to right."""
        return self._tag_all([text])[0]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return all pattern spans, flagged ``proven``, plus predicted spans that overlap none."""
        return _merge_pattern_spans(text, self.tag(text))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)`` for every row; each span is ``(kind, start, end, proven)``."""
        broadcast_tagger = LazyBroadcast(docs.sparkSession, lambda: self)

        def tag_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
                doc_texts = chunk["text"].to_pylist()
                doc_spans = list(
                    map(
                        _merge_pattern_spans,
                        doc_texts,
                        broadcast_tagger.value._tag_all(doc_texts),
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "spans": pa.array(doc_spans, _SPANS_TYPE),
                    }
                )

        span_type = "struct<kind: string, start: long, end: long, proven: boolean>"
        return texts(docs).mapInArrow(
            tag_partition, f"doc_id long, spans array<{span_type}>"
        )

    def _tag_all(self, doc_texts: Sequence[str]) -> list[list[Span]]:
        tokens = Tokens(doc_texts)
        candidates_by_doc = [[] for _ in doc_texts]
        for starts, length, features in tokens.segments():
            is_viable = semi_crf.viable_segment_mask(self.weights, features, length)
            for start, feature_ids in zip(
                starts[is_viable].tolist(), features.T[is_viable]
            ):
                candidates_by_doc[tokens.owners[start]].append(
                    (start, start + length, feature_ids)
                )
        return [
            [
                Span(
                    _LABELS[label], int(tokens.starts[start]), int(tokens.ends[end - 1])
                )
                for start, end, label in semi_crf.viterbi_decode_sparse(
                    self.weights, candidates
                )
            ]
            for candidates in candidates_by_doc
        ]


def train_tagger(
    examples: DataFrame,
    epochs: int = 3,
    learning_rate: float = 0.25,
    max_examples: int = MAX_EXAMPLES,
) -> Tagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans (kind, start, end)``.

    An example is skipped if any of its spans is not a candidate segment.
    """

    def train_shard(weights: np.ndarray, shard: pa.Table) -> None:
        labelled_lattices = list(_iter_labelled_lattices(shard))
        for lattice, entities in labelled_lattices * _PASSES_PER_EPOCH:
            semi_crf.apply_gradient_step(weights, lattice, entities, learning_rate)

    sanitized = examples.select(sanitize_text(), "spans")
    sampled = sanitized.orderBy(F.xxhash64("text", "spans")).limit(max_examples)
    initial_weights = np.zeros(
        ((1 << FEATURE_BITS) + len(_LABELS), len(_LABELS)), dtype=np.float32
    )
    return Tagger(
        train_with_parameter_mixing(
            sampled, initial_weights, train_shard, epochs, _SHARD_ROWS
        )
    )


def _merge_pattern_spans(
    text: str, predicted: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    is_covered = np.zeros(len(text), dtype=bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    non_overlapping = [
        span for span in predicted if not is_covered[span.start : span.end].any()
    ]
    merged = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(merged, key=lambda span: (KINDS.index(span[0]), span[1]))


def _iter_labelled_lattices(examples: pa.Table) -> Iterator[tuple[list, list]]:
    tokens = Tokens(examples["text"].to_pylist())
    for lattice, token_offset, spans in zip(
        tokens.lattices(), tokens.bounds, examples["spans"]
    ):
        doc_slice = slice(token_offset, token_offset + len(lattice))
        start_to_token = {
            start: i for i, start in enumerate(tokens.starts[doc_slice].tolist())
        }
        end_to_token = {
            end: i for i, end in enumerate(tokens.ends[doc_slice].tolist(), 1)
        }
        entities = [
            (
                start_to_token.get(span["start"]),
                end_to_token.get(span["end"]),
                _LABELS.index(span["kind"]),
            )
            for span in spans.as_py() or ()
        ]
        if all(end and start in dict(lattice[end - 1]) for start, end, _ in entities):
            yield lattice, entities
