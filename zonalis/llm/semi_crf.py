"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

A labelling splits a token sequence into segments. Label 0 (outside) covers a single token and has
an emission score of zero. Any other label covers a candidate segment and is scored by summing its
segment-level feature weights. The last rows of the weight matrix hold the label transition scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np

OUTSIDE_LABEL = 0
# Prevents floating-point error in summed weights from pruning a viable segment.
_ROUNDING_TOLERANCE = 1e-3

# Segments ending at a given token, each as (start token, feature indices into the weight matrix).
Candidates = Sequence[tuple[int, np.ndarray]]
# (start token, exclusive end token, label)
Segment = tuple[int, int, int]
# (start token, exclusive end token, feature indices into the weight matrix)
Candidate = tuple[int, int, np.ndarray]


def viterbi_decode(weights: np.ndarray, lattice: Iterable[Candidates]) -> list[Segment]:
    """Return the entities in the highest-scoring labelling.

    ``lattice`` holds the candidates ending at each token, in token order.
    """
    n_labels = weights.shape[1]
    transitions = weights[-n_labels:]
    entry_scores = [transitions[OUTSIDE_LABEL]]
    backpointers = [np.zeros(n_labels, int)]
    starts = []
    for token, candidates in enumerate(lattice):
        best_score = np.full(n_labels, -np.inf)
        best_start = np.full(n_labels, token)
        for start, features in candidates:
            score = entry_scores[start] + weights[features].sum(axis=0)
            best_start[score > best_score] = start
            best_score = np.maximum(best_score, score)
        best_score[OUTSIDE_LABEL], best_start[OUTSIDE_LABEL] = (
            entry_scores[token][OUTSIDE_LABEL],
            token,
        )
        next_scores = best_score[:, None] + transitions
        entry_scores.append(next_scores.max(axis=0))
        backpointers.append(next_scores.argmax(axis=0))
        starts.append(best_start)

    entities = []
    end = len(starts)
    label = backpointers[-1][OUTSIDE_LABEL]
    while end:
        start = int(starts[end - 1][label])
        if label != OUTSIDE_LABEL:
            entities.append((start, end, int(label)))
        end, label = start, backpointers[start][label]
    return entities[::-1]


def viable_segment_mask(
    weights: np.ndarray, features: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of the ``length``-token segments that could be in an optimal labelling.

    ``features`` has one column of feature indices per segment. A segment is pruned if labelling its
    tokens as outside would score higher, regardless of its label and the neighbouring labels.
    """
    transitions = weights[-weights.shape[1] :]
    max_entry_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
    max_exit_gain = (transitions - transitions[OUTSIDE_LABEL]).max(axis=1)
    thresholds = (
        (length - 1) * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        - max_entry_gain
        - max_exit_gain
        - _ROUNDING_TOLERANCE
    )
    thresholds[OUTSIDE_LABEL] = np.inf
    scores = np.zeros((features.shape[1], len(transitions)), weights.dtype)
    for feature_ids in features:
        scores += weights.take(feature_ids, axis=0)
    return np.unique(np.flatnonzero(scores >= thresholds) // len(transitions))


def viterbi_decode_sparse(
    weights: np.ndarray, candidates: Iterable[Candidate]
) -> Iterator[Segment]:
    """Run :func:`viterbi_decode` on candidates that cover only a small fraction of the tokens.

    Uncovered tokens are always labelled outside, so the runs between them decode independently.
    """
    for offset, lattice in _stretches(candidates):
        for start, end, label in viterbi_decode(weights, lattice):
            yield offset + start, offset + end, label


def apply_gradient_step(
    weights: np.ndarray,
    lattice: Sequence[Candidates],
    entities: Sequence[Segment],
    rate: float,
) -> None:
    """Take one gradient ascent step on the conditional log-likelihood of ``entities``.

    Updates ``weights`` in place. Every entity must be a candidate in ``lattice``.
    """
    n_labels = weights.shape[1]
    n_tokens = len(lattice)
    transitions = weights[-n_labels:]
    arcs = _score_arcs(weights, lattice)

    # Forward (alpha) and backward (beta) log scores for labels ending or starting at each boundary.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, n_tokens + 1, n_labels), -np.inf
    )
    alpha_end[0, OUTSIDE_LABEL] = beta_start[n_tokens, OUTSIDE_LABEL] = 0
    for end in range(n_tokens + 1):
        for start, _, score in arcs[end]:
            alpha_end[end] = np.logaddexp(alpha_end[end], alpha_start[start] + score)
        alpha_start[end] = np.logaddexp.reduce(
            alpha_end[end, :, None] + transitions, axis=0
        )
    for end in range(n_tokens, -1, -1):
        beta_end[end] = np.logaddexp.reduce(transitions + beta_start[end], axis=1)
        for start, _, score in arcs[end]:
            beta_start[start] = np.logaddexp(beta_start[start], score + beta_end[end])

    log_z = alpha_start[n_tokens, OUTSIDE_LABEL]
    transitions -= rate * np.exp(
        alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
    ).sum(axis=0)
    for end in range(n_tokens + 1):
        for start, features, score in arcs[end][1:]:
            weights[features] -= rate * np.exp(
                alpha_start[start] + score + beta_end[end] - log_z
            )

    by_start = {start: (end, kind) for start, end, kind in entities}
    token = 0
    label = OUTSIDE_LABEL
    while token <= n_tokens:
        end, next_label = by_start.get(token, (token + 1, OUTSIDE_LABEL))
        transitions[label, next_label] += rate
        if next_label != OUTSIDE_LABEL:
            weights[dict(lattice[end - 1])[token], next_label] += rate
        token, label = end, next_label


def _stretches(
    candidates: Iterable[Candidate],
) -> Iterator[tuple[int, list[Candidates]]]:
    """Yield ``(token offset, lattice)`` for each contiguous run of tokens covered by candidates."""
    offset, lattice = 0, []
    for start, end, features in sorted(candidates, key=itemgetter(0)):
        if start > offset + len(lattice):
            yield offset, lattice
            offset, lattice = start, []
        lattice += [[] for _ in range(end - offset - len(lattice))]
        lattice[end - offset - 1].insert(0, (start - offset, features))
    yield offset, lattice


def _score_arcs(
    weights: np.ndarray, lattice: Sequence[Candidates]
) -> list[list[tuple]]:
    """Return the scored arcs ending at each boundary: the outside arc, then the candidates."""
    is_outside = np.arange(weights.shape[1]) == OUTSIDE_LABEL
    outside_mask = np.where(is_outside, 0, -np.inf)
    entity_mask = np.where(is_outside, -np.inf, 0)
    arcs: list[list[tuple]] = [[]]
    for token, candidates in enumerate(lattice):
        entity_arcs = [
            (start, features, weights[features].sum(axis=0) + entity_mask)
            for start, features in candidates
        ]
        arcs.append([(token, None, outside_mask), *entity_arcs])
    return arcs
