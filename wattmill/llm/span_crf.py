"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling of a sequence is a set of non-overlapping labelled segments; all other positions are *outside*. Its
score is the sum of each segment's feature weights for its label and the transition weights between adjacent
labels. The outside-to-outside transition scores zero, so the dynamic programs only need to visit segment
boundaries, regardless of the distance between them.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, count
from typing import NamedTuple

import numpy as np

from wattmill.llm.batches import segment_offsets, find_runs

OUTSIDE = 0


class Segment(NamedTuple):
    """A candidate span from ``start`` to ``end`` (exclusive), with one or more span-level features."""

    start: int
    end: int
    features: Sequence[str]


@dataclass(frozen=True)
class SpanModel:
    """A fitted model: a feature-by-label weight matrix and a transition matrix with `OUTSIDE` as state 0."""

    labels: tuple[str, ...]
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Sequence[Segment]) -> np.ndarray:
        """Return each segment's score for each label. Features not seen in training are ignored."""
        indices = np.array(
            [
                self.features.get(name, -1)
                for segment in segments
                for name in segment.features
            ]
        )
        offsets = segment_offsets([len(segment.features) for segment in segments])[:-1]
        return np.add.reduceat(self.weights[indices] * (indices >= 0)[:, None], offsets)

    def best_labelling(self, segments: Iterable[Segment]) -> list[tuple[int, int, str]]:
        """Return the highest-scoring labelling as (start, end, label) tuples, using Viterbi decoding."""
        entry_scores = {None: self.transitions[OUTSIDE]}
        prev_states = {}
        best_starts = {}
        boundary = None
        for next_boundary, scores_by_start in sorted(
            self._contenders(segments).items()
        ):
            path_scores = np.full(
                (1 + len(scores_by_start), len(self.transitions)), -np.inf
            )
            path_scores[0, OUTSIDE] = entry_scores[boundary][OUTSIDE]
            for row, (start, scores) in enumerate(scores_by_start.items(), 1):
                path_scores[row, 1:] = entry_scores[start][1:] + scores
            starts, boundary = [boundary, *scores_by_start], next_boundary
            best_starts[boundary] = [starts[row] for row in path_scores.argmax(axis=0)]
            next_scores = path_scores.max(axis=0)[:, None] + self.transitions
            entry_scores[boundary], prev_states[boundary] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        spans, state = [], OUTSIDE
        while boundary is not None:
            state = prev_states[boundary][state]
            if state != OUTSIDE:
                spans.append(
                    (best_starts[boundary][state], boundary, self.labels[state - 1])
                )
            boundary = best_starts[boundary][state]
        return spans[::-1]

    def _contenders(
        self, segments: Iterable[Segment]
    ) -> dict[int, dict[int, np.ndarray]]:
        """Return scores keyed by end and start, pruning segments that cannot beat `OUTSIDE` under any transitions."""
        by_end = defaultdict(dict)
        for batch in batched(segments, 1_024):
            scores = self.scores(batch)
            for i in np.flatnonzero(
                scores.max(axis=1) + 2 * np.ptp(self.transitions) > 0
            ):
                by_end[batch[i].end][batch[i].start] = scores[i].copy()
                by_end.setdefault(batch[i].start, {})
        return by_end


def train(
    examples: Sequence[tuple[Sequence[Segment], Mapping[tuple[int, int], str]]],
    epochs: int = 40,
    l2_penalty: float = 0.2,
    learning_rate: float = 0.5,
) -> SpanModel:
    """Fit a model by maximising the L2-penalised conditional likelihood with AdaGrad.

    Args:
        examples: For each sequence, its candidate segments and the gold labels keyed by (start, end). Gold segments
            must not overlap; those that are not among the candidates are ignored.
    """
    lattice = _Lattice(examples)
    n_states = len(lattice.labels) + 1
    params = np.zeros((len(lattice.features), n_states - 1)), np.zeros(
        (n_states, n_states)
    )
    grad_sq_sums = [np.full_like(param, 1e-8) for param in params]
    observed = lattice.observed_counts()
    for _ in range(epochs):
        expected = lattice.expected_counts(*params)
        for param, grad_sq_sum, n_observed, n_expected in zip(
            params, grad_sq_sums, observed, expected, strict=True
        ):
            gradient = np.clip(n_observed - n_expected - l2_penalty * param, -3, 3)
            grad_sq_sum += gradient**2
            param += learning_rate * gradient / np.sqrt(grad_sq_sum)
        params[1][OUTSIDE, OUTSIDE] = 0
    return SpanModel(lattice.labels, lattice.features, *params)


class _Lattice:
    """The candidate segments of all examples, stored as arrays to vectorise forward-backward across examples."""

    def __init__(
        self,
        examples: Sequence[tuple[Sequence[Segment], Mapping[tuple[int, int], str]]],
    ) -> None:
        self.labels = tuple(
            sorted({label for _, gold in examples for label in gold.values()})
        )
        feature_ids = defaultdict(count().__next__)
        rows = []
        feature_rows = []
        for sequence, (segments, gold) in enumerate(examples):
            steps = {
                pos: i
                for i, pos in enumerate(
                    sorted({pos for segment in segments for pos in segment[:2]})
                )
            }
            for start, end, features in segments:
                state = (
                    self.labels.index(gold[start, end]) + 1
                    if (start, end) in gold
                    else OUTSIDE
                )
                rows.append((sequence, steps[start], steps[end], state, len(features)))
                feature_rows += map(feature_ids.__getitem__, features)
        if not rows or not self.labels:
            raise ValueError("training needs candidates and labels")
        self.features = dict(feature_ids)
        self.feature_rows = np.array(feature_rows)
        self.sequence, self.start, self.end, self.state, self.n_features = np.array(
            rows
        ).T
        self.shape = (self.end.max() + 2, len(examples), len(self.labels) + 1)
        self.starting_at, self.ending_at = self._by_stop(self.start), self._by_stop(
            self.end
        )

    def observed_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count the occurrences of each feature and transition in the gold labellings."""
        before, after = np.zeros((2, *self.shape[:2]), int)
        gold = self.state != OUTSIDE
        before[self.end[gold], self.sequence[gold]] = after[
            self.start[gold], self.sequence[gold]
        ] = self.state[gold]
        transitions = np.zeros((self.shape[2],) * 2)
        np.add.at(transitions, (before, after), 1)
        return self._feature_counts(np.eye(self.shape[2])[self.state, 1:]), transitions

    def expected_counts(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the expected feature and transition counts over all labellings, using forward-backward."""
        offsets = segment_offsets(self.n_features)[:-1]
        scores = np.stack(
            [
                np.add.reduceat(column[self.feature_rows], offsets)
                for column in weights.T
            ],
            axis=1,
        )
        potentials = np.exp(transitions)
        # Forward (alpha) and backward (beta) log weights for a state ending or starting at each boundary.
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, *self.shape), -np.inf
        )
        alpha_end[0, :, OUTSIDE] = beta_start[-1, :, OUTSIDE] = 0
        for step in range(self.shape[0]):
            if step:
                alpha_end[step, :, OUTSIDE] = alpha_start[step - 1, :, OUTSIDE]
                ids = self.ending_at[step]
                self._gather(
                    alpha_end[step],
                    ids,
                    alpha_start[self.start[ids], self.sequence[ids], 1:] + scores[ids],
                )
            alpha_start[step] = _log_matmul(alpha_end[step], potentials)
        for step in reversed(range(self.shape[0])):
            if step < self.shape[0] - 1:
                beta_start[step, :, OUTSIDE] = beta_end[step + 1, :, OUTSIDE]
                ids = self.starting_at[step]
                self._gather(
                    beta_start[step],
                    ids,
                    beta_end[self.end[ids], self.sequence[ids], 1:] + scores[ids],
                )
            beta_end[step] = _log_matmul(beta_start[step], potentials.T)

        log_z = alpha_start[-1, :, OUTSIDE, None]
        context = (
            alpha_start[self.start, self.sequence, 1:]
            + beta_end[self.end, self.sequence, 1:]
            - log_z[self.sequence]
        )
        shift = alpha_end.max(axis=2, keepdims=True)
        pairwise = np.tensordot(
            np.exp(alpha_end - shift),
            np.exp(beta_start + shift - log_z),
            axes=([0, 1], [0, 1]),
        )
        return self._feature_counts(np.exp(scores + context)), pairwise * potentials

    def _by_stop(self, steps: np.ndarray) -> list[np.ndarray]:
        return [np.flatnonzero(steps == step) for step in range(self.shape[0])]

    def _gather(
        self, target: np.ndarray, segment_ids: np.ndarray, log_weights: np.ndarray
    ) -> None:
        starts, lengths = find_runs(self.sequence[segment_ids])
        shift = np.maximum.reduceat(log_weights, starts)
        sums = np.add.reduceat(
            np.exp(log_weights - np.repeat(shift, lengths, axis=0)), starts
        )
        target[self.sequence[segment_ids[starts]], 1:] = shift + np.log(sums)

    def _feature_counts(self, marginals: np.ndarray) -> np.ndarray:
        columns = [
            np.bincount(self.feature_rows, np.repeat(column, self.n_features))
            for column in marginals.T
        ]
        return np.stack(columns, axis=1)


def _log_matmul(log_weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    shift = log_weights.max(axis=1, keepdims=True)
    return shift + np.log(np.exp(log_weights - shift) @ matrix)
