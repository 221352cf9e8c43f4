"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays. An item's emission score for label 1 is linear in its own features and in
those of the previous and next items. Each pair of adjacent labels has its own transition score.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from faultsieve.llm.batches import runs, lengths_to_offsets

_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-6
# Items per segment. Affects the number of steps needed for a long sequence, but not its marginals.
_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` holds the four transition scores, then the previous, current and next item's feature weights."""

    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[:4].reshape(2, 2)

    def evidence(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each item's emission score for label 1. The score for label 0 is fixed at 0."""
        prev_scores, emissions, next_scores = (
            self.weights[4:].reshape(3, -1) @ features.T
        )
        non_initial = _non_initial_indexes(lengths)
        emissions[non_initial] += prev_scores[non_initial - 1]
        emissions[non_initial - 1] += next_scores[non_initial]
        return emissions

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each item's marginal probability of label 1, given its entire sequence."""
        emissions = self.evidence(features, lengths)
        return _sigmoid(emissions + sum(self._messages(emissions, lengths)))

    def loss_and_gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient. The loss sums over labels, each given its predecessor."""
        emissions = self.evidence(features, lengths)
        non_initial = _non_initial_indexes(lengths)
        forward, backward = self._messages(emissions, lengths)
        probs = _sigmoid(emissions + forward + backward)
        transition_log_odds = self.transitions[:, 1] - self.transitions[:, 0]
        log_odds = emissions + backward
        conditional_probs = _sigmoid(
            log_odds[non_initial] + transition_log_odds[:, None]
        )
        log_odds[non_initial] += transition_log_odds[labels[non_initial - 1]]

        prev_probs = np.stack([1 - probs[non_initial - 1], probs[non_initial - 1]])
        expected_counts = np.stack(
            [
                (prev_probs * (1 - conditional_probs)).sum(axis=1),
                (prev_probs * conditional_probs).sum(axis=1),
            ],
            axis=1,
        ).ravel()
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        residuals = np.zeros((3, len(labels)))
        residuals[1] = probs - labels
        residuals[0, non_initial - 1], residuals[2, non_initial] = (
            residuals[1, non_initial],
            residuals[1, non_initial - 1],
        )
        loss = np.logaddexp(0, np.where(labels == 1, -log_odds, log_odds)).sum()
        return loss, np.concatenate(
            [expected_counts - observed_counts, (residuals @ features).ravel()]
        )

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the forward, then backward messages: each label's log odds from the preceding or following items."""
        yield _forward(emissions, lengths, self.transitions[:, :, None])
        yield _forward(emissions[::-1], lengths[::-1], self.transitions.T[:, :, None])[
            ::-1
        ]


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    steps: int,
) -> ChainCrf:
    """Fit by maximum likelihood with the L2 term ``penalty * ||weights||^2 / 2``. Sequences must be non-empty."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = ChainCrf(weights).loss_and_gradient(features, lengths, labels)
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    return ChainCrf(
        _minimise_lbfgs(objective, np.zeros(4 + 3 * features.shape[1]), steps)
    )


def _forward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward messages: the log odds of each item's label from the preceding items.

    Sequences are split into segments that are processed together in vectorized steps. A segment's first message is
    computed directly from the first item of the previous segment, so a very long sequence takes one step per segment
    rather than one per item.
    """
    messages = np.zeros(len(emissions))
    segment_counts = -(-lengths // _SEGMENT_LENGTH)
    offsets = (
        np.arange(segment_counts.sum())
        - np.repeat(lengths_to_offsets(segment_counts), segment_counts)
    ) * _SEGMENT_LENGTH
    starts = np.repeat(lengths_to_offsets(lengths), segment_counts) + offsets
    sizes = np.minimum(np.repeat(lengths, segment_counts) - offsets, _SEGMENT_LENGTH)

    if len(non_final_segments := np.flatnonzero(offsets) - 1):
        non_final_segments = non_final_segments[
            np.argsort(offsets[non_final_segments], kind="stable")
        ]
        source_starts = starts[non_final_segments]
        segment_transitions = transitions
        for step in range(1, _SEGMENT_LENGTH):
            segment_transitions = np.logaddexp(
                segment_transitions[:, :1] + transitions[0],
                segment_transitions[:, 1:]
                + transitions[1]
                + emissions[source_starts + step],
            )
        for start, stop in runs(offsets[non_final_segments]):
            idx = source_starts[start:stop]
            messages[idx + _SEGMENT_LENGTH] = _propagate_log_odds(
                messages[idx] + emissions[idx], segment_transitions[:, :, start:stop]
            )

    longest_first = np.argsort(-sizes, kind="stable")
    idx = starts[longest_first]
    for num_active in np.searchsorted(
        -sizes[longest_first], -np.arange(1, sizes.max(initial=0))
    ):
        idx = idx[:num_active] + 1
        messages[idx] = _propagate_log_odds(
            messages[idx - 1] + emissions[idx - 1], transitions
        )
    return messages


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Propagate log odds to later items using the label-to-label scores in ``transitions``."""
    score_0, score_1 = np.logaddexp(transitions[0], transitions[1] + log_odds)
    return score_1 - score_0


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a strongly convex objective using L-BFGS with a backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            direction = (
                direction * np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
            )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        if not history:
            direction = direction / max(np.linalg.norm(gradient), 1.0)

        while -gradient @ direction > _TOLERANCE * value:
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        else:
            return x
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def _non_initial_indexes(lengths: np.ndarray) -> np.ndarray:
    """Return the indexes of all items except the first of each sequence."""
    return np.delete(np.arange(lengths.sum()), lengths_to_offsets(lengths))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
