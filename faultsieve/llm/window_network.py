"""A feed-forward network that predicts the class of a masked token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from faultsieve.llm import neural

_NUM_SQUARINGS = 8
# Logits are computed pre-divided by this scale, so the Taylor series in ``_approximate_exp`` needs no coefficients.
_LOGIT_SCALE = 2**_NUM_SQUARINGS * math.sqrt(2)


@dataclass(frozen=True)
class WindowNetwork:
    """Context-window classifier. ``contexts`` arrays hold embedding indexes and have shape (examples, neighbours)."""

    weights: np.ndarray
    shapes: tuple[neural.Shape, ...]

    @classmethod
    def random(
        cls,
        inputs: int,
        neighbours: int,
        embedding: int,
        hidden: int,
        class_shares: np.ndarray,
        seed: int,
    ) -> WindowNetwork:
        """Create a randomly initialized network that predicts the class priors for every context."""
        input_dim = neighbours * embedding
        num_classes = len(class_shares)
        shapes = (
            (inputs, embedding),
            (hidden, input_dim),
            (hidden, 1),
            (num_classes, hidden),
            (num_classes, 1),
        )
        weights = neural.init_random_weights(
            shapes, (0.3, input_dim**-0.5, 0, 0, 0), np.random.default_rng(seed)
        )
        weights[-num_classes:] = np.log(class_shares)
        return cls(weights, shapes)

    def with_weights(self, weights: np.ndarray) -> WindowNetwork:
        return WindowNetwork(weights.astype(self.weights.dtype), self.shapes)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each example's target class."""
        *_, logits = self._forward(contexts)
        max_logits = logits.max(axis=0)
        target_logits = (
            logits.take(_target_flat_indexes(targets)) - max_logits
        ) * _LOGIT_SCALE
        return target_logits - np.log(_approximate_exp(logits, max_logits).sum(axis=0))

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood."""
        embeddings, w_hidden, _, w_output, _ = self._parts
        inputs, hidden, logits = self._forward(contexts)
        # Leave the softmax unnormalized: dividing the hidden activations by its denominator is equivalent and cheaper.
        errors = _approximate_exp(logits, logits.max(axis=0))
        exp_sums = errors.sum(axis=0)
        errors.ravel()[_target_flat_indexes(targets)] -= exp_sums
        scaled_hidden = hidden * (1 / exp_sums)
        d_output = errors @ scaled_hidden.T
        d_hidden = w_output.T @ errors
        d_hidden *= scaled_hidden[-1] - scaled_hidden[:-1] * hidden[:-1]

        # Scatter-add one embedding dimension at a time, so all dimensions can share one index array.
        d_embeddings = np.zeros_like(embeddings)
        embedding_ids = contexts.T.astype(np.intp, order="C").ravel()
        d_inputs = (
            w_hidden.reshape(len(w_hidden), -1, embeddings.shape[1]).T.reshape(
                -1, len(w_hidden)
            )
            @ d_hidden
        )
        for dim_grad, updates in zip(
            d_embeddings.T, d_inputs.reshape(embeddings.shape[1], -1), strict=True
        ):
            np.add.at(dim_grad, embedding_ids, updates)
        return neural.joined(
            [
                d_embeddings,
                d_hidden @ inputs,
                d_hidden.sum(axis=1),
                d_output[:, :-1],
                d_output[:, -1],
            ]
        )

    @cached_property
    def _parts(self) -> list[np.ndarray]:
        return neural.parts(self.weights, self.shapes)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, the hidden activations with a trailing bias row of ones, and logits / ``_LOGIT_SCALE``."""
        embeddings, w_hidden, hidden_bias, w_output, output_bias = self._parts
        inputs = embeddings.take(contexts, axis=0).reshape(
            len(contexts), w_hidden.shape[1]
        )
        hidden = np.ones((len(w_hidden) + 1, len(contexts)), inputs.dtype)
        activations = np.matmul(w_hidden, inputs.T, out=hidden[:-1])
        activations += hidden_bias
        np.tanh(activations, out=activations)
        return (
            inputs,
            hidden,
            np.concatenate([w_output, output_bias], axis=1) / _LOGIT_SCALE @ hidden,
        )


def _target_flat_indexes(targets: np.ndarray) -> np.ndarray:
    """Return the index of each example's target class in a flattened (classes, examples) array."""
    return targets * len(targets) + np.arange(len(targets))


def _approximate_exp(logits: np.ndarray, max_logits: np.ndarray) -> np.ndarray:
    """Compute ``exp((logits - max_logits) * _LOGIT_SCALE)`` in place, approximated to within 0.0001 for float32.

    The approximation is a short Taylor series for the 256th root, squared eight times. Multiplication uses SIMD
    instructions on every processor, whereas ``np.exp`` does not and takes twice as long on ARM.
    """
    if logits.dtype != np.float32:
        return np.exp((logits - max_logits) * _LOGIT_SCALE, out=logits)
    # The series 1 + t + t * t / 2 equals ((1 + t) / sqrt(2)) ** 2 + 1 / 2.
    logits -= max_logits - math.sqrt(0.5)
    # Clip from below to keep the results and their products out of the subnormal range, where arithmetic is slow.
    if logits.min(initial=1) < (lower_bound := math.sqrt(0.5) - 40 / _LOGIT_SCALE):
        np.maximum(logits, lower_bound, out=logits)
    np.square(logits, out=logits)
    logits += 0.5
    for _ in range(_NUM_SQUARINGS):
        np.square(logits, out=logits)
    return logits
