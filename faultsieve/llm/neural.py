"""Utilities shared by the two small neural networks: flat weight vectors, the Adam optimiser and softmax."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

Shape = tuple[int, ...]


def init_random_weights(
    shapes: Sequence[Shape], scales: Sequence[float], rng: np.random.Generator
) -> np.ndarray:
    """Return a flat vector of normally distributed arrays with the given shapes and standard deviations."""
    arrays = [
        rng.normal(0, scale, shape) for shape, scale in zip(shapes, scales, strict=True)
    ]
    return joined(arrays).astype(np.float32)


def parts(weights: np.ndarray, shapes: Sequence[Shape]) -> list[np.ndarray]:
    """Split a flat weight vector into views with the given shapes."""
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, ends[:-1]), shapes, strict=True)
    ]


def joined(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities in place. Classes are on the second-to-last axis."""
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=-2, keepdims=True)
    return logits


def embedding_gradient(
    indices: np.ndarray, output_grad: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Compute an embedding table's gradient by scatter-adding the rows of ``output_grad`` at ``indices``."""
    grad = np.zeros(embeddings.size, embeddings.dtype)
    dim = embeddings.shape[1]
    np.add.at(
        grad,
        (indices.reshape(-1, 1).astype(np.intp) * dim + np.arange(dim)).ravel(),
        output_grad.ravel(),
    )
    return grad.reshape(embeddings.shape)


class Adam:
    """Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015). Updates the weights in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        # The offset keeps the moving averages of unused weights from decaying into subnormal floats, which are slow.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_lr = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= bias_corrected_lr * self._mean / (np.sqrt(self._square) + 1e-7)
