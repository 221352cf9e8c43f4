"""A bidirectional GRU for sequence labelling (Cho et al., 2014; Schuster and Paliwal, 1997).

A batch has shape (positions, windows). Each window has ``CONTEXT_SIZE`` extra symbols at both ends, which are read but
not labelled. Internal arrays have direction as their first axis, so one array operation advances both directions.

Gates and candidate states use the softsign activation, x / (1 + |x|) (Glorot and Bengio, 2010), instead of sigmoid and
tanh. It needs only basic arithmetic, so it is fast on any processor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultsieve.llm import neural

CONTEXT_SIZE = 16


@dataclass(frozen=True)
class BidirectionalGru:
    weights: np.ndarray
    shapes: tuple[neural.Shape, ...]

    @classmethod
    def random(
        cls,
        vocab_size: int,
        num_labels: int,
        embedding: int,
        hidden: int,
        rng: np.random.Generator,
    ) -> BidirectionalGru:
        """Randomly initialize the embeddings, the input and recurrent gate weights, and the output weights.

        Each symbol has its own trainable embedding, which also acts as the gate bias.
        """
        shapes = (
            (vocab_size, embedding),
            (2, 3 * hidden, embedding),
            (2, 3 * hidden, hidden),
            (2, num_labels, hidden),
        )
        scales = (0.5, embedding**-0.5, 0.5 * hidden**-0.5, 0.5 * hidden**-0.5)
        return cls(neural.init_random_weights(shapes, scales, rng), shapes)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (labelled positions, labels, windows)."""
        return self._forward(_bidirectional_inputs(windows), trace=None)

    def loss_and_gradient(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the cross-entropy loss and its gradient using backpropagation through time.

        ``targets`` has the same shape as the probabilities and holds each position's weight at its true label.
        """
        embeddings, w_input, w_recurrent, w_output = weights = neural.parts(
            self.weights, self.shapes
        )
        symbols = _bidirectional_inputs(windows)
        trace = []
        hidden = w_recurrent.shape[2]
        probabilities = self._forward(symbols, trace)
        loss = -float((targets * np.log(probabilities + 1e-30)).sum())
        d_logits = probabilities * targets.sum(axis=1, keepdims=True) - targets
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_w_input, d_w_recurrent, d_w_output = map(np.zeros_like, weights[1:])
        d_inputs = np.empty((*symbols.shape, embeddings.shape[1]), self.weights.dtype)
        d_state = 0
        for t in reversed(range(len(symbols))):
            inputs, prev_state, gates, recurrent_term, candidate, state = trace[t]
            if t >= CONTEXT_SIZE:
                d_w_output += d_logits[t - CONTEXT_SIZE] @ state.mT
                d_state = d_state + w_output.mT @ d_logits[t - CONTEXT_SIZE]
            reset_gate = gates[:, :hidden]
            update_gate = gates[:, hidden:]
            d_candidate = d_state * (1 - update_gate) * (1 - np.abs(candidate)) ** 2
            d_gates = np.concatenate(
                [d_candidate * recurrent_term, d_state * (prev_state - candidate)],
                axis=1,
            )
            d_gates *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_state_proj = np.concatenate([d_gates, d_candidate * reset_gate], axis=1)
            d_w_input += d_input_proj @ inputs
            d_w_recurrent += d_state_proj @ prev_state.mT
            d_inputs[t] = d_input_proj.mT @ w_input
            d_state = d_state * update_gate + w_recurrent.mT @ d_state_proj
        return loss, neural.joined(
            [
                neural.embedding_gradient(symbols, d_inputs, embeddings),
                d_w_input,
                d_w_recurrent,
                d_w_output,
            ]
        )

    def _forward(self, symbols: np.ndarray, trace: list | None) -> np.ndarray:
        """Run the forward pass. Input projections come from a lookup table, so hidden units are the last axis here."""
        embeddings, w_input, w_recurrent, w_output = neural.parts(
            self.weights, self.shapes
        )
        (_, num_labels, hidden), batch_size = w_output.shape, symbols.shape[2]
        input_lookup = np.stack(np.split(embeddings @ w_input.mT, 3, axis=2)).reshape(
            3, -1, hidden
        )
        w_recurrent_by_gate = np.ascontiguousarray(np.split(w_recurrent.mT, 3, axis=2))
        state = np.zeros((2, batch_size, hidden), self.weights.dtype)
        logits = np.empty(
            (len(symbols) - CONTEXT_SIZE, 2, num_labels, batch_size), self.weights.dtype
        )
        for t, lookup_idx in enumerate(symbols + [[0], [len(embeddings)]]):
            prev_state = state
            input_proj = input_lookup.take(lookup_idx, axis=1)
            state_proj = state @ w_recurrent_by_gate
            gates = input_proj[:2]
            candidate = input_proj[2]
            recurrent_term = state_proj[2]
            gates += state_proj[:2]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[0] * recurrent_term
            _softsign(candidate)
            state = prev_state - candidate
            state *= gates[1]
            state += candidate
            if t >= CONTEXT_SIZE:
                np.matmul(w_output, state.mT, out=logits[t - CONTEXT_SIZE])
            if trace is not None:
                activations = (
                    prev_state,
                    np.concatenate(gates, axis=2),
                    recurrent_term,
                    candidate,
                    state,
                )
                trace.append(
                    (
                        embeddings.take(symbols[t], axis=0),
                        *(array.mT for array in activations),
                    )
                )
        return neural.softmax(logits[:, 0] + logits[::-1, 1])


def _softsign(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Stack the forward and backward input sequences. Each has its leading context, then the labelled positions."""
    return np.stack([windows[:-CONTEXT_SIZE], windows[::-1][:-CONTEXT_SIZE]], axis=1)
