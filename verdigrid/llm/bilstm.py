"""A bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated along the rows of one matrix. Each time step computes only the sequences
that are still active, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from verdigrid.llm.arrays import sizes_to_offsets
from verdigrid.llm.learning import Shapes, named_views, sigmoid, zero_weights


@dataclass(frozen=True)
class BiLstm:
    """Layer sizes for a dense embedding layer followed by forward and backward LSTMs."""

    inputs: int
    embedding: int = 32
    hidden: int = 16

    @property
    def shapes(self) -> Shapes:
        """Tensor shapes in the flat weight vector. A leading axis of size 2 is the direction."""
        return {
            "embedding": (self.inputs, self.embedding),
            "input": (2, self.embedding, 4 * self.hidden),
            "recurrent": (2, self.hidden, 4 * self.hidden),
            "bias": (2, 4 * self.hidden),
            "output": (2, self.hidden),
            "output_bias": (1,),
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, so features unseen in training have negligible effect."""
        params = zero_weights(self.shapes)
        weights = named_views(params, self.shapes)
        rng = np.random.default_rng(seed)
        scales = {"embedding": 0.01, "input": 0.2, "recurrent": 0.1, "output": 0.3}
        for name, scale in scales.items():
            weights[name][:] = rng.normal(0, scale, weights[name].shape)
        return params

    def embed(self, params: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Apply the dense embedding layer. Rows are independent and can be batched in any way."""
        return np.tanh(features @ named_views(params, self.shapes)["embedding"])

    def logits(
        self, params: np.ndarray, embedded: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one logit per embedded row, using its full sequence as context."""
        weights = named_views(params, self.shapes)
        logits = np.full(len(embedded), weights["output_bias"][0])
        for direction in (0, 1):
            for rows, _, _, _, _, hidden in self._read(
                weights, direction, embedded, lengths
            ):
                logits[rows] += hidden @ weights["output"][direction]
        return logits

    def gradient(
        self,
        params: np.ndarray,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the weighted cross-entropy, by backpropagation through time."""
        gradient = np.zeros_like(params)
        size = self.hidden
        weights = named_views(params, self.shapes)
        grads = named_views(gradient, self.shapes)
        embedded = self.embed(params, features)
        caches = [
            list(self._read(weights, direction, embedded, lengths))
            for direction in (0, 1)
        ]
        logits = np.full(len(embedded), weights["output_bias"][0])
        for direction, cache in enumerate(caches):
            for rows, *_, hidden in cache:
                logits[rows] += hidden @ weights["output"][direction]
        d_logits = ((sigmoid(logits) - labels) * sample_weights).astype(params.dtype)
        grads["output_bias"][0] = d_logits.sum()

        d_embedded = np.zeros_like(embedded)
        for direction, cache in enumerate(caches):
            d_all_gates = np.empty((len(embedded), 4 * size), params.dtype)
            d_hidden_next, d_cell_next = np.zeros((2, len(lengths), size), params.dtype)
            for rows, prev_hidden, prev_cell, gates, tanh_cell, hidden in reversed(
                cache
            ):
                in_gate, forget_gate, out_gate, candidate = gates
                n_active = len(rows)
                grads["output"][direction] += d_logits[rows] @ hidden
                d_hidden = (
                    d_hidden_next[:n_active]
                    + d_logits[rows, None] * weights["output"][direction]
                )
                d_cell = d_cell_next[:n_active] + d_hidden * out_gate * (
                    1 - tanh_cell * tanh_cell
                )
                d_all_gates[rows] = d_gates = np.hstack(
                    [
                        d_cell * candidate * in_gate * (1 - in_gate),
                        d_cell * prev_cell * forget_gate * (1 - forget_gate),
                        d_hidden * tanh_cell * out_gate * (1 - out_gate),
                        d_cell * in_gate * (1 - candidate * candidate),
                    ]
                )
                grads["recurrent"][direction] += prev_hidden.T @ d_gates
                d_hidden_next[:n_active] = d_gates @ weights["recurrent"][direction].T
                d_cell_next[:n_active] = d_cell * forget_gate
            grads["input"][direction] = embedded.T @ d_all_gates
            grads["bias"][direction] = d_all_gates.sum(axis=0)
            d_embedded += d_all_gates @ weights["input"][direction].T
        grads["embedding"][:] = features.T @ (d_embedded * (1 - embedded * embedded))
        return gradient

    def _read(
        self,
        weights: dict[str, np.ndarray],
        direction: int,
        embedded: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield ``(rows, prev_hidden, prev_cell, gates, tanh_cell, hidden)`` for each time step."""
        size = self.hidden
        offsets = sizes_to_offsets(lengths)
        order = np.argsort(-lengths, kind="stable")
        starts, stride = (
            (offsets[1:][order] - 1, -1) if direction else (offsets[:-1][order], 1)
        )
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        input_projection = (
            embedded @ weights["input"][direction] + weights["bias"][direction]
        )
        hidden = cell = np.zeros((len(lengths), size), embedded.dtype)
        for step, n_active in enumerate(active_counts.tolist()):
            rows = starts[:n_active] + stride * step
            prev_hidden = hidden[:n_active]
            prev_cell = cell[:n_active]
            preacts = (
                input_projection[rows] + prev_hidden @ weights["recurrent"][direction]
            )
            acts = sigmoid(preacts[:, : 3 * size])
            candidate = np.tanh(preacts[:, 3 * size :])
            in_gate = acts[:, :size]
            forget_gate = acts[:, size:-size]
            out_gate = acts[:, -size:]
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = out_gate * tanh_cell
            gates = in_gate, forget_gate, out_gate, candidate
            yield rows, prev_hidden, prev_cell, gates, tanh_cell, hidden
