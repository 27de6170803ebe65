"""A GRU language model over token sequences, with a class-based hierarchical softmax.

Documents are packed into the rows of a batch, each terminated by ``END``. The network processes
the batch one window at a time. The hidden state carries over between windows and is reset after
every ``END``, so each document is scored in full and independently of the others. Training uses
truncated backpropagation through time: gradients stop at the start of each window.

A token's probability is factored as P(class) * P(token | class), which requires two small
softmaxes instead of one over the full vocabulary.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from verdigrid.llm.arrays import sizes_to_offsets
from verdigrid.llm.learning import Adam, Shapes, named_views, sigmoid, zero_weights

END = 0

_PADDING = -1
_SCORING_LANES = 512
_SCORING_BATCH_SIZE = 8192

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Gru:
    """GRU model dimensions. Token ``t`` belongs to class ``t // class_size``."""

    classes: int = 64
    class_size: int = 64
    embedding: int = 16
    hidden: int = 24

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    @property
    def shapes(self) -> Shapes:
        """Parameter shapes in the flat weight vector. An output layer's last column is its bias."""
        return {
            "embedding": (self.symbols, self.embedding),
            "input": (3 * self.hidden, self.embedding),
            "recurrent": (3 * self.hidden, self.hidden),
            "bias": (3 * self.hidden, 1),
            "class_output": (self.classes, self.hidden + 1),
            "symbol_output": (self.classes, self.class_size, self.hidden + 1),
        }

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        params = zero_weights(self.shapes)
        weights = named_views(params, self.shapes)
        rng = np.random.default_rng(seed)
        for name, scale in (("embedding", 0.1), ("input", 0.25), ("recurrent", 0.05)):
            weights[name][:] = rng.normal(0, scale, weights[name].shape)
        # Spread the update gate biases so that time scales range from one token to a few dozen.
        weights["bias"][: self.hidden, 0] = np.linspace(-1, 3.5, self.hidden)
        by_class = frequencies.reshape(self.classes, self.class_size)
        class_totals = by_class.sum(axis=1)
        weights["class_output"][:, -1] = np.log(class_totals / class_totals.sum())
        weights["symbol_output"][:, :, -1] = np.log(by_class / class_totals[:, None])
        return params

    def log_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each document, given their concatenated tokens."""
        weights = named_views(params, self.shapes)
        batch_size = int(np.clip(len(tokens) // lengths.max(), 1, _SCORING_LANES))
        steps, spans = _pack_sequences(lengths, batch_size)
        packed = np.full(batch_size * steps, _PADDING, np.int32)
        for span, doc_tokens in zip(
            spans, np.split(tokens, sizes_to_offsets(lengths)[1:-1])
        ):
            packed[span] = doc_tokens
        scores = np.zeros((steps, batch_size), np.float32)
        state = np.zeros((self.hidden, batch_size), params.dtype)
        window_size = _SCORING_BATCH_SIZE // batch_size
        for span, inputs, targets in _iter_windows(
            packed.reshape(batch_size, steps), window_size
        ):
            states, _ = self._read(weights, inputs, state)
            state = states[-1]
            output = _HierarchicalSoftmax(self, weights, states, targets)
            scores[span].reshape(-1)[output.places] = output.log_chances()
        scores = scores.T.ravel()
        return np.array([scores[span].sum(dtype=np.float64) for span in spans])

    def train(
        self,
        optimiser: Adam,
        tokens: np.ndarray,
        batch_size: int,
        window_size: int,
        lr: float,
    ) -> None:
        """Train for one epoch, with one optimiser step per window of the batch."""
        steps = math.ceil(len(tokens) / batch_size)
        packed = np.full(batch_size * steps, _PADDING, np.int32)
        packed[: len(tokens)] = tokens
        state = np.zeros((self.hidden, batch_size), np.float32)
        for _, inputs, targets in _iter_windows(
            packed.reshape(batch_size, steps), window_size
        ):
            gradient, state = self.gradient(optimiser.weights, inputs, targets, state)
            optimiser.step(gradient / (batch_size * window_size), lr)

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log likelihood and the final hidden state."""
        size = self.hidden
        gradient = np.zeros_like(params)
        weights = named_views(params, self.shapes)
        grads = named_views(gradient, self.shapes)
        states, cache = self._read(weights, inputs, state)
        state_grads = _HierarchicalSoftmax(self, weights, states, targets).backward(
            grads
        )

        embedded = weights["embedding"].take(inputs, axis=0)
        embedded_grads = np.empty(
            (len(inputs), self.embedding, inputs.shape[1]), params.dtype
        )
        gate_grads = np.empty((3 * size, inputs.shape[1]), params.dtype)
        hidden_grad = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, gates, hidden_proj, candidate = cache[step]
            hidden_grad += state_grads[step]
            direct_grad = hidden_grad * gates[:size]
            gate_grads[2 * size :] = (hidden_grad - direct_grad) * (
                1 - candidate * candidate
            )
            gate_grads[:size] = hidden_grad * (prev_state - candidate)
            gate_grads[size : 2 * size] = gate_grads[2 * size :] * hidden_proj
            gate_grads[: 2 * size] *= gates * (1 - gates)
            grads["bias"] += gate_grads.sum(axis=1, keepdims=True)
            grads["input"] += gate_grads @ embedded[step]
            embedded_grads[step] = weights["input"].T @ gate_grads
            gate_grads[2 * size :] *= gates[size:]
            grads["recurrent"] += gate_grads @ prev_state.T
            hidden_grad = direct_grad + weights["recurrent"].T @ gate_grads
            hidden_grad[:, inputs[step] == END] = 0
        for column in range(self.embedding):
            column_grads = embedded_grads[:, column].ravel()
            grads["embedding"][:, column] = np.bincount(
                inputs.ravel(), column_grads, self.symbols
            )
        return gradient, states[-1]

    def _read(self, weights: Weights, inputs: np.ndarray, state: np.ndarray) -> tuple:
        """Run the forward pass, returning the states (step, hidden, batch) and a backprop cache."""
        size, cache = self.hidden, []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_mask = (inputs != END).astype(state.dtype)
        for step, embedded in enumerate(weights["embedding"].take(inputs, axis=0)):
            prev_state = state * state_mask[step]
            input_proj = weights["input"] @ embedded.T
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ prev_state
            gates = sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
            candidate = np.tanh(
                input_proj[2 * size :] + gates[size:] * hidden_proj[2 * size :]
            )
            state = np.add(
                candidate, gates[:size] * (prev_state - candidate), out=states[step]
            )
            cache.append((prev_state, gates, hidden_proj[2 * size :], candidate))
        return states, cache


class _HierarchicalSoftmax:
    """Class and within-class softmaxes for a window's non-padding targets, sorted by class."""

    def __init__(
        self, gru: Gru, weights: Weights, states: np.ndarray, targets: np.ndarray
    ):
        self.weights, self.shape = weights, states.shape
        class_ids, member_ids = np.divmod(targets.ravel(), gru.class_size)
        order = np.argsort(class_ids.astype(np.int16), kind="stable")
        self.places = order[np.count_nonzero(class_ids < 0) :]
        self.truths = class_ids[self.places], member_ids[self.places]
        offsets = sizes_to_offsets(np.bincount(self.truths[0])).tolist()
        spans = enumerate(map(slice, offsets, offsets[1:]))
        self.spans = [
            (class_id, span) for class_id, span in spans if span.stop > span.start
        ]

        features = np.ones((*targets.shape, gru.hidden + 1), states.dtype)
        features[:, :, :-1] = states.transpose(0, 2, 1)
        self.features = features.reshape(targets.size, -1).take(self.places, axis=0)
        token_logits = np.empty((gru.class_size, len(self.places)), states.dtype)
        for i, span in self.spans:
            np.matmul(
                weights["symbol_output"][i],
                self.features[span].T,
                out=token_logits[:, span],
            )
        self.logits = weights["class_output"] @ self.features.T, token_logits
        for logits in self.logits:
            logits -= logits.max(axis=0)
        self.columns = np.arange(len(self.places))

    def log_chances(self) -> np.ndarray:
        log_probs = 0
        for logits, labels in zip(self.logits, self.truths):
            target_logits = logits[labels, self.columns]
            log_probs = (
                log_probs
                + target_logits
                - np.log(np.exp(logits, out=logits).sum(axis=0))
            )
        return log_probs

    def backward(self, grads: Weights) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        for logit_grads, labels in zip(self.logits, self.truths):
            np.exp(logit_grads, out=logit_grads)
            logit_grads *= 1 / logit_grads.sum(axis=0)
            logit_grads[labels, self.columns] -= 1
        class_grads, token_grads = self.logits
        grads["class_output"][:] = class_grads @ self.features
        feature_grads = class_grads.T @ self.weights["class_output"]
        for class_id, span in self.spans:
            logit_grads = token_grads[:, span]
            grads["symbol_output"][class_id] = logit_grads @ self.features[span]
            feature_grads[span] += (
                logit_grads.T @ self.weights["symbol_output"][class_id]
            )
        steps, hidden_size, batch_size = self.shape
        padded_grads = np.zeros(
            (steps * batch_size, hidden_size + 1), feature_grads.dtype
        )
        padded_grads[self.places] = feature_grads
        return padded_grads.reshape(steps, batch_size, -1)[:, :, :-1].transpose(0, 2, 1)


def _iter_windows(
    batch: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each window's step slice, along with its inputs and targets shaped (step, batch)."""
    prev_tokens = np.full((1, len(batch)), END, np.intp)
    for start in range(0, batch.shape[1], size):
        span = slice(start, start + size)
        targets = np.ascontiguousarray(batch[:, span].T)
        yield span, np.maximum(
            np.concatenate([prev_tokens, targets[:-1]]), END
        ), targets
        prev_tokens[0] = targets[-1]


def _pack_sequences(lengths: np.ndarray, batch_size: int) -> tuple[int, list[slice]]:
    """Pack whole documents into rows, longest first. Return the row length and document slices."""
    row_heap = [(0, row) for row in range(batch_size)]
    positions = np.zeros((len(lengths), 2), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        positions[doc_index] = offset, row = row_heap[0]
        heapq.heapreplace(row_heap, (offset + int(lengths[doc_index]), row))
    steps = max(row_heap)[0]
    starts = positions[:, 1] * steps + positions[:, 0]
    return steps, list(map(slice, starts.tolist(), (starts + lengths).tolist()))
