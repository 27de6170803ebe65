"""Shared utilities for the small NumPy models: flat weight vectors and the Adam optimizer."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def zero_weights(shapes: Shapes) -> np.ndarray:
    """Allocate a flat zero vector large enough to hold arrays of all the given shapes."""
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def named_views(flat: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split a flat vector into named views. Writing to a view modifies the vector."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    views = np.split(flat, end_offsets[:-1])
    return {
        name: view.reshape(shape) for (name, shape), view in zip(shapes.items(), views)
    }


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with gradient norm clipping."""

    def __init__(self, weights: np.ndarray, max_norm: float = 5.0):
        self.weights = weights
        self.max_norm = max_norm
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, lr: float) -> None:
        """Update the weights in place."""
        norm = float(np.linalg.norm(gradient))
        if norm > self.max_norm:
            gradient = gradient * (self.max_norm / norm)
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        bias_corrected_lr = lr * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.weights -= bias_corrected_lr * self.mean / (np.sqrt(self.square) + 1e-8)
