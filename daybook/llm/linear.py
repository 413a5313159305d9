"""Logistic classifiers over hashed features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, targets: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the last row being the intercepts, of one logistic regression per column of ``targets`` (0 or 1).

    Accelerated gradient descent with a fixed number of steps from zero, so
    the same sample always gives the same model.
    """
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(np.float32)
    y = targets.astype(np.float32)
    rate = 4 * len(x) / max(_largest_square(x), 1e-9)
    w = v = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for k in range(steps):
        slope = x.T @ (sigmoid(x @ v) - y) / len(x) + penalty * v
        w, before = v - rate * slope, w
        v = w + k / (k + 3) * (w - before)
    return w


def _largest_square(x: np.ndarray) -> float:
    """Largest squared singular value of ``x``, by power iteration."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    return float(np.linalg.norm(v)) * 1.05


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
