"""Turning a classifier's raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))


def fit_platt(raw: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset so that ``sigmoid(slope * raw + offset)`` is a calibrated probability.

    Newton's method on the log loss with smoothed targets, which keeps the
    answer finite where the scores separate the classes.  The slope is never
    negative: where the rows show no use of the scores, all get the same probability.
    """
    positives, negatives = float(np.sum(label == 1)), float(np.sum(label == 0))
    target = np.where(label == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    share = (positives + 1) / (positives + negatives + 2)
    even = 0.0, float(np.log(share / (1 - share)))
    center, spread = float(np.mean(raw)), float(np.std(raw))
    if spread < 1e-9 * (1 + abs(center)):
        return even
    x = np.stack([(raw - center) / spread, np.ones_like(raw)], 1)

    def loss(theta: np.ndarray) -> float:
        p = sigmoid(x @ theta)
        return float(-np.mean(target * np.log(p + 1e-12) + (1 - target) * np.log(1 - p + 1e-12)))

    theta = np.array([0.0, even[1]])
    best = loss(theta)
    for _ in range(steps):
        p = sigmoid(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target))
        while loss(theta - step) > best and np.abs(step).max() > 1e-9:
            step /= 2
        if best - loss(theta - step) < 1e-10:
            break
        theta = theta - step
        best = loss(theta)
    if theta[0] <= 0:
        return even
    return float(theta[0] / spread), float(theta[1] - theta[0] * center / spread)
