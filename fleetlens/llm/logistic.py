"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Probability of a log-odds value."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LogisticModel:
    """Probability of label 1 from standardised features, fitted by Newton steps with an L2 penalty."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None,
                 penalty: float = 1.0, steps: int = 25):
        weights = np.ones(len(labels)) if weights is None else weights
        self.mean = np.average(features, axis=0, weights=weights)
        self.scale = np.sqrt(np.average((features - self.mean) ** 2, axis=0, weights=weights)) + 1e-9
        x = self._design(features)
        ridge = np.full(x.shape[1], penalty)
        ridge[-1] = 1e-6
        self.coefficients = np.zeros(x.shape[1])
        for _ in range(steps):
            p = sigmoid(x @ self.coefficients)
            slope = x.T @ (weights * (labels - p)) - ridge * self.coefficients
            curve = (x * (weights * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            self.coefficients += np.clip(step, -3, 3)
            if np.abs(step).max() < 1e-6:
                break

    def _design(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -20, 20)
        return np.column_stack([x, np.ones(len(x))])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        return self._design(features) @ self.coefficients
