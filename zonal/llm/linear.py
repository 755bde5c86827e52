"""Logistic regression for small feature tables that fit on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class LogisticModel:
    """Standardised features, then an intercept and one weight each."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.weights[0] + (features - self.mean) / self.scale @ self.weights[1:])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> LogisticModel:
    """Ridge-penalised fit by Newton's method.

    With one kind of label only, the model predicts its smoothed share; with
    no rows at all, one half.
    """
    rows, columns = features.shape
    mean = features.mean(axis=0) if rows else np.zeros(columns)
    scale = features.std(axis=0) + 1e-9 if rows else np.ones(columns)
    weights = np.zeros(columns + 1)
    share = (labels.sum() + 1) / (rows + 2)
    weights[0] = np.log(share / (1 - share))
    if len(np.unique(labels)) > 1:
        x = np.hstack([np.ones((rows, 1)), (features - mean) / scale])
        penalty = ridge * np.eye(columns + 1)
        for _ in range(50):
            p = sigmoid(x @ weights)
            step = np.linalg.solve(
                (x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights
            )
            weights = weights + step / max(1.0, np.abs(step).max() / 4)
            if np.abs(step).max() < 1e-8:
                break
    return LogisticModel(mean, scale, weights)
