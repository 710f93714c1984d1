"""Logistic regression, on a sample or from sums over rows that lie elsewhere."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method.  Both classes weigh the same; the intercept is free."""
    x = np.c_[x, np.ones(len(x))]
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    positive = max(y.sum(), 1)
    weight = np.where(y > 0, len(y) / (2 * positive), len(y) / (2 * max(len(y) - positive, 1)))
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        slope = x.T @ (weight * (y - p)) - ridge * beta
        step = np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + np.diag(ridge), slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def predict_logistic(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(x @ beta[:-1] + beta[-1])


def class_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """For classes 0 and 1 a row with their count, gradient and Hessian at ``beta``; those of parts of the data add up."""
    x = np.c_[x, np.ones(len(x))]
    p, out = sigmoid(x @ beta), []
    for c in (0, 1):
        own, q = x[y == c], p[y == c]
        out.append(np.r_[len(own), own.T @ (c - q), ((own.T * (q * (1 - q) + 1e-9)) @ own).ravel()])
    return np.stack(out)


def newton_step(sums: np.ndarray, beta: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """What to add to ``beta``, given its :func:`class_sums`, to come closer to what :func:`fit_logistic` finds."""
    k, n = len(beta), sums[:, 0]
    ridge = np.r_[np.full(k - 1, penalty), 1e-6]
    weight = n.sum() / (2 * np.maximum(n, 1))
    return np.linalg.solve((weight @ sums[:, k + 1:]).reshape(k, k) + np.diag(ridge), weight @ sums[:, 1:k + 1] - ridge * beta)
