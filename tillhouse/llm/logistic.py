"""Logistic regression on a bounded training sample."""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using damped Newton steps and return the weights."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        sample_losses = np.logaddexp(0, margins) - targets * margins
        return sample_losses.sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to the log-odds of label 1 (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope is finite even on separable data.
    """
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    slope, intercept = fit_logistic(
        np.column_stack([margins, np.ones(len(labels))]), targets, 1e-6
    )
    return float(slope), float(intercept)
