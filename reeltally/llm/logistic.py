"""Logistic regression for small models fitted on a bounded sample."""

import numpy as np

MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights with Newton's method, minimising logistic loss plus ``l2_penalty / 2`` times their squared norm.

    Row ``i`` of ``features`` represents ``counts[i]`` examples, of which the fraction ``targets[i]`` is positive.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
