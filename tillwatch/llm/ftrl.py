"""Sparse multinomial logistic regression using follow-the-regularized-leader (FTRL), with temperature scaling.

The update is FTRL-Proximal (McMahan et al., 2013), with per-coordinate learning rates and elastic-net regularization.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# (unique feature indexes, feature values, class label)
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlSettings:
    """Per-weight learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and ``l1``/``l2`` penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit(
    examples: Iterable[Example],
    num_features: int,
    num_classes: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit a (features, classes) weight matrix in one pass. Weights suppressed by the L1 penalty are exactly 0."""
    z, sqrt_n = np.zeros((2, num_features, num_classes), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for indices, values, label in examples:
        old_z = z.take(indices, axis=0)
        old_sqrt_n = sqrt_n.take(indices, axis=0)
        weights = compute_weights(old_z, old_sqrt_n)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        sqrt_n[indices] = new_sqrt_n = np.sqrt(
            np.square(old_sqrt_n) + np.square(gradient)
        )
        z[indices] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
        )
    return compute_weights(z, sqrt_n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed with one pseudo-example to avoid overconfidence when every example is classified correctly.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(1 / 32, 32, 161), key=log_loss))
