"""Multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling.

The state has two accumulators per feature and class: ``z``, the adjusted sum of gradients, and
``n``, the sum of squared gradients. Weights are computed from these in closed form and are exactly
zero while ``|z| <= l1`` (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with regularisation strengths ``l1`` and ``l2``.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (``z`` and ``n`` per feature) in place from one training example."""
        z, n = state[features].swapaxes(0, 1)
        weights = self.weights(z, n)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = values[:, None] * errors
        updated_n = n + gradient * gradient
        state[features, 0] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[features, 1] = updated_n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits.

    Returns 1 if there are no examples or fewer than two classes. Label smoothing assigns
    ``1 / (n + 2)`` to the other classes; without it, perfectly classified examples would drive the
    temperature to zero. The loss is convex in the inverse temperature, so bisection on the
    gradient finds the minimum.
    """
    n, n_classes = logits.shape
    if not n or n_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (n + 2) / (n_classes - 1))
    targets[np.arange(n), labels] = (n + 1) / (n + 2)
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
