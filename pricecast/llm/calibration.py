"""Turning a raw classifier margin into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(margin: np.ndarray, label: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of P(label = 1 | margin), by Newton steps.

    The margin is standardised inside the fit, so the small ridge penalty
    means the same for any scale.  With a single class or a constant margin
    the slope is 0 and the intercept gives the (smoothed) share of label 1.
    """
    share = (label.sum() + 0.5) / (len(label) + 1.0)
    base = float(np.log(share / (1 - share)))
    spread = float(margin.std()) if len(margin) else 0.0
    if spread == 0.0 or label.min() == label.max():
        return 0.0, base
    centre = float(margin.mean())
    x = np.column_stack([(margin - centre) / spread, np.ones(len(margin))])
    penalty = np.array([ridge * len(margin), 0.0])

    def loss(v: np.ndarray) -> float:
        z = x @ v
        return float((np.logaddexp(0.0, z) - label * z).sum() + 0.5 * (penalty * v * v).sum())

    w = np.array([0.0, base])
    best = loss(w)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -35, 35)))
        gradient = x.T @ (p - label) + penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-9 and loss(w - step) > best:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        w = w - step
        best = loss(w)
    slope = max(float(w[0]) / spread, 0.0)
    return slope, float(w[1]) - slope * centre
