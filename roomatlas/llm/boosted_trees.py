"""Gradient-boosted trees for yes/no labels, kept as flat arrays, with monotonic features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 64


@dataclass
class Trees:
    """Complete trees of ``DEPTH`` levels; node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row of features."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, rate: float = 0.2,
        smooth: float = 5.0) -> Trees:
    """Fit to labels ``y`` (0 or 1).  ``direction`` is -1 or 1 for a feature that may only lower or
    raise the score, else 0.

    Splits on a monotonic feature need ordered leaf values, and each child's leaves are bounded
    by the middle of the two, so the order holds for whole trees and their sum.
    """
    edges = np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower"), axis=0)
    binned = np.stack([np.searchsorted(np.unique(edges[:, f]), x[:, f]) for f in range(x.shape[1])], 1)
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = Trees(np.zeros((trees, 2 ** DEPTH - 1), int), np.full((trees, 2 ** DEPTH - 1), np.inf),
                  np.zeros((trees, 2 ** DEPTH)), float(np.log(share / (1 - share))))
    total = np.full(len(x), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        _grow(model, t, 0, np.arange(len(x)), binned, edges, gradient, weight, direction, (-4.0, 4.0), smooth)
        model.leaf[t] *= rate
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t][node]] > model.threshold[t][node])
        total += model.leaf[t][node - (2 ** DEPTH - 1)]
    return model


def _grow(model: Trees, t: int, node: int, rows: np.ndarray, binned: np.ndarray, edges: np.ndarray,
          gradient: np.ndarray, weight: np.ndarray, direction: np.ndarray, bounds: tuple[float, float],
          smooth: float) -> None:
    inner = 2 ** DEPTH - 1
    g, w = gradient[rows], weight[rows]
    value = float(np.clip(g.sum() / (w.sum() + smooth), *bounds))
    if node >= inner:
        model.leaf[t, node - inner] = value
        return
    best = (1e-6, 0, 0, value, value)
    for f in range(binned.shape[1]):
        left_g = np.cumsum(np.bincount(binned[rows, f], g, BINS + 1))[:-1]
        left_w = np.cumsum(np.bincount(binned[rows, f], w, BINS + 1))[:-1]
        right_g, right_w = g.sum() - left_g, w.sum() - left_w
        left = np.clip(left_g / (left_w + smooth), *bounds)
        right = np.clip(right_g / (right_w + smooth), *bounds)
        gain = (left * left_g - left ** 2 * (left_w + smooth) / 2 + right * right_g - right ** 2 * (right_w + smooth) / 2
                - value * g.sum() + value ** 2 * (w.sum() + smooth) / 2)
        gain[(right - left) * direction[f] < 0] = -1
        k = int(np.argmax(gain[:len(np.unique(edges[:, f]))])) if len(edges) else 0
        if len(edges) and gain[k] > best[0]:
            best = (gain[k], f, k, left[k], right[k])
    gain, f, k, left, right = best
    low = high = bounds
    goes_left = np.ones(len(rows), dtype=bool)
    if gain > 1e-6:
        model.feature[t, node], model.threshold[t, node] = f, np.unique(edges[:, f])[k]
        goes_left = binned[rows, f] <= k
        middle = (left + right) / 2
        if direction[f] > 0:
            low, high = (bounds[0], middle), (middle, bounds[1])
        elif direction[f] < 0:
            low, high = (middle, bounds[1]), (bounds[0], middle)
    for child, part, limit in ((2 * node + 1, rows[goes_left], low), (2 * node + 2, rows[~goes_left], high)):
        _grow(model, t, child, part, binned, edges, gradient, weight, direction, limit, smooth)
