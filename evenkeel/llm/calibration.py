"""Turning a classifier's raw sums into scores with a fixed dividing line."""

from __future__ import annotations

import math

import numpy as np


def probability(logits: np.ndarray) -> np.ndarray:
    """The logistic function, kept inside (0, 1)."""
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def bias_for_cut(logits: np.ndarray, y: np.ndarray, cut: float, most_wrong: float = 1.0) -> float:
    """What to add to ``logits`` so that score ``cut`` separates the classes best.

    Best is the highest Matthews correlation with the 0/1 labels ``y``
    among lines that put at most ``most_wrong`` of class 0 on the upper side.  If no line separates
    them at all, every score falls on the common class's side.
    """
    order = np.argsort(-logits, kind="stable")
    ranked = logits[order]
    hits = np.cumsum(y[order])
    taken = np.arange(1, len(y) + 1)
    pos, n = y.sum(), len(y)
    spread = np.sqrt(np.maximum(taken * (n - taken), 1) * max(pos * (n - pos), 1))
    correlation = (n * hits - taken * pos) / spread
    ends = np.append(np.diff(ranked) != 0, True)
    allowed = ends & (taken - hits <= most_wrong * (n - pos))
    best = int(np.argmax(np.where(allowed, correlation, -2)))
    if not allowed[best] or correlation[best] <= 1e-9:
        line = ranked[-1] - 1 if 2 * pos > n else ranked[0] + 1
        return float(math.log(cut / (1 - cut)) - line)
    line = (ranked[best] + ranked[min(best + 1, n - 1)]) / 2
    return float(math.log(cut / (1 - cut)) - line)
