"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its
length.  The machine adds a weight per feature and, for every pair of
features, the product of their low-rank factors.  All pairs together cost
linear time: half of (sum of factors) squared less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.calibration import bias_for_cut, probability
from evenkeel.llm.text import utf8

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:"
#: Upper ends of the steps that a share between 0 and 1 is sorted into.
_STEPS = np.array([0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8])
_N_SHARES = 10


@dataclass(frozen=True)
class FactorMachine:
    """Weights of the features: hashed words first, then steps of the statistics."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    word_bins: int


def _shares(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of structure and length, each as a share."""
    size, n = max(1, len(text)), max(1, len(words))

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    lines = text.split(b"\n")
    pairs = set(zip(words, words[1:], strict=False))
    return [
        share(_SYMBOLS),
        share(_UPPER),
        share(_DIGITS),
        share(_STOPS),
        share(b"!?"),
        1 - len(set(lines)) / len(lines),
        1 - len(set(words)) / n,
        1 - (len(pairs) + 1) / n,
        min(1.0, len(lines) / n),
        min(1.0, n / 2000),
    ]


def features(text: bytes, word_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the features of a text; words share a total length of 1."""
    words = text.split()
    steps = np.searchsorted(_STEPS, _shares(text, words)) + np.arange(_N_SHARES) * (len(_STEPS) + 1)
    index, value = word_bins + steps, np.full(_N_SHARES, 0.5)
    if words:
        held = np.empty(len(words), object)
        held[:] = words
        bins, counts = np.unique(pd.util.hash_array(held, categorize=False) % np.uint64(word_bins), return_counts=True)
        weight = np.log1p(counts)
        index = np.concatenate([bins.astype(np.int64), index])
        value = np.concatenate([weight / np.sqrt((weight**2).sum()), value])
    return index, value


def _raw(model: FactorMachine, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray]:
    """The machine's sum for one text, and the sum of its factors."""
    scaled = model.factors[index] * value[:, None]
    total = scaled.sum(axis=0)
    pairs = 0.5 * (total @ total - (scaled * scaled).sum())
    return model.bias + float(model.linear[index] @ value) + pairs, total


def train_quality(
    sample: DataFrame,
    word_bins: int = 1 << 15,
    rank: int = 8,
    epochs: int = 6,
    cut: float = 0.3,
    seed: int = 0,
) -> FactorMachine:
    """Fit a machine on ``sample`` (``doc_id``, ``text``, ``label`` 1 if good).

    The sample is collected, so it must be bounded (see ``labelled_sample``).
    A tenth of it is left out of the fit and places the dividing line at
    score ``cut``.  Both classes weigh the same.  An empty sample gives a
    machine that scores every text alike.
    """
    rows = sorted((str(r.doc_id), r.label, r.text or "") for r in sample.collect())
    rng = np.random.default_rng(seed)
    n_features = word_bins + _N_SHARES * (len(_STEPS) + 1)
    linear, factors = np.zeros(n_features), rng.normal(0, 0.05, (n_features, rank))
    y = np.array([label for _, label, _ in rows], float)
    if not 0 < y.sum() < len(y):
        return FactorMachine(0.0, linear, factors * 0, word_bins)
    x = [features(text.encode(), word_bins) for _, _, text in rows]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    order = rng.permutation(len(y))
    tests, fit = order[: max(2, len(y) // 10)], order[max(2, len(y) // 10) :]
    seen_linear, seen_factors, bias, seen_bias = np.full(n_features, 1e-3), np.full((n_features, rank), 1e-3), 0.0, 1e-3
    for _ in range(epochs):
        for i in rng.permutation(fit):
            index, value = x[i]
            raw, total = _raw(FactorMachine(bias, linear, factors, word_bins), index, value)
            error = (probability(np.array(raw)) - y[i]) * balance[i]
            down = error * value + 1e-4 * linear[index]
            own = factors[index]
            down_factors = error * value[:, None] * (total - own * value[:, None]) + 1e-3 * own
            # Adagrad: features seen often take smaller steps.
            seen_bias += error * error
            seen_linear[index] += down * down
            seen_factors[index] += down_factors * down_factors
            bias -= 0.1 * error / seen_bias**0.5
            linear[index] -= 0.1 * down / np.sqrt(seen_linear[index])
            factors[index] -= 0.05 * down_factors / np.sqrt(seen_factors[index])
    fitted = FactorMachine(float(bias), linear, factors, word_bins)
    shift = bias_for_cut(np.array([_raw(fitted, *x[i])[0] for i in tests]), y[tests], cut)
    return FactorMachine(float(bias) + shift, linear, factors, word_bins)


def quality_score(text: Column, model: FactorMachine) -> Column:
    """The score of a text, 0 to 1; higher is likelier good.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = [_raw(model, *features(t, model.word_bins))[0] for t in utf8(texts)]
            yield pa.array(probability(np.array(raw, float)), pa.float64())

    return score(text)
