"""Toxic text found by how well it compresses.

Two zstandard dictionaries hold the same frequent words of ordinary text; one
of them also holds the words that mark toxic text.  A window of words that
compresses to fewer bytes with the second repeats something toxic.  The bytes
a document saves over all its windows, put through calibrated weights, give
its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.calibration import bias_for_cut, probability
from evenkeel.llm.text import utf8

#: Bytes of a match that counts: shorter ones occur in any text by chance.
MATCH_BYTES = 6
#: How many times as frequent in toxic texts as in ordinary ones a piece must be.
LEAST_RATIO = 4
#: Parts of the sample; each is measured with words learnt from the others.
FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries' contents and the weights of the score."""

    ordinary: bytes
    toxic: bytes
    window_words: int
    weights: tuple[float, ...]


def _pieces(word: bytes) -> set[bytes]:
    """The strings of MATCH_BYTES bytes in a word with a space on either side."""
    padded = b" " + word + b" "
    return {padded[i : i + MATCH_BYTES] for i in range(max(1, len(padded) - MATCH_BYTES + 1))}


def _pieces_by_text(texts: list[bytes]) -> Iterator[set[bytes]]:
    """The pieces of each text's words.

    A word between the same neighbours as in an earlier text is left out:
    near copies of one text are no independent evidence.
    """
    seen: set[int] = set()
    for text in texts:
        words = [b"", *text.lower().split(), b""]
        places = {hash(place): place[1] for place in zip(words, words[1:], words[2:])}
        yield set().union(*map(_pieces, {word for at, word in places.items() if at not in seen}))
        seen.update(places)


def _chance(toxic: int, ordinary: int, n_toxic: int, n_ordinary: int, log_factorial: np.ndarray) -> float:
    """How likely so many of a piece's texts are toxic if toxic texts hold it no more often than others."""
    held, n = toxic + ordinary, n_toxic + n_ordinary
    k = np.arange(max(toxic, held - n_ordinary), min(held, n_toxic) + 1)

    def ways(of: int, take: np.ndarray | int) -> np.ndarray:
        return log_factorial[of] - log_factorial[take] - log_factorial[of - take]

    return float(np.exp(ways(n_toxic, k) + ways(n_ordinary, held - k) - ways(n, held)).sum())


class _Evidence:
    """In how many texts of either class, and of each fold, every piece occurs."""

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]) -> None:
        found = Counter(piece for pieces in _pieces_by_text(toxic) for piece in pieces)
        self.index = {piece: i for i, piece in enumerate(p for p, n in found.items() if n > 1)}
        self.sizes = np.array([[len(texts[f::FOLDS]) for f in range(FOLDS)] for texts in (ordinary, toxic)])
        self.counts = np.zeros((2, FOLDS, len(self.index)), np.int32)
        for side, texts in enumerate((ordinary, toxic)):
            for i, pieces in enumerate(_pieces_by_text(texts)):
                self.counts[side, i % FOLDS, [self.index[p] for p in pieces if p in self.index]] += 1
        self.words = [Counter(w for text in texts for w in set(text.lower().split())) for texts in (ordinary, toxic)]
        self.log_factorial = np.append(0.0, np.cumsum(np.log(np.arange(1, self.sizes.sum() + 1))))

    def toxic_pieces(self, by_chance: float, without: int | None = None) -> dict[bytes, float]:
        """Pieces that mark toxic text, with their weight of evidence; fold ``without`` is left out."""
        folds = [f for f in range(FOLDS) if f != without]
        n_ordinary, n_toxic = (int(n) for n in self.sizes[:, folds].sum(axis=1))
        ordinary, toxic = self.counts[:, folds].sum(axis=1)
        tested = int((toxic > 1).sum())
        frequent = (toxic > 1) & (toxic * n_ordinary > LEAST_RATIO * ordinary.astype(np.int64) * n_toxic)
        chances: dict[tuple[int, int], float] = {}
        weights = {}
        for piece, i in self.index.items():
            if frequent[i]:
                pair = int(toxic[i]), int(ordinary[i])
                if pair not in chances:
                    chances[pair] = _chance(*pair, n_toxic, n_ordinary, self.log_factorial)
                if chances[pair] * tested <= by_chance:
                    weights[piece] = -math.log(max(chances[pair], 1e-300))
        return weights

    def dictionaries(self, weights: dict[bytes, float], size: int) -> tuple[bytes, bytes]:
        """Words for the two dictionaries.

        Toxic words are taken until they cover all pieces of ``weights``; the
        ordinary dictionary takes the most frequent words that hold none.
        """
        holders = {w: held for w in self.words[1] if (held := _pieces(w) & weights.keys())}
        passages = []
        while holders:
            best = max(holders, key=lambda w: (sum(weights[p] for p in holders[w]) / (len(w) + 2), w))
            passages.append(best)
            covered = holders[best]
            holders = {w: left for w, held in holders.items() if (left := held - covered)}
        base, length = [], 0
        for word, _ in sorted(self.words[0].items(), key=lambda x: (-x[1], x[0])):
            if length > size:
                break
            if not _pieces(word) & weights.keys():
                base.append(word)
                length += len(word) + 1
        return b" ".join(reversed(base)), b" ".join(passages)


class _Meter:
    """Measures texts with both dictionaries."""

    def __init__(self, model: ToxicityModel) -> None:
        params = zstandard.ZstdCompressionParameters(
            min_match=MATCH_BYTES, strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=17,
            chain_log=17, search_log=3, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self.window_words = model.window_words
        self.sides = []
        for content in (model.ordinary, b" " + model.toxic + b" " + model.ordinary):
            # Raw content needs 8 bytes at least.
            held = zstandard.ZstdCompressionDict(
                content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            held.precompute_compress(compression_params=params)
            self.sides.append(zstandard.ZstdCompressor(dict_data=held, compression_params=params))

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Of the windows' savings: their sum, their share of the text, how many windows save."""
        words, n = text.lower().split(), self.window_words
        windows = [b" %b " % b" ".join(words[i : i + n]) for i in range(0, len(words), n)]
        if not windows:
            return 0.0, 0.0, 0.0
        plain, toxic = (side.multi_compress_to_buffer(windows) for side in self.sides)
        saved = np.array([len(plain[i]) - len(toxic[i]) for i in range(len(windows))])
        saved = saved[saved > 0]
        total = float(saved.sum())
        return math.log1p(total), math.log1p(100 * total / len(text)), math.log1p(len(saved))


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 60) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(steps):
        p = probability(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - ridge @ w), -2, 2)
    return tuple(float(v) for v in w)


def train_toxicity(
    sample: DataFrame,
    window_words: int = 12,
    dictionary_bytes: int = 60_000,
    by_chance: float = 3.0,
    cut: float = 0.7,
    most_wrong: float = 0.01,
) -> ToxicityModel:
    """Fit the dictionaries and weights on ``sample`` (``text``, ``label`` 1 if toxic).

    The sample is collected, so it must be bounded (see ``labelled_sample``).
    A piece of a word marks toxic text if it is several times as frequent
    there, in so many texts that of all pieces at most ``by_chance`` would be
    expected to seem so by accident; a word has several pieces.  This holds
    for samples of any size.  Each fold of the sample, measured with words
    learnt from the others, calibrates the score.
    Scores from ``cut`` on mean toxic; at most ``most_wrong`` of the ordinary
    texts of the sample reach it.  Without texts of both classes every
    text scores close to 0.
    """
    data = sorted(((r.text or "").encode(), r.label) for r in sample.collect())
    if len({y for _, y in data}) < 2:
        return ToxicityModel(b"", b"", window_words, (-30.0, 0.0, 0.0, 0.0))
    classes = [[t for t, y in data if y == k] for k in (0, 1)]
    evidence = _Evidence(*classes)

    def learnt(without: int | None = None) -> tuple[bytes, bytes]:
        return evidence.dictionaries(evidence.toxic_pieces(by_chance, without), dictionary_bytes)

    measured, labels = [], []
    for f in range(FOLDS):
        meter = _Meter(ToxicityModel(*learnt(f), window_words, ()))
        for label, texts in enumerate(classes):
            measured += [meter.features(t) for t in texts[f::FOLDS]]
            labels += [label] * len(texts[f::FOLDS])
    x, y = np.array(measured), np.array(labels, float)
    bias, *slopes = _fit_weights(x, y)
    bias += bias_for_cut(bias + x @ np.array(slopes), y, cut, most_wrong)
    return ToxicityModel(*learnt(), window_words, (bias, *slopes))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, 0 to 1; higher is likelier toxic.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        meter = _Meter(model)
        bias, *weights = model.weights
        for texts in batches:
            sums = [bias + sum(a * b for a, b in zip(weights, meter.features(t), strict=True)) for t in utf8(texts)]
            yield pa.array(probability(np.array(sums, float)), pa.float64())

    return score(text)
