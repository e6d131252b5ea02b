"""Text quality learnt from trusted good texts and unlabelled ones.

There are no bad examples: the classifier minimises the risk estimated from
good texts, unlabelled texts and the share of good texts among these. The part
of the risk that stands for bad texts is kept from going below zero, without
which a flexible classifier would overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

CHARACTERS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 10, 13, 32),
              "stop": b".,", "shout": b"!?", "symbol": b"#$%&*+=@\\^_~<>{}[]", "bar": b"|/", "wide": range(128, 256)}
CLASS_OF = np.zeros((256, len(CHARACTERS)))
for column, codes in enumerate(CHARACTERS.values()):
    CLASS_OF[list(codes), column] = 1
N_FEATURES = len(CHARACTERS) + 7


def text_features(text: str | None) -> np.ndarray:
    """Shares of character classes, and how long, varied and repetitive the words and lines are."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(N_FEATURES)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASS_OF / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    starts = len({w[:3] for w in words})
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return np.r_[shares, np.log1p(n), len(data) / n / 10, len(set(words)) / n, starts / n ** 0.5 / 10, repeated / n,
                 len(set(lines)) / len(lines), np.log1p(len(data) / len(lines))]


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple
    prior: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Above zero for good texts."""
        inner, bias, outer, base = self.layers
        return np.tanh(np.clip((x - self.centre) / self.spread, -8, 8) @ inner + bias) @ outer + base


def _train(good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int, steps: int, seed: int):
    """Adam on the non-negative risk with the sigmoid loss."""
    rng = np.random.default_rng(seed)
    size = good.shape[1]
    w = [rng.normal(0, size ** -0.5, (size, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        x = np.r_[good[rng.integers(0, len(good), 256)], mixed[rng.integers(0, len(mixed), 512)]]
        h = np.tanh(x @ w[0] + w[1])
        p = 1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30)))
        slope = p * (1 - p)
        is_good = np.arange(len(x)) < 256
        # Loss as a bad text is p, as a good text 1 - p.
        bad_risk = p[~is_good].mean() - prior * p[is_good].mean()
        bad_part = np.where(is_good, -prior / 256, 1 / 512) * slope
        good_part = np.where(is_good, -prior / 256, 0) * slope
        g = good_part + bad_part if bad_risk >= 0 else -bad_part
        back = np.outer(g, w[2]) * (1 - h * h)
        for k, grad in enumerate((x.T @ back, back.sum(0), h.T @ g, np.array([g.sum()]))):
            grad = grad + 1e-5 * w[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * grad, 0.999 * v[k] + 0.001 * grad ** 2
            w[k] = w[k] - 0.01 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(w)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the mixed ones, from margins of texts that trained no classifier.

    Above a high margin nearly all texts are good, so there the mixed texts are
    as frequent as the good ones times their share. The smallest ratio counts:
    too small a share costs less than one so large that nothing is left for bad texts.
    """
    cuts = np.quantile(good, np.linspace(0.05, 0.5, 10))
    return float(np.clip(min((mixed >= c).mean() / (good >= c).mean() for c in cuts), 0.05, 0.98))


def fit_quality(good: np.ndarray, mixed: np.ndarray, hidden: int = 16, steps: int = 3000, seed: int = 5) -> QualityModel:
    """Fit on feature rows of good and of unlabelled texts; without either, every text scores 0.5."""
    if not len(good) or not len(mixed):
        size = N_FEATURES
        return QualityModel(np.zeros(size), np.ones(size), (np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 0.5)
    rng = np.random.default_rng(seed)
    good, mixed = rng.permutation(good), rng.permutation(mixed)
    centre, spread = np.median(mixed, 0), mixed.std(0) + 1e-3
    scale = lambda x: np.clip((x - centre) / spread, -8, 8)
    first = QualityModel(centre, spread, _train(scale(good[::2]), scale(mixed[::2]), 0.5, hidden, steps // 3, seed), 0.5)
    prior = estimate_prior(first.margin(good[1::2]), first.margin(mixed[1::2])) if len(good) > 1 < len(mixed) else 0.5
    return QualityModel(centre, spread, _train(scale(good), scale(mixed), prior, hidden, steps, seed), prior)


def learn_quality(good: DataFrame, mixed: DataFrame) -> QualityModel:
    """Learn from bounded samples with a ``text`` column; only their features reach the driver."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = [np.array([r["x"] for r in df.select(features("text").alias("x")).collect()]) for df in (good, mixed)]
    return fit_quality(*rows)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``into``, 0.5 or more for good texts; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_features(t) for t in texts]).reshape(-1, N_FEATURES)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.margin(x), -30, 30))))

    return docs.withColumn(into, score(F.col(text)))
