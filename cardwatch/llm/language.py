"""Language of a text from a small convolutional network over its bytes.

Filters of two, three and four bytes slide over windows of fixed length; each
keeps its strongest response, and a softmax layer weighs these. A text is cut
into windows from start to end, and its languages' log chances are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
WINDOWS_AT_ONCE = 256


def windows_of(text: str) -> np.ndarray:
    """The lower-cased text's bytes in rows of WINDOW; rows overlap by the widest filter, the last is padded."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    step = WINDOW - max(WIDTHS) + 1
    rows = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.full((rows - 1) * step + WINDOW, 32, np.uint8)
    padded[:len(data)] = data[:len(padded)]
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


@dataclass(frozen=True)
class LanguageModel:
    names: list
    filters: list  # per width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[tuple]:
        """Responses by pairs of bytes, so that a filter of four bytes needs two look-ups."""
        out = []
        for f in self.filters:
            pair = (f[0][:, None] + f[1][None, :]).reshape(65536, FILTERS).T.astype(np.float32).copy()
            rest = None if len(f) == 2 else f[2].T.astype(np.float32).copy() if len(f) == 3 else (
                f[2][:, None] + f[3][None, :]).reshape(65536, FILTERS).T.astype(np.float32).copy()
            out.append((len(f), pair, rest))
        return out

    def log_chances(self, windows: np.ndarray, tables: list[tuple]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.uint16) * 256 + windows[:, 1:]
        best = []
        for width, pair, rest in tables:
            last = WINDOW - width + 1
            for k in range(FILTERS):
                r = pair[k].take(pairs[:, :last])
                if rest is not None:
                    r += rest[k].take(windows[:, 2:] if width == 3 else pairs[:, 2:])
                best.append(r.max(1))
        z = np.maximum(np.array(best).T, 0) @ self.weights + self.bias
        z -= z.max(1, keepdims=True)
        return z - np.log(np.exp(z).sum(1, keepdims=True))


def fit_language(texts: list[str], names: list[str], epochs: int = 12, batch: int = 64, seed: int = 3) -> LanguageModel:
    """Train on the windows of short labelled texts with Adam."""
    rng = np.random.default_rng(seed)
    listed = sorted(set(names))
    x = [windows_of(t)[:1] for t in texts]
    x, y = np.concatenate(x) if x else np.zeros((0, WINDOW), np.uint8), np.array([listed.index(n) for n in names], int)
    n_out = FILTERS * len(WIDTHS)
    w = [rng.normal(0, 0.3, (k, 256, FILTERS)) for k in WIDTHS] + [rng.normal(0, 0.2, (n_out, len(listed))),
                                                                  np.zeros(len(listed))]
    m, v, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(epochs if len(listed) > 1 else 0):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            rows, step = x[part], step + 1
            best, places = [], []
            for f in w[:len(WIDTHS)]:
                last = WINDOW - len(f) + 1
                r = sum(f[j][rows[:, j:j + last]] for j in range(len(f)))
                places.append(r.argmax(1))
                best.append(r.max(1))
            pooled = np.concatenate(best, 1)
            h = np.maximum(pooled, 0)
            z = h @ w[-2] + w[-1]
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(part)), y[part]] -= 1
            p /= len(part)
            back = (p @ w[-2].T) * (pooled > 0)
            grads = []
            for k, f in enumerate(w[:len(WIDTHS)]):
                g, d = np.zeros_like(f), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(f)):
                    seen = np.take_along_axis(rows, places[k] + j, 1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)[None, :]), d)
                grads.append(g)
            for k, grad in enumerate([*grads, h.T @ p, p.sum(0)]):
                m[k], v[k] = 0.9 * m[k] + 0.1 * grad, 0.99 * v[k] + 0.01 * grad ** 2
                w[k] = w[k] - 0.01 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(listed, w[:len(WIDTHS)], w[-2], w[-1])


def learn_language(docs: DataFrame, texts: int = 1000) -> LanguageModel:
    """Learn from one window of each of at most ``texts`` documents a language, with ``doc_id``, ``text`` and ``lang``.

    So a rare language is learnt from as many texts as a common one, if it has
    them. The sample follows a hash of the ID, and so does the place of the window
    in its document. Rows without text or language are left out.
    """
    place = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    known = docs.select("doc_id", "lang", "text").dropna().filter("text rlike '\\\\p{L}'").select(
        "lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("text"), F.xxhash64("doc_id", "text").alias("at"))
    # About twice as many rows of each language are taken where they are read; the first by hash are used.
    share = known.groupBy("lang").agg((2 * texts / F.approx_count_distinct("at")).alias("share"))
    near = known.join(F.broadcast(share), "lang").filter(
        (F.col("share") >= 1) | (F.col("at") <= F.col("share") * 2.0 ** 64 - 2.0 ** 63))
    rows = near.select("at", "lang", "text").distinct().toPandas().sort_values(["at", "lang", "text"])
    rows = rows[rows.groupby("lang").cumcount() < texts]
    return fit_language(rows["text"].tolist(), rows["lang"].tolist())


def text_language(text: str | None, model: LanguageModel, tables: list[tuple]) -> tuple[str, float]:
    """Most likely language and its chance; ``und`` and 0 without any letter."""
    if not model.names or not text or not any(map(str.isalpha, text)):
        return "und", 0.0
    windows, total = windows_of(text), np.zeros(len(model.names))
    for k in range(0, len(windows), WINDOWS_AT_ONCE):
        total += model.log_chances(windows[k:k + WINDOWS_AT_ONCE], tables).sum(0)
    chance = np.exp(total / len(windows) - (total / len(windows)).max())
    k = int(chance.argmax())
    return model.names[k], float(chance[k] / chance.sum())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct of ``name`` and ``score`` (0 to 1) in ``into``; null texts are ``und``."""
    @F.pandas_udf("struct<name:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tables = model.tables()
        return pd.DataFrame([text_language(t, model, tables) for t in texts], columns=["name", "score"])

    return docs.withColumn(into, predict(F.col(text)))
