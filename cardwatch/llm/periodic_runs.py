"""Find stretches of a text that repeat the same words over and over.

A run is a stretch whose words equal those one period earlier. Every long
enough run holds two equal word sequences one period apart, so pairs of equal
sequences in one text are the seeds. Each seed is extended to both sides along
its distance; a table of how far each distance has been covered skips the other
seeds of the same run.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,kept:string>"


def sequence_names(words: np.ndarray, seed: int) -> dict[int, np.ndarray]:
    """For each sequence length, a number at every word; equal numbers mean equal sequences from there.

    The lengths lead to ``seed`` and then double while any sequence repeats. Each
    length is named from two overlapping sequences of half the length.
    """
    lengths = [seed]
    while lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))
    names, n = {1: words}, len(words)
    while lengths[-1] <= n:
        for length in lengths:
            if length not in names:
                half = names[-(-length // 2)]
                pairs = half[:n - length + 1] * n + half[length // 2:]
                names[length] = np.unique(pairs, return_inverse=True)[1].reshape(-1)
        last = names[lengths[-1]]
        if last.max() + 1 == len(last):
            break
        lengths.append(2 * lengths[-1])
    return names


def seed_pairs(names: np.ndarray, length: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and starts of equal sequences that are ``nearest`` to 2 * ``length`` - 1 words apart.

    A sequence of one short cycle, such as a single word over and over, occurs at
    many places close together. Of such a cluster only the first place is paired
    with the places before it. This still meets every run, because where a run
    begins or ends with a cluster its period leads to a first place, and it keeps
    the pairs in proportion to the text.
    """
    at = np.argsort(names, kind="stable")
    key = names[at] * len(names) + at
    again = np.append(False, names[at][1:] == names[at][:-1])
    gap = np.append(0, np.diff(at))
    close = again & (2 * gap <= length)
    low = np.searchsorted(key, key - np.minimum(at, 2 * length - 1))
    many = np.where(close | ~again, 0, np.searchsorted(key, key - nearest, "right") - low).clip(0)
    earlier = at[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
    lag = np.repeat(at, many) - earlier
    inside = close & (gap >= nearest)
    return np.append(lag, gap[inside]), np.append(earlier, (at - gap)[inside])


def periodic_runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period.

    A run has at least ``shortest`` words and two periods, and no neighbouring
    word continues it.
    """
    if len(words) < shortest:
        return []
    seed = -(-shortest // 2)  # words that any run shares with itself one period later
    numbers: dict[str, int] = {}
    names = sequence_names(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), seed)
    longest_first = sorted(names, reverse=True)

    def equal_words(i: int, j: int, back: bool) -> int:
        """How many words from (or before) ``i`` equal those at ``j``."""
        n = 0
        for k in longest_first:
            a, b = (i - n - k, j - n - k) if back else (i + n, j + n)
            if a >= 0 and b < len(names[k]) and names[k][a] == names[k][b]:
                n += k
        return n

    lags, starts = (np.concatenate(part) for part in zip(
        *(seed_pairs(names[k], k, k if k > seed else 1) for k in names if k >= seed)))
    order = np.lexsort((starts, lags))
    covered: dict[int, int] = {}
    runs: dict[tuple[int, int], int] = {}
    for lag, i in zip(lags[order].tolist(), starts[order].tolist()):
        if i < covered.get(lag, 0):
            continue
        start, covered[lag] = i - equal_words(i, i + lag, True), i + equal_words(i, i + lag, False)
        length = covered[lag] - start + lag
        if length >= max(shortest, 2 * lag):
            runs.setdefault((start, length), lag)  # distances ascend, so the smallest period stays
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_cycles(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words left when each run keeps only its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [w for w, d in zip(words, np.cumsum(depth)) if not d] if runs else words


def with_periodic_runs(docs: DataFrame, text: str = "text", shortest: int = 12, into: str = "periodic") -> DataFrame:
    """``docs`` with the periodic runs of each text in column ``into``.

    ``into`` holds the number of words, the runs (start, length and period, in
    words) and the text without repeated cycles, its words joined by one space.
    Each text is searched whole and by itself, in time about in proportion to its
    length. Null and empty texts have no words and no runs. Repeated rows each
    get the same result. Other columns stay; an earlier column ``into`` is replaced.
    """
    @F.pandas_udf(RUNS)
    def search(texts: pd.Series) -> pd.DataFrame:
        found = []
        for value in texts:
            words = WORD.findall(value or "")
            runs = periodic_runs(words, shortest)
            found.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                          " ".join(without_cycles(words, runs))))
        return pd.DataFrame(found, columns=["n_words", "runs", "kept"])

    return docs.withColumn(into, search(F.col(text)))
