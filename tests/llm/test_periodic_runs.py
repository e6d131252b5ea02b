"""Periodic runs against a comparison of every distance, on small made-up texts."""

import time

import numpy as np
import pytest

from cardwatch.llm import periodic_runs


def plain_runs(words, shortest):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[lag:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + lag >= max(shortest, 2 * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def texts(rng):
    """Short alphabets, cycles inside cycles, and single words over and over."""
    for _ in range(400):
        yield rng.choice(list("abc"[:rng.integers(1, 4)]), rng.integers(0, 60)).tolist()
    for _ in range(400):
        word = rng.choice(list("ab"), rng.integers(1, 12)).tolist()
        parts = [word * int(rng.integers(1, 12)) + rng.choice(list("abc"), rng.integers(0, 3)).tolist()
                 for _ in range(rng.integers(1, 4))]
        yield sum(parts, []) * int(rng.integers(1, 4))


@pytest.mark.parametrize("shortest", [12, 7, 2])
def test_runs_equal_all_distances(shortest):
    for words in texts(np.random.default_rng(shortest)):
        assert periodic_runs.periodic_runs(words, shortest) == plain_runs(words, shortest), words


def test_long_texts_take_seconds():
    rng = np.random.default_rng(1)
    prose = rng.integers(0, 5000, 150_000).astype(str).tolist()
    began = time.monotonic()
    for words in (["a"] * 300_000, ["a"] * 50_000 + ["b"] + ["a"] * 50_000, prose + prose, ["a", "b", "c"] * 100_000):
        assert len(periodic_runs.periodic_runs(words)) in (1, 2)
    assert time.monotonic() - began < 60


def test_texts_keep_one_cycle(spark):
    rows = [(1, "x  " + "a b c\n" * 5 + "end", "s"), (2, None, "s"), (3, " \t ", "s"), (1, "one two", "s"),
            (None, "é " * 12, "s"), (5, "y " * 11, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r["doc_id"], r["periodic"]["n_words"], [tuple(x) for x in r["periodic"]["runs"]], r["periodic"]["kept"])
           for r in periodic_runs.with_periodic_runs(docs).collect()]
    assert got == [(1, 17, [(1, 15, 3)], "x a b c end"), (2, 0, [], ""), (3, 0, [], ""), (1, 2, [], "one two"),
                   (None, 12, [(0, 12, 1)], "é"), (5, 11, [], " ".join("y" * 11))]
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0
