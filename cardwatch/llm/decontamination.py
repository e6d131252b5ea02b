"""Find passages of benchmark items in documents.

Every run of ``window`` consecutive item words is a search pattern. The search
reads a document in jumps: a table tells from the last two words under the
window how far it can move without missing a pattern (Wu-Manber search, with
words as symbols). Only where no jump is possible are the patterns that end in
these words compared with the document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HITS = "struct<n_words:bigint,words:array<struct<start:int,stop:int>>,items:array<string>>"


def words_of(text: str | None) -> list[str]:
    """Words of letters, digits and characters beyond ASCII; only A-Z is lower-cased."""
    return WORD.findall((text or "").translate(UPPER))


class PatternTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, pattern: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            part = pattern[end - self.block:end]
            self.jump[part] = min(self.jump.get(part, self.length), self.length - end)
        self.ending[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def search(self, words: list[str]):
        """Start and items of every occurrence, from left to right."""
        longest, block, length, jump = self.length - self.block + 1, self.block, self.length, self.jump
        at, n = length, len(words)
        while at <= n:
            tail = tuple(words[at - block:at])
            step = jump.get(tail, longest)
            if not step:
                items = self.ending[tail].get(tuple(words[at - length:at]))
                if items:
                    yield at - length, items
                step = 1
            at += step


def pattern_tables(items, window: int) -> list[PatternTable]:
    """One table per pattern length: ``window``, and the shorter lengths of whole short items."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, PatternTable(length)).add(tuple(words[start:start + length]), item)
    return list(tables.values())


def find_passages(text: str | None, tables: list[PatternTable]) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, the runs of words inside occurrences (end exclusive), and the items found."""
    words, found, items = words_of(text), [], set()
    for table in tables:
        for start, which in table.search(words):
            found.append((start, start + table.length))
            items |= which
    return len(words), merged(found), items


def merged(runs) -> list[tuple[int, int]]:
    """Join runs that overlap or touch."""
    out: list[list[int]] = []
    for start, stop in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [tuple(r) for r in out]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                        into: str = "hits", block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (``item_id``, ``text``) in column ``into``.

    ``into`` holds the document's number of words, the runs of words that lie
    inside an occurrence, and the sorted IDs of the items found. The benchmark
    is searched in blocks of about ``block_chars`` characters, so what is sent
    to the executors at once has a fixed size however many items there are; each
    block adds to the hits of those before. Null texts have no words, and items
    without words match nothing. An item with a null ID marks words but adds no
    ID. Documents keep their other columns.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    out = docs.withColumn(into, F.lit(None).cast(HITS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        search = _search_in(docs.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in rows]), window)
        out = out.withColumn(into, search(F.col(text), F.col(into)))
    return out


_ready: dict = {}


def _search_in(shared, window: int):
    """Column function that adds the hits of one broadcast block of items to the hits found before."""
    block = uuid4().hex

    @F.pandas_udf(HITS)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        if block not in _ready:  # built once in each Python worker
            _ready.clear()
            _ready[block] = pattern_tables(shared.value, window)
        found = []
        for value, runs, names in zip(texts, before["words"], before["items"]):
            n, new, items = find_passages(value, _ready[block])
            old = [] if runs is None else [(r["start"], r["stop"]) for r in runs]
            known = set() if names is None else set(names)
            found.append((n, [{"start": a, "stop": b} for a, b in merged([*old, *new])],
                          sorted(known | (items - {None}))))
        return pd.DataFrame(found, columns=["n_words", "words", "items"])

    return search
