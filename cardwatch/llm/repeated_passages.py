"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else. The texts are parsed into phrases at places that a rolling hash
picks from the content alone, so equal passages are parsed alike. Counting the
distinct phrases (the dictionary) settles most of the corpus: a phrase that
occurs twice is repeated as a whole, and one whose trigger occurs once is not
repeated at all. Only the suffixes of the remaining phrases, near the ends of
repeated passages, are ordered and compared. As only equality of their first
``length`` bytes matters, they are ordered by a 64-bit hash of these bytes.

Texts are worked on in shelves of a fixed size. A shelf sends each distinct
hash once, with its count, so a passage that half of all texts share costs a
row per shelf and not per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BLOCK = 1 << 20
PLACE = np.uint64(BLOCK - 1)
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
COUNTS = "bucket int, shelf int, hashes binary, counts binary"
FLAGS = "shelf int, hashes binary, counts binary"
_powers: list[np.ndarray] = []


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hash of any stretch of a block of bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        if not _powers:
            for base in (BASE, pow(BASE, -1, 2 ** 64)):
                steps = np.full(BLOCK + 1, base, np.uint64)
                steps[0] = 1
                _powers.append(np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * _powers[1][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * _powers[0][start])

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * _powers[0][:n])


@dataclass
class Phrases:
    """The phrases of one block: the window starts ``first`` to ``last`` that share a trigger."""

    hashes: RollingHash
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray  # hash of the trigger
    whole: np.ndarray  # hash of all bytes under the windows, and of the trigger's place in them


def parse(data: np.ndarray, ends: np.ndarray, length: int) -> Phrases:
    """Phrases of texts that lie one after another in ``data`` and end at ``ends``.

    The trigger of a window is the half-length stretch in it with the smallest
    hash, the leftmost if several have it.
    """
    half, hashes = length // 2, RollingHash(data)
    triggers = hashes.all_of(half)
    low = (triggers & ~PLACE) | np.arange(len(triggers), dtype=np.uint64)
    span, wanted = 1, length - half + 1
    while span * 2 <= wanted:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    low = np.minimum(low[:len(low) - (wanted - span)], low[wanted - span:])
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(len(data) + 1, np.int8)
    long = ends - starts >= length
    inside[starts[long]] += 1
    inside[ends[long] - length + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[:len(low)], dtype=np.int8))
    place = (low[at] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(at) else np.zeros(0, int)
    first, last, place = at[new], at[np.r_[new[1:], len(at)] - 1] if len(at) else at, place[new]
    shape = ((place - first) * BLOCK + (last - first)).astype(np.uint64)
    return Phrases(hashes, first, last, triggers[place] | np.uint64(1),
                   _mix(hashes.of(first, last + length) + _mix(shape + np.uint64(1))) & ~np.uint64(1))


def blocks_of(texts, length: int):
    """Pack texts into blocks: (bytes, ends of the pieces, [(text, offset of its piece)]).

    A text longer than a block is cut into pieces that overlap, so that every
    window lies in exactly one piece.
    """
    parts, held, size = [], [], 0
    for k, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        step = BLOCK - length
        for offset in range(0, max(1, len(data) - length + 1), step):
            piece = data[offset:offset + step + length - 1]
            if size + len(piece) > BLOCK and parts:
                yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), held
                parts, held, size = [], [], 0
            parts.append(piece)
            held.append((k, offset))
            size += len(piece)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), held


def _parsed(texts, length: int):
    for data, ends, held in blocks_of(texts, length):
        yield (parse(data, ends, length) if len(data) >= length else None), ends, held


def _summed(hashes: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with their summed counts."""
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h, c = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(h)
    h, c = h[order], c[order]
    new = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, int)
    return h[new], np.add.reduceat(c, new) if len(h) else c


def _dealt(shelf: int, hashes: np.ndarray, counts: np.ndarray, buckets: int) -> pd.DataFrame:
    """Sorted hashes cut into ranges, one row for each bucket."""
    edges = np.searchsorted(hashes, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    rows = [(b, shelf, h.tobytes(), c.astype(np.int64).tobytes()) for b, (h, c) in enumerate(zip(
        np.split(hashes, edges), np.split(counts, edges))) if len(h)]
    return pd.DataFrame(rows, columns=["bucket", "shelf", "hashes", "counts"])


def _known(flags: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _summed([np.frombuffer(h, np.uint64) for h in flags["hashes"]], [np.frombuffer(c, np.int64) for c in flags["counts"]])


def _count(known: tuple, hashes: np.ndarray) -> np.ndarray:
    """Occurrences in the corpus; hashes that no shelf was told about occur once."""
    if not len(known[0]):
        return np.ones(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known[0], hashes), len(known[0]) - 1)
    return np.where(known[0][at] == hashes, known[1][at], 1)


def _open(phrases: Phrases, known: tuple, length: int):
    """Which phrases repeat as a whole; the windows of phrases that may repeat in part, and whether they do already."""
    whole, trigger = _count(known, phrases.whole), _count(known, phrases.trigger)
    unsure = trigger > whole
    size = (phrases.last - phrases.first + 1)[unsure]
    starts = np.repeat(phrases.first[unsure] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(
        size) else np.zeros(0, int)
    return whole > 1, starts, phrases.hashes.of(starts, starts + length), np.repeat(whole[unsure] > 1, size)


def removed_runs(texts, phrases: tuple, windows: tuple, length: int) -> list[list[tuple[int, int]]]:
    """For each text, the maximal runs of bytes to remove (end exclusive)."""
    found: list[list] = [[] for _ in texts]
    for parsed, ends, held in _parsed(texts, length):
        if parsed is None:
            continue
        whole, starts, hashes, _ = _open(parsed, phrases, length)
        mark = np.zeros(int(ends[-1]) + 1, np.int32)
        np.add.at(mark, parsed.first[whole], 1)
        np.add.at(mark, parsed.last[whole] + length, -1)
        twice = starts[_count(windows, hashes) > 1]
        np.add.at(mark, twice, 1)
        np.add.at(mark, twice + length, -1)
        gone = np.r_[0, (np.cumsum(mark[:-1]) > 0).astype(np.int8), 0]
        # Pieces end where the next text starts, so runs are cut there.
        change = np.diff(gone)
        runs = np.c_[np.flatnonzero(change == 1), np.flatnonzero(change == -1)]
        begins = np.r_[0, ends[:-1]]
        for start, stop in runs:
            piece = int(np.searchsorted(ends, start, "right"))
            while piece < len(ends) and begins[piece] < stop:
                a, b = max(start, begins[piece]), min(stop, ends[piece])
                if a < b:
                    k, offset = held[piece]
                    found[k].append((int(a - begins[piece] + offset), int(b - begins[piece] + offset)))
                piece += 1
    out = []
    for runs in found:
        joined: list[list[int]] = []
        for start, stop in sorted(runs):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], stop)
            else:
                joined.append([start, stop])
        out.append([tuple(r) for r in joined])
    return out


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200,
                    shelf_chars: int = 8_000_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (runs of bytes) and ``kept`` (the other bytes).

    Texts count as UTF-8 bytes and a null text as empty. Passages never reach
    over the end of a text. A copied text of at least ``length`` bytes is removed
    in every copy. ``kept`` is binary, as a passage can end inside a character.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shelves = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // shelf_chars) + 1
    placed = rows.withColumn("shelf", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shelves)).cast("int"))

    def count_phrases(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = [], []
        for parsed, _, _ in _parsed(group["text"], length):
            if parsed is not None:
                h, c = _summed([parsed.trigger, parsed.whole], [np.ones(len(parsed.first), np.int64)] * 2)
                hashes.append(h)
                counts.append(c)
        return _dealt(key[0], *_summed(hashes, counts), shelves)

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        total, out = _known(group), []
        for shelf, hashes in zip(group["shelf"], group["hashes"]):
            h = np.frombuffer(hashes, np.uint64)
            c = _count(total, h)
            if (c > 1).any():
                out.append((shelf, h[c > 1].tobytes(), c[c > 1].tobytes()))
        return pd.DataFrame(out, columns=["shelf", "hashes", "counts"])

    def count_windows(key: tuple, group: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        known, hashes, counts = _known(flags), [], []
        for parsed, _, _ in _parsed(group["text"], length):
            if parsed is not None:
                _, _, h, twice = _open(parsed, known, length)
                h, c = _summed([h], [1 + twice.astype(np.int64)])
                hashes.append(h)
                counts.append(c)
        return _dealt(key[0], *_summed(hashes, counts), shelves)

    def remove(group: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        phrases, windows = (_known(flags[flags["step"] == s]) for s in (1, 2))
        out = []
        for doc, value, runs in zip(group["doc_id"], group["text"], removed_runs(group["text"], phrases, windows, length)):
            data = b"" if value is None else value.encode("utf-8", "surrogatepass")
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, len(data), [{"start": a, "stop": b} for a, b in runs], kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "removed", "kept"])

    by_shelf = placed.groupBy("shelf")
    phrases = by_shelf.applyInPandas(count_phrases, COUNTS).groupBy("bucket").applyInPandas(repeated, FLAGS)
    windows = (by_shelf.cogroup(phrases.groupBy("shelf")).applyInPandas(count_windows, COUNTS)
               .groupBy("bucket").applyInPandas(repeated, FLAGS))
    flags = phrases.withColumn("step", F.lit(1)).unionAll(windows.withColumn("step", F.lit(2)))
    kind = docs.schema[doc_id].dataType.simpleString()
    return by_shelf.cogroup(flags.groupBy("shelf")).applyInPandas(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
