"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority vote of the same bit in the
hashes of its word shingles; texts that share most shingles differ in few bits.
Linked texts are found without comparing all pairs: the 64 bit positions are
split into groups, and two fingerprints within the allowed distance must be
close in at least one group. Bits that vary together share a group, and each
group gets its own threshold, chosen so that the expected number of candidates
and probes is smallest.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from cardwatch.operators.components import connected_components
from cardwatch.session import checkpoint_root

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of one text as an unsigned number; 0 without any word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(last, start + SHINGLES_AT_ONCE)
        runs = (words[start + k:stop + k] for k in range(shingle)) if len(words) >= shingle else ([w] for w in words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(HASH_SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """``docs`` with a signed 64-bit fingerprint of each text in column ``into``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, fingerprint(F.col(text)))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many fingerprints set both."""
    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(values)
        yield pd.DataFrame({"n": [n], "both": [total.ravel().tolist()]})

    parts = prints.mapInPandas(count, "n long, both array<double>")
    total = F.transform(F.sequence(F.lit(0), F.lit(BITS * BITS - 1)), lambda i: F.lit(0.0))
    row = parts.agg(F.sum("n"), F.reduce(
        F.collect_list("both"), total, lambda acc, x: F.zip_with(acc, x, lambda p, q: p + q))).first()
    return row[0] or 0, np.array(row[1]).reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bit positions so that bits which vary together share a group."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for size in [BITS // groups + (k < BITS % groups) for k in range(groups)]:
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        out.append(sorted(group))
    return out


def _within(differ: np.ndarray) -> np.ndarray:
    """Chance that at most 0, 1, 2 ... of the bits differ, from each bit's own chance."""
    chance = np.array([1.0])
    for p in differ:
        chance = np.append(chance * (1 - p), 0) + np.append(0, chance * p)
    return np.cumsum(chance)


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, at the least expected work.

    Two fingerprints within ``distance`` are within its threshold in at least
    one group if the thresholds sum to ``distance - groups + 1``; a threshold of
    -1 skips a group. For each number of groups, dynamic programming shares the
    sum out by the expected number of candidate pairs and probes.
    """
    n = max(n, 2)
    share = np.diag(both) / n
    best = (np.inf, [])
    for groups in range(1, distance + 3):
        parts = group_bits(n, both, groups)
        goal = distance - groups + 1
        table = {0: (0.0, [])}
        for part in parts:
            near = _within(2 * share[part] * (1 - share[part]))
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in table.items():
                for t in range(-1, min(distance, 2) + 1):
                    probes = sum(comb(len(part), k) for k in range(t + 1))
                    more = cost + (n * probes + n * n / 2 * near[t] if t >= 0 else 0)
                    if spent + t not in step or more < step[spent + t][0]:
                        step[spent + t] = (more, [*chosen, t])
            table = step
        if goal in table and table[goal][0] < best[0]:
            best = (table[goal][0], [(p, t) for p, t in zip(parts, table[goal][1]) if t >= 0])
    return best[1]


def _masks(width: int, threshold: int) -> list[int]:
    """All ways to flip at most ``threshold`` of ``width`` bits."""
    return [sum(1 << j for j in flip) for t in range(threshold + 1) for flip in combinations(range(width), t)]


def _flipped(group: int):
    return lambda mask: F.struct(F.lit(group).alias("group"), F.col(f"v{group}").bitwiseXOR(
        mask.cast("long")).alias("value"))


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of different fingerprints in column ``fp`` at most ``distance`` bits apart."""
    n, both = bit_statistics(prints)
    plan = plan_probes(n, both, distance)
    # The bits of each group, gathered to one number, are computed once per fingerprint.
    values = prints.select("fp", *(
        sum(F.shiftleft(F.shiftrightunsigned("fp", b).bitwiseAND(F.lit(1)), j) for j, b in enumerate(bits)).alias(f"v{k}")
        for k, (bits, _) in enumerate(plan)))

    def keys(name: str, near: bool) -> DataFrame:
        lists = [F.transform(F.lit(_masks(len(bits), threshold if near else 0)), _flipped(k))
                 for k, (bits, threshold) in enumerate(plan)]
        return values.select(F.col("fp").alias(name), F.explode(F.concat(*lists)).alias("key")).select(name, "key.*")

    known, asked = keys("a", False), keys("b", True)
    return (known.join(asked, ["group", "value"])
            .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: its ID, fingerprint and group.

    Texts are linked when their fingerprints differ in at most ``distance``
    bits, and a group holds all texts reachable over links. ``component_id`` is
    its smallest ID. Copies share a fingerprint and are handled as one node, so
    a text with a million copies costs one row after the first grouping. A null
    or blank text has fingerprint 0 and is linked like any other; rows with a
    null ID are returned, but never name a group that has an ID. An empty table
    gives an empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ids = with_fingerprint(ids, shingle=shingle, into="fp").select("doc_id", "fp").checkpoint()
    prints = ids.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(prints.select("fp"), distance)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    joined = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("fp", "component_id")
    return ids.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
