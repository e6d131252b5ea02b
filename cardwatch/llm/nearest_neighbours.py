"""Approximate nearest neighbours by learnt partitions.

The neighbour graph of a sample is cut into equally large parts with few edges
between them. A small classifier learns which parts a vector's neighbours lie
in; it places every vector in one part and sends each query to its most
probable parts, where true distances rank the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from cardwatch.llm.training import thinned
from cardwatch.session import checkpoint_root


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer: chances of each part for each vector."""

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple

    def chances(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        z = np.maximum((x - self.centre) / self.spread @ w + b, 0) @ v + c
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int, block: int = 250) -> np.ndarray:
    """The k nearest other rows of each row."""
    k, norm, out = min(k, len(x) - 1), (x ** 2).sum(1), []
    for at in range(0, len(x), block):
        far = norm[None, :] - 2 * x[at:at + block] @ x.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out.append(np.argpartition(far, k - 1, 1)[:, :k].copy() if k else np.zeros((len(far), 0), int))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 12, seed: int = 1) -> np.ndarray:
    """Parts of nearly equal size that keep neighbours together.

    Starts from the nearest of ``parts`` random rows with room left, then moves
    rows to the part that holds most of their neighbours, while it has room.
    """
    rng = np.random.default_rng(seed)
    room = int(np.ceil(1.1 * len(x) / parts))
    seeds = x[rng.choice(len(x), parts, replace=False)]
    for _ in range(5):
        near = ((seeds ** 2).sum(1)[None, :] - 2 * x @ seeds.T).argmin(1)
        seeds = np.array([x[near == p].mean(0) if (near == p).any() else x[rng.integers(len(x))] for p in range(parts)])
    order = np.argsort((seeds ** 2).sum(1)[None, :] - 2 * x @ seeds.T, 1)
    part, size = np.empty(len(x), int), np.zeros(parts, int)
    for i in rng.permutation(len(x)):
        part[i] = next(p for p in order[i] if size[p] < room)
        size[part[i]] += 1
    for _ in range(sweeps if graph.shape[1] else 0):
        votes = np.zeros((len(x), parts), np.int32)
        for column in graph.T:
            np.add.at(votes, (np.arange(len(x)), part[column]), 1)
            np.add.at(votes, (column, part), 1)
        wish = votes.argmax(1)
        gain = votes[np.arange(len(x)), wish] - votes[np.arange(len(x)), part]
        moved = 0
        for i in np.argsort(-gain)[:max(1, len(x) // 4)]:
            if gain[i] > 0 and size[wish[i]] < room:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i], moved = wish[i], moved + 1
        if not moved:
            break
    return part


def fit_router(x: np.ndarray, parts: int, k: int = 10, hidden: int = 64, steps: int = 1500, seed: int = 1) -> Router:
    """Cut the sample's neighbour graph and learn the parts of each row and its neighbours."""
    centre, spread = (x.mean(0), x.std() + 1e-12) if len(x) else (0.0, 1.0)
    graph = neighbour_graph(x - centre, k) if len(x) > 1 else np.zeros((len(x), 0), int)
    parts = max(1, min(parts, len(x) // 20))
    dims = x.shape[1]
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, dims ** -0.5, (dims, hidden)), np.zeros(hidden), rng.normal(0, 0.1, (hidden, parts)), np.zeros(parts)]
    if parts == 1:
        return Router(centre, spread, tuple(w))
    part = balanced_parts(x - centre, graph, parts)
    goal = np.zeros((len(x), parts))
    for column in [np.arange(len(x)), *graph.T]:
        np.add.at(goal, (np.arange(len(x)), part[column]), 1 / (1 + graph.shape[1]))
    scaled = (x - centre) / spread
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        h = np.maximum(scaled[rows] @ w[0] + w[1], 0)
        z = np.exp((z := h @ w[2] + w[3]) - z.max(1, keepdims=True))
        g = (z / z.sum(1, keepdims=True) - goal[rows]) / len(rows)
        back = g @ w[2].T * (h > 0)
        for i, grad in enumerate((scaled[rows].T @ back, back.sum(0), h.T @ g, g.sum(0))):
            m[i], v[i] = 0.9 * m[i] + 0.1 * grad, 0.999 * v[i] + 0.001 * grad ** 2
            w[i] = w[i] - 0.005 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(centre, spread, tuple(w))


def nearest_in(ids: np.ndarray, x: np.ndarray, asked: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of ``x`` for each query, by distance and then ID; a row never finds its own ID."""
    norm, found = (x ** 2).sum(1), []
    for query, vector in zip(asked, q):
        near = norm - 2 * (x @ vector) + vector @ vector
        near[ids == query] = np.inf
        if len(near) > k:
            # Products round differently from differences: keep all that could still tie, then measure them exactly.
            edge = np.partition(near, k - 1)[k - 1] + 1e-9 * (norm.max() + vector @ vector)
            keep = np.flatnonzero((near <= edge) & np.isfinite(near))
        else:
            keep = np.flatnonzero(np.isfinite(near))
        score = np.sqrt(((x[keep] - vector) ** 2).sum(1))
        order = np.lexsort((ids[keep], score))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[keep][order], "score": score[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int = 16, reach: float = 0.96,
                       sample: int = 10_000, group_rows: int = 20_000,
                       query_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. The router is fitted on at
    most ``sample`` vectors; every vector is indexed. A query visits its most
    probable parts until their chances sum to ``reach``, which is about the share of
    true neighbours found. Parts are split into
    groups of about ``group_rows`` vectors, so a part that holds most vectors,
    such as copies of one, is searched by many tasks. Queries are split into
    blocks of about ``query_rows``, and each group is searched once per block, so
    no task holds more of either, however large the tables are. Vectors that are null,
    zero, or hold null or non-finite components take no part, and neither do
    null IDs. Equal distances rank by ID.
    """
    checkpoint_root(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).filter(
            F.col("vec_id").isNotNull() & x.isNotNull()).filter(fine)

    # Arrow keeps the sample as plain numbers on the driver, without an object for each.
    found = usable(vectors).select(F.col("embedding").cast("array<float>"))
    chosen = (thinned(found, sample, "embedding").dropDuplicates()
              .orderBy(F.xxhash64("embedding")).limit(sample).toArrow().column(0).combine_chunks())
    x = chosen.flatten().to_numpy().reshape(len(chosen), -1) if len(chosen) else np.zeros((0, 1), np.float32)
    router = fit_router(x, parts)

    def routed(df: DataFrame, most: float) -> DataFrame:
        @F.pandas_udf("array<int>")
        def to_parts(batch: pd.Series) -> pd.Series:
            if not len(batch):
                return pd.Series([], dtype=object)
            chances = router.chances(np.stack(batch.to_numpy()))
            order = np.argsort(-chances, 1)
            total = np.cumsum(np.take_along_axis(chances, order, 1), 1)
            return pd.Series([row[:1 + int((t < most).sum())] for row, t in zip(order, total)])

        return df.withColumn("part", F.explode(to_parts("embedding")))

    indexed = routed(usable(vectors), 0.0).checkpoint()
    sizes = indexed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("groups"))
    group = F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int")
    wanted = usable(queries)
    blocks = max(1, -(-wanted.count() // query_rows))
    held = indexed.join(F.broadcast(sizes), "part").withColumn("group", group).drop("groups").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = routed(wanted, reach).join(F.broadcast(sizes), "part").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in(left["vec_id"].to_numpy(), np.stack(left["embedding"]), right["vec_id"].to_numpy(),
                          np.stack(right["embedding"]), k)

    found = held.groupBy("part", "group", "block").cogroup(asked.groupBy("part", "group", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
