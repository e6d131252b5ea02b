"""Exact search for the vectors with the highest inner products.

Each vector is also kept as small cells of one byte a component. A scan of the
cells gives bounds for every product. Only vectors whose bounds leave them a
chance are read in full, the most promising first, until no other can be among
the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.session import checkpoint_root

BOUNDS = pa.schema([("query", pa.int64()), ("kept", pa.int64()), ("first_id", pa.int64()), ("most", pa.int64())])


def whole_numbers(vectors: DataFrame, scale: float = 1.0) -> DataFrame:
    """Distinct ``vec_id`` and ``vector``, each component multiplied by ``scale`` and rounded down.

    Vectors that are null or hold null or non-finite components are left out, and so are null IDs.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).distinct()


def possible(least: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
    """Which columns may be among the ``k`` highest of each row, given bounds; equal products go to earlier columns."""
    if least.shape[1] <= k:
        return np.ones(least.shape, bool)
    edge = np.partition(least, -k, axis=1)[:, [-k]]
    above = (least > edge).sum(1, keepdims=True)
    last = (np.cumsum(least == edge, axis=1) == k - above).argmax(1)[:, None]
    return (most > edge) | ((most == edge) & (np.arange(least.shape[1]) <= last))


def scan_cells(held: pa.Table, asked: pa.Table, k: int, at_once: int = 2_000_000) -> pa.Table:
    """The vectors that may be among the ``k`` best of each query, with the most that their product can be."""
    def numbers(table: pa.Table, name: str) -> np.ndarray:
        column = table.column(name).combine_chunks()
        return column.flatten().to_numpy().reshape(len(column), -1) if pa.types.is_list(column.type) else column.to_numpy()

    if not len(held) or not len(asked):
        return BOUNDS.empty_table()
    held = held.sort_by("first_id")
    cells, step = numbers(held, "cells").astype(np.float64), numbers(held, "step")
    ids, kept, queries = numbers(held, "first_id"), numbers(held, "kept"), numbers(asked, "query")
    found, rows = [], max(1, at_once // len(held))
    for at in range(0, len(asked), rows):
        q = numbers(asked.slice(at, rows), "vector")
        near = (q.astype(np.float64) @ cells.T).astype(np.int64) * step
        most = near + np.maximum(q, 0).sum(1)[:, None] * (step - 1)
        least = near + np.minimum(q, 0).sum(1)[:, None] * (step - 1)
        row, column = np.nonzero(possible(least, most, k))
        found.append(pa.table([queries[at + row], kept[column], ids[column], most[row, column]], schema=BOUNDS))
    return pa.concat_tables(found)


def product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, group_rows: int = 200_000,
                     query_rows: int = 50_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables are made by ``whole_numbers``. Equal products rank by ID, and a
    query never finds its own ID. Repeated rows count once; an ID with several
    vectors is searched and found once for each. Only vectors of one length meet.
    Products must stay below 2^53.

    Equal vectors are kept once, with the ``k`` + 1 smallest of their IDs, which is
    all that a query can need. Cells are scanned in groups of about ``group_rows``
    vectors by ``query_rows`` queries, so no task holds more.
    """
    checkpoint_root(vectors.sparkSession)
    wanted = k + 1  # one may be the query's own
    copies = Window.partitionBy("vector").orderBy("vec_id")
    largest = F.array_max(F.transform("vector", F.abs))
    step = F.coalesce(F.expr("1 + largest div 128"), F.lit(1).cast("long"))
    kept = (vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= wanted)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .select(F.monotonically_increasing_id().alias("kept"), "vector", "ids").checkpoint())
    asked = queries.select(F.monotonically_increasing_id().alias("query"), "vec_id", "vector").checkpoint()
    groups, blocks = max(1, -(-kept.count() // group_rows)), max(1, -(-asked.count() // query_rows))

    cells = kept.withColumn("largest", largest).withColumn("step", step).select(
        F.size("vector").alias("length"), F.pmod(F.xxhash64("kept"), F.lit(groups)).alias("group"),
        F.expr(f"explode(sequence(0L, {blocks - 1}L))").alias("block"), "kept", "step",
        F.col("ids")[0].alias("first_id"),
        F.transform("vector", lambda x: F.floor(x / F.col("step")).cast("tinyint")).alias("cells"))
    spread = asked.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"),
                          F.expr(f"explode(sequence(0L, {groups - 1}L))").alias("group"), "query", "vector")
    keys = ["length", "group", "block"]
    bounds = cells.groupBy(keys).cogroup(spread.groupBy(keys)).applyInArrow(
        lambda held, block: scan_cells(held, block, wanted), "query long, kept long, first_id long, most long")
    order = Window.partitionBy("query").orderBy(F.desc("most"), "first_id")
    bounds = bounds.withColumn("nth", F.row_number().over(order)).checkpoint()

    def read(chosen: DataFrame) -> DataFrame:
        exact = chosen.select("query", "kept").join(kept, "kept").join(
            asked.select("query", F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query")
        return exact.select("query", "query_id", "ids", product("vector", "asked").alias("score"))

    first = read(bounds.filter(F.col("nth") <= wanted)).checkpoint()
    reached = first.groupBy("query").agg(F.min("score").alias("reached"))
    rest = read(bounds.filter(F.col("nth") > wanted).join(reached, "query").filter("most >= reached"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("vec_id", F.explode("ids")).filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
