"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardwatch.session import checkpoint_root


def _hub_edges(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node it can see."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.filter(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _leaf_edges(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them. Every edge has a > b."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter(F.col("b") > F.col("low")).select(F.col("b").alias("a"),
                                                                            F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Each node that has an edge, with the smallest node it can reach.

    Alternates two steps that replace edges by edges to smaller nodes until
    only stars remain. The number of passes grows with the logarithm of the
    longest chain, so there is no limit on a chain's length, and no step holds
    a node's neighbours together: both are minimums and joins. Edges with a
    null end and loops are ignored, except that a loop's node is returned.
    Returns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    known = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    loops = known.filter(F.col("a") == F.col("b"))
    stars = known.filter(F.col("a") > F.col("b"))

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()

    before = state(stars)
    while before[0]:
        stars = _leaf_edges(_hub_edges(stars)).checkpoint()
        after = state(stars)
        if after == before:
            break
        before = after
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(roots).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))
