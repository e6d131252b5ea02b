"""Iterative graph jobs: connected client groups and fraud-risk spreading.

Both iterate joins and aggregations until nothing changes. Each round's state
is written to the session's shared checkpoint folder, so lineage stays one
round long and a lost executor recomputes at most a round.
The convergence test is a single small query per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardwatch.operators.components import connected_components
from cardwatch.session import stored


def client_links(clients: DataFrame) -> DataFrame:
    """(client_id, key) pairs: a client links to its passport and its phone, when not null."""
    by_passport = clients.filter(F.col("passport_num").isNotNull()).select(
        "client_id", F.concat(F.lit("passport:"), F.col("passport_num")).alias("key"))
    by_phone = clients.filter(F.col("phone").isNotNull()).select(
        "client_id", F.concat(F.lit("phone:"), F.col("phone")).alias("key"))
    return by_passport.unionByName(by_phone)


def connected_groups(clients: DataFrame) -> DataFrame:
    """Clients linked by a shared passport or phone, directly or over any number of others.

    ``group_id`` is the group's smallest client ID. The passes grow with the
    logarithm of the longest chain, and a key shared by a huge number of
    clients is reduced inside each map task.
    """
    links = client_links(clients).withColumn("client", F.concat(F.lit("client:"), "client_id"))
    found = connected_components(links, "client", "key").withColumnRenamed("node", "client")
    ids = clients.select("client_id", F.concat(F.lit("client:"), "client_id").alias("client")).join(found, "client", "left")
    ids = ids.select("client_id", F.coalesce("component", "client").alias("component"))
    groups = ids.groupBy("component").agg(F.min("client_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return ids.join(groups, "component").select("client_id", "group_id", "group_size")


def card_terminal_edges(facts: DataFrame) -> DataFrame:
    """Weighted card-terminal edges: number of transactions between them (pre-aggregated)."""
    return (facts.filter(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
            .groupBy("card_num", "terminal").agg(F.count(F.lit(1)).cast("double").alias("w")))


# Up to so many terminals, every task gets all their risks (two numbers each).
SMALL_TABLE = 5_000_000


def spread_risk(edges: DataFrame, seeds: DataFrame, restart: float = 0.5, tolerance: float = 1e-6,
                max_rounds: int = 1000) -> DataFrame:
    """Spread risk from seed cards over the card-terminal graph until it settles.

    A terminal's risk is the weighted mean risk of the cards used there; a
    card's risk is ``restart`` times its seed value (1 for a flagged card) plus
    the rest times the weighted mean risk of its terminals. This is a random
    walk with restart on the bipartite graph; it contracts, so the scores
    converge, and they stay within [0, 1].

    The edges are dealt out by card once and stay in place. A round sends the
    terminals' risks to them and only sums per terminal back.
    Returns ``node_type``, ``node_id``, ``risk``, ``flagged`` and ``rounds``.
    """
    by_card = Window.partitionBy("card_num")
    flagged = seeds.select("card_num", F.lit(1.0).alias("seed")).distinct()
    links = edges.join(flagged, "card_num", "left").select(
        "card_num", "terminal", "w", F.coalesce("seed", F.lit(0.0)).alias("seed"), F.sum("w").over(by_card).alias("card_w")).persist()

    def beside(terminals: DataFrame) -> DataFrame:
        return links.join(F.broadcast(terminals) if terminals.count() <= SMALL_TABLE else terminals, "terminal")

    def card_risk(total: Column) -> Column:
        return F.lit(restart) * F.col("seed") + F.lit(1 - restart) * total / F.col("card_w")

    def terminal_risk(card: str) -> Column:
        return (F.sum(F.col("w") * F.col(card)) / F.sum("w")).alias("risk")

    known = stored(links.groupBy("terminal").agg(terminal_risk("seed")), "terminal_risk")
    for rounds in range(1, max_rounds + 1):
        old = F.col("seed") if rounds == 1 else card_risk(F.sum(F.col("w") * F.col("before")).over(by_card))
        cards = beside(known).select("terminal", "w", old.alias("old"), card_risk(F.sum(F.col("w") * F.col("risk")).over(by_card)).alias("new"))
        after = cards.groupBy("terminal").agg(terminal_risk("new"), F.bool_or(F.abs(F.col("new") - F.col("old")) >= tolerance).alias("moving"))
        after = stored(after.join(known.select("terminal", F.col("risk").alias("before")), "terminal"), "terminal_risk")
        if after.filter("moving").isEmpty():
            break
        known = after
    else:
        raise RuntimeError(f"risk did not settle within {tolerance} in {max_rounds} rounds")
    scores = beside(known).groupBy("card_num").agg(
        F.max("seed").alias("seed"), F.max("card_w").alias("card_w"), F.sum(F.col("w") * F.col("risk")).alias("total"))
    card_rows = stored(scores.select(F.lit("card").alias("node_type"), F.col("card_num").alias("node_id"),
                                     card_risk(F.col("total")).alias("risk"), (F.col("seed") > 0).alias("flagged")), "card_risk")
    links.unpersist()
    term_rows = after.select(F.lit("terminal").alias("node_type"), F.col("terminal").alias("node_id"), "risk",
                             F.lit(False).alias("flagged"))
    return card_rows.unionByName(term_rows).withColumn("rounds", F.lit(rounds))
