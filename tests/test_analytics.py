"""Graph, model and recomputation jobs: brute-force and held-out checks."""

import numpy as np

from cardwatch.operators import graph


def test_linked_groups_chain(spark):
    # Made-up clients: 1-2 share a passport, 2-3 a phone, 3-4 a passport; 5 stands alone.
    rows = [("1", "A", "x1"), ("2", "A", "x2"), ("3", "B", "x2"), ("4", "B", "x4"), ("5", None, None)]
    df = spark.createDataFrame(rows, "client_id string, passport_num string, phone string")
    got = {r.client_id: (r.group_id, r.group_size) for r in graph.connected_groups(df).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4), "5": ("5", 1)}


def test_risk_spreading_matches_dense_iteration(spark):
    # Made-up card-terminal graph with one flagged card.
    edges = [("c1", "t1", 2.0), ("c2", "t1", 1.0), ("c2", "t2", 3.0), ("c3", "t2", 1.0), ("c4", "t3", 1.0)]
    e = spark.createDataFrame(edges, "card_num string, terminal string, w double")
    seeds = spark.createDataFrame([("c1",)], "card_num string")
    got = {(r.node_type, r.node_id): r.risk for r in graph.spread_risk(e, seeds, tolerance=1e-10).collect()}
    cards, terms = ["c1", "c2", "c3", "c4"], ["t1", "t2", "t3"]
    w = np.zeros((4, 3))
    for c, t, x in edges:
        w[cards.index(c), terms.index(t)] = x
    seed = np.array([1.0, 0, 0, 0])
    risk = seed.copy()
    for _ in range(500):
        t_risk = (w * risk[:, None]).sum(0) / w.sum(0)
        risk = 0.5 * seed + 0.5 * (w * t_risk[None, :]).sum(1) / w.sum(1)
    t_risk = (w * risk[:, None]).sum(0) / w.sum(0)
    for i, c in enumerate(cards):
        assert abs(got[("card", c)] - risk[i]) < 1e-6
    for j, t in enumerate(terms):
        assert abs(got[("terminal", t)] - t_risk[j]) < 1e-6
    assert got[("card", "c4")] == 0.0



def expected_for(expected, day):
    return {k: v for k, v in expected.items() if k[0] == day}
