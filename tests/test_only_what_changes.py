"""Jobs evaluate or move only the rows that can change their result."""

from cardwatch import schemas
from cardwatch.operators import graph
from cardwatch.plans import investigations as inv
from cardwatch.sources.tables import Inputs


def _kept(monkeypatch, module) -> list:
    """The name, plan and table of everything the module stores from now on."""
    seen, store = [], module.stored

    def stored(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        table = store(df, name)
        seen.append((name, plan, table))
        return table

    monkeypatch.setattr(module, "stored", stored)
    return seen


def test_report_changes_leave_out_distant_transactions(spark, monkeypatch):
    # Made-up client with one transaction days before, one just before and one on the latest day, in another city.
    txns = [(1, "2025-03-01 10:00:00", "T1", "01"), (2, "2025-03-09 23:40:00", "T1", "09"), (3, "2025-03-10 00:10:00", "T2", "10")]
    feed = [(i, at, "5,00", "c1", "PAYMENT", "SUCCESS", terminal, f"transactions_{day}032025.txt") for i, at, terminal, day in txns]
    places = [(t, "ATM", city, "x", "terminals_01032025.xlsx") for t, city in (("T1", "Omsk"), ("T2", "Perm"))]
    rows = [([("1", "A", "B", "C", None, "P1", None, "x1", None, None)], schemas.CLIENTS), ([("a1", None, "1", None, None)], schemas.ACCOUNTS),
            ([("c1", "a1", None, None)], schemas.CARDS), (feed, schemas.TXN_FEED), ([], schemas.BLACKLIST_FEED), (places, schemas.TERMINAL_SNAPSHOTS)]
    monkeypatch.setattr(inv, "load_inputs", lambda *_: Inputs(*[spark.createDataFrame(*r) for r in rows]))
    kept = _kept(monkeypatch, inv)
    found = inv.fraud_report_changes(spark, "").collect()
    assert [(r.passport, r.event_type, r.rows_before, r.rows_now) for r in found] == [("P1", "diff_town", 0, 1)]
    assert {r.transaction_id for r in next(t for n, _, t in kept if n == "affected").collect()} == {"2", "3"}


def test_risk_rounds_leave_edges_in_place(spark, monkeypatch):
    kept = _kept(monkeypatch, graph)
    # Made-up graph with one flagged card.
    edges = spark.createDataFrame([("c1", "t1", 2.0), ("c2", "t1", 1.0), ("c2", "t2", 3.0)], "card_num string, terminal string, w double")
    graph.spread_risk(edges, spark.createDataFrame([("c1",)], "card_num string"))
    rounds = [plan.split("InMemoryRelation")[0] for name, plan, _ in kept if name == "terminal_risk"]
    assert len(rounds) > 2 and not any("hashpartitioning(card_num" in r for r in rounds)
