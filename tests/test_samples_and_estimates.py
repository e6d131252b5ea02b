"""Point-in-time rule, audit sample laws and the error bounds of the approximate queries."""

import math
from collections import Counter

from pyspark.sql import functions as F
from cardwatch.plans import activity, fraud
from tests.compare import _norm, assert_matches_sql


def test_point_in_time_city_rule(spark, sf001):
    assert_matches_sql(fraud.rule_different_city_point_in_time(spark, sf001),
                       fraud.RULE_DIFFERENT_CITY_POINT_IN_TIME_SQL, sf001)


def test_point_in_time_city_rule_odd(spark, odd):
    assert_matches_sql(fraud.rule_different_city_point_in_time(spark, odd),
                       fraud.RULE_DIFFERENT_CITY_POINT_IN_TIME_SQL, odd, allow_empty=True)


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_audit_sample_laws(spark, sf001):
    report = fraud.fraud_report(spark, sf001)
    full = _rows(report)
    per_rule = Counter(r[4] for r in full.elements())
    sample = fraud.fraud_audit_sample(spark, sf001, k=20, seed=11)
    got = _rows(sample)
    assert not (got - full), "sample is not a sub-multiset of the report"
    counts = Counter(r[4] for r in got.elements())
    assert counts == {rule: min(20, n) for rule, n in per_rule.items()}
    assert got == _rows(fraud.fraud_audit_sample(spark, sf001, k=20, seed=11))
    assert sample.columns == report.columns


def test_approx_percentiles_within_one_percent_rank(spark, sf001):
    facts = fraud.clean_transactions(spark, sf001)
    cities = activity.approx_amount_percentiles_by_city(spark, sf001).collect()
    from cardwatch.operators import terminals as te
    from cardwatch.sources.tables import load_inputs
    city = te.latest_terminal_city(load_inputs(spark, sf001).terminal_snapshots)
    rows = facts.join(city.withColumnRenamed("terminal_id", "terminal"), "terminal", "left") \
        .filter(F.col("amount").isNotNull()).select("terminal_city", F.col("amount").cast("double").alias("a"))
    by_city = {}
    for r in rows.collect():
        by_city.setdefault(r.terminal_city, []).append(r.a)
    assert cities
    for r in cities:
        values = sorted(by_city[r.terminal_city])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(1, math.ceil(q * n))
            assert est in values
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert min(abs(lo - exact_rank), abs(hi - exact_rank)) <= max(1, 0.01 * n) or lo <= exact_rank <= hi


def test_approx_distinct_cards_bounds(spark, sf001):
    facts = fraud.clean_transactions(spark, sf001).filter("terminal IS NOT NULL AND card_num IS NOT NULL")
    exact = {(r.terminal, r.d): r.n for r in facts.groupBy("terminal", F.to_date("transaction_date").alias("d"))
             .agg(F.count_distinct("card_num").alias("n")).collect()}
    est = {(r.terminal, r.activity_date): r.approx_cards
           for r in activity.approx_distinct_cards_per_terminal_day(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_heavy_terminals_bounds(spark, sf001):
    facts = fraud.clean_transactions(spark, sf001).filter("terminal IS NOT NULL")
    total = facts.count()
    exact = {r.terminal: r["count"] for r in facts.groupBy("terminal").count().collect()}
    got = {r.terminal: r.est_count for r in activity.approx_heavy_terminals(spark, sf001, share=0.01).collect()}
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.009 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * total
